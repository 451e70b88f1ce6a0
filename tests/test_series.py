"""Series operators on small made-up readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from enerlake.operators.readings import CLEAN_SCHEMA
from enerlake.operators.series import gap_fill_linear


def test_gaps_are_filled_without_sorting_the_grid_with_the_readings(spark):
    start = datetime(2024, 1, 5, 23)
    rows = [("7", "T", start + timedelta(minutes=m), v, "R", m, start) for m, v in ((0, 0.0), (120, 4.0), (135, 9.0), (165, 5.0))]
    filled = gap_fill_linear(spark.createDataFrame(rows, CLEAN_SCHEMA))
    got = [(r["ts"] - start, r["value_wh"], r["filled"]) for r in filled.orderBy("ts").collect()]
    values = [(0.0, False), (1.0, True), (2.0, True), (3.0, True), (4.0, False), (7.0, True)]
    assert got == [(timedelta(minutes=30 * i), *v) for i, v in enumerate(values)]
    assert "Union" not in filled._jdf.queryExecution().optimizedPlan().toString()
