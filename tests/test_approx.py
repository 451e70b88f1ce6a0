"""Approximate reports stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enerlake.operators import contracts
from enerlake.plans import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_meters_within_three_percent(spark, scale):
    base = data_dir(scale)
    approx = jobs.distinct_meters_per_day(spark, base)
    clean = jobs.clean_readings(spark, base)
    exact = (
        clean.withColumn("day", F.to_date(F.from_utc_timestamp("ts", "Europe/Paris")))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("meter_ref").alias("meters"))
    )
    rows = approx.join(exact, "day", "full_outer").collect()
    assert rows
    for r in rows:
        assert r["n_readings"] == r["n"]
        assert abs(r["approx_meters"] - r["meters"]) <= max(0.03 * r["meters"], 1)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_value_quantiles_rank_error_within_one_percent(spark, scale):
    base = data_dir(scale)
    result = {r["profile"]: r for r in jobs.value_quantiles(spark, base).collect()}
    wc = contracts.half_hourly(jobs.readings_with_contract(spark, base))
    counts = wc.groupBy("profile").count().collect()
    assert {r["profile"] for r in counts} == set(result)
    for c in counts:
        r = result[c["profile"]]
        assert r["n"] == c["count"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            not_above = wc.where((F.col("profile") == c["profile"]) & (F.col("value_wh") <= r[col])).count()
            assert abs(not_above - q * r["n"]) <= 0.01 * r["n"] + 1, (c["profile"], col)
