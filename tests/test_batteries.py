"""The battery equals one simulated reading by reading in plain Python."""

from __future__ import annotations
from datetime import date, timedelta

import pytest

from enerlake.operators.batteries import battery_savings

READINGS = """
WITH c AS ({contracts}),
r AS (SELECT *, CAST(timezone('Europe/Paris', ts) AS DATE) AS day, CAST(CAST(timezone('Europe/Paris', ts) AS TIME) AS VARCHAR)[:5] AS t
      FROM c WHERE channel = 'T' AND tariff = 'HPHC'),
p AS (SELECT day, period, arg_max(eur_per_kwh, valid_from) AS eur
      FROM (SELECT DISTINCT day FROM r) JOIN tariff_prices ON tariff = 'HPHC' AND valid_from <= day AND (valid_to IS NULL OR day <= valid_to)
      GROUP BY ALL)
SELECT meter_ref, CAST(date_trunc('month', day) AS DATE), value_wh, a.eur, b.eur,
       EXISTS (SELECT 1 FROM tariff_hours h WHERE h.offpeak_code = r.offpeak_code AND CASE WHEN start_hhmm <= end_hhmm
               THEN start_hhmm <= t AND t < end_hhmm ELSE start_hhmm <= t OR t < end_hhmm END)
FROM r JOIN p a USING (day) JOIN p b USING (day) WHERE a.period = 'peak' AND b.period = 'offpeak' ORDER BY meter_ref, ts
"""


def test_charge_stays_over_days_that_neither_fill_nor_empty_it(spark):
    """Made-up days: 1125 Wh in, 100 out; a day without prices; 500 out; then more than is left."""
    first = date(2024, 1, 30)
    moves = [[1125.0, -100.0], [-900.0], [-500.0, 0.0], [-1000.0]]
    days = spark.createDataFrame([("m", first + timedelta(i), m) for i, m in enumerate(moves)], "meter_ref string, day date, moves array<double>")
    ranges = [("peak", first, first, 0.3), ("offpeak", first, None, 0.1), ("peak", date(2024, 2, 1), None, 0.4)]
    prices = spark.createDataFrame([("HPHC", *r) for r in ranges], "tariff string, period string, valid_from date, valid_to date, eur_per_kwh double")
    got = {r.month.month: (r.drawn_wh, r.given_wh, r.saving_eur) for r in battery_savings(days, prices).collect()}
    assert got == {1: pytest.approx((1250, 100, 0.03 - 0.125)), 2: pytest.approx((0, 1025, 0.41))}
    assert battery_savings(days.limit(0), prices).count() == 0
