"""Energy split by contract and tariff: few rows before the contracts, the right ones whatever the schedules."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from enerlake.functions.localtime import local_time_of_day_minutes
from enerlake.operators.contracts import in_windows, minute_energy, schedules, window_steps
from enerlake.operators.costs import price_on, price_steps, with_prices

HOURS_SCHEMA = "offpeak_code string, window_no int, start_hhmm string, end_hhmm string"
HOURS = [("A", 1, "22:00", "06:30"), ("B", 1, "12:01", "14:00"), ("B", 2, "23:59", "00:01"), ("C", 1, "06:30", "12:01")]


def test_parts_of_the_day_lie_in_the_windows_of_their_minutes(spark):
    hours = spark.createDataFrame(HOURS, HOURS_SCHEMA)
    minutes = spark.range(1440).select(F.col("id").cast("int").alias("m")).withColumn("part", F.get(window_steps(hours), F.col("m")))
    each = minutes.crossJoin(schedules(hours)).where(in_windows(F.col("windows"), F.col("m")) != in_windows(F.col("windows"), F.col("part")))
    assert each.count() == 0
    assert sorted(r[0] for r in minutes.select("part").distinct().collect()) == [0, 1, 390, 721, 840, 1320, 1439]
    none = minutes.select(F.get(window_steps(hours.limit(0)), F.col("m")).alias("part")).distinct().collect()
    assert [r[0] for r in none] == [0]


def test_a_meter_day_has_few_rows_before_its_contract_is_known(spark):
    # made-up readings, one a minute
    start = datetime(2024, 1, 9, 23, 0)
    rows = [("00000000000001", start + timedelta(minutes=i), float(i)) for i in range(1440)]
    clean = spark.createDataFrame(rows, "meter_ref string, ts timestamp, value_wh double")
    energy = minute_energy(clean, spark.createDataFrame(HOURS, HOURS_SCHEMA)).collect()
    assert len(energy) == 7 and sum(r["wh"] for r in energy) == sum(range(1440))
    assert {r["minute"]: float(r["wh"]) for r in energy}[721] == sum(range(721, 840))
    assert clean.select(F.countDistinct(local_time_of_day_minutes("ts"))).first()[0] == 1440


def test_days_without_a_price_change_have_one_price(spark):
    # made-up prices: one overlaps the next, and some days have none
    prices = spark.createDataFrame(
        [("BASE", "base", date(2024, 1, 5), date(2024, 2, 20), 0.1), ("BASE", "base", date(2024, 2, 10), date(2024, 2, 15), 0.2),
         ("BASE", "base", date(2024, 3, 1), None, 0.3)], "tariff string, period string, valid_from date, valid_to date, eur_per_kwh double")
    days = spark.range(90).select(F.date_add(F.lit(date(2024, 1, 1)), F.col("id").cast("int")).alias("day")).withColumn("steps", price_steps(prices))
    days = with_prices(days, prices).withColumn("since", F.array_max(F.filter("steps", lambda d: d <= F.col("day"))))
    on = lambda day: price_on(F.lit("BASE"), F.lit("base"), F.col(day))
    got = days.select("since", on("day").alias("a"), on("since").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got) and {r["a"] for r in got} == {None, 0.1, 0.2, 0.3}
    assert len({r["since"] for r in got}) == 6
