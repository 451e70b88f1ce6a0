"""Next-day energy forecast per meter from history, calendar and temperature.

For each meter the model looks at all its complete days (every half-hour
present) before the target day, or at all its days if none is complete. A day
counts half as much as one ``half_life`` days later:

* the calendar enters through the day type (weekday, Saturday, Sunday):
  the baseline is the meter's mean daily energy on days of the target's day
  type (all days when it has none of that type);
* temperature enters through heating degree days: the meter's
  least-squares slope of energy against hdd over the same history corrects
  the baseline by ``slope * (hdd of the target - mean hdd of the baseline
  days)``. Without a contract, a usable slope or a temperature for the target
  day the correction is 0.

The target day is the day after the meter's last complete day, or a given
day for back-testing. Its temperature is the one recorded for the meter's
station, standing in for a weather forecast. Everything is a grouping or a
join keyed by meter over one row per meter and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.operators.contracts import attach_contract

FORECAST_COLUMNS = [
    "meter_ref", "forecast_day", "forecast_wh", "baseline_wh", "slope_wh_per_hdd", "hdd", "n_days", "day_type",
]


def day_type(day: Column) -> Column:
    dow = F.dayofweek(day)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 1, F.lit("sunday")).when(dow == 7, F.lit("saturday")).otherwise(F.lit("weekday"))


def _mean(column: str) -> Column:
    """Mean weighted by ``w`` over the rows that have a value."""
    return F.try_divide(F.sum(F.col("w") * F.col(column)), F.sum(F.when(F.col(column).isNotNull(), F.col("w"))))


def _slope(y: str, x: str) -> Column:
    """Least-squares slope of y against x weighted by ``w``; null when x does not vary."""
    both = F.when(F.col(y).isNotNull() & F.col(x).isNotNull(), F.col("w"))
    w, wx, wy = F.sum(both), F.sum(both * F.col(x)), F.sum(both * F.col(y))
    spread = F.sum(both * F.col(x) * F.col(x)) - wx * wx / w
    return F.when(spread > 1e-6 * w, (F.sum(both * F.col(x) * F.col(y)) - wx * wy / w) / spread)


def forecast_next_day(meter_weather: DataFrame, complete: DataFrame, versions: DataFrame, degree_days: DataFrame,
                      target_day: dt.date | None = None, half_life: float = 14,
                      targets: DataFrame | None = None) -> DataFrame:
    """Forecast of each meter's energy on its target day.

    ``meter_weather`` has (meter_ref, day, total_wh, station_id, hdd);
    hdd and station may be null. ``complete`` has the complete (meter_ref, day)
    pairs. The target is the day after each meter's last complete day (last day
    if none is complete), or ``target_day`` for every
    meter, or the (meter_ref, forecast_day) rows of ``targets``.
    """
    has_complete = complete.select("meter_ref").distinct().withColumn("any_complete", F.lit(True))
    days = (
        meter_weather.join(complete.select("meter_ref", "day").withColumn("is_complete", F.lit(True)), ["meter_ref", "day"], "left")
        .join(has_complete, "meter_ref", "left")
        .where(F.col("is_complete") | F.col("any_complete").isNull())
        .select("meter_ref", "day", "total_wh", "hdd")
    )
    if targets is not None:
        targets = targets.select("meter_ref", "forecast_day")
    elif target_day is None:
        targets = days.groupBy("meter_ref").agg(F.date_add(F.max("day"), 1).alias("forecast_day"))
    else:
        targets = days.select("meter_ref").distinct().withColumn("forecast_day", F.lit(target_day))
    hist = days.join(targets, "meter_ref").where(F.col("day") < F.col("forecast_day"))
    hist = hist.withColumn("day_type", day_type(F.col("day"))).withColumn(
        "w", F.pow(F.lit(0.5), F.date_diff("forecast_day", "day") / F.lit(half_life))
    )
    overall = hist.groupBy("meter_ref").agg(
        F.count(F.lit(1)).alias("n_days"),
        _mean("total_wh").alias("mean_all"),
        _mean("hdd").alias("hdd_all"),
        _slope("total_wh", "hdd").alias("slope_wh_per_hdd"),
    )
    per_type = hist.groupBy("meter_ref", "day_type").agg(
        _mean("total_wh").alias("mean_type"), _mean("hdd").alias("hdd_type")
    )
    tgt = targets.withColumn("day_type", day_type(F.col("forecast_day")))
    station = attach_contract(
        tgt.withColumnRenamed("forecast_day", "day"), versions, day_col="day", how="left"
    ).select("meter_ref", F.col("day").alias("forecast_day"), "day_type", "station_id")
    weather = degree_days.select("station_id", F.col("day").alias("forecast_day"), "hdd")
    joined = (
        station.join(overall, "meter_ref")
        .join(per_type, ["meter_ref", "day_type"], "left")
        .join(weather, ["station_id", "forecast_day"], "left")
    )
    baseline = F.coalesce(F.col("mean_type"), F.col("mean_all"))
    base_hdd = F.coalesce(F.col("hdd_type"), F.col("hdd_all"))
    correction = F.coalesce(F.col("slope_wh_per_hdd") * (F.col("hdd") - base_hdd), F.lit(0.0))
    return joined.select(
        "meter_ref", "forecast_day",
        F.greatest(baseline + correction, F.lit(0.0)).alias("forecast_wh"),
        baseline.alias("baseline_wh"),
        "slope_wh_per_hdd", "hdd", "n_days", "day_type",
    )
