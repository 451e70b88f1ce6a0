"""Weather: one trusted record per station and day, degree days, and the
temperature sensitivity of each meter's daily energy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.operators.contracts import attach_contract
from enerlake.settings import DEGREE_DAY_BASE_C, MAX_VALID_C, MIN_VALID_C, SENSOR_FAILURE_C


def _valid_temp(c: str) -> F.Column:
    col = F.col(c)
    ok = (col != F.lit(SENSOR_FAILURE_C)) & (col >= F.lit(MIN_VALID_C)) & (col <= F.lit(MAX_VALID_C))
    return F.when(ok, col)


def weather_clean(weather: DataFrame) -> DataFrame:
    """Highest revision per station and day, sentinels and out-of-range values nulled.

    The mean falls back to the midpoint of min and max when it is missing.
    """
    latest = F.max(F.struct("revision", "tmin_c", "tmax_c", "tmean_c")).alias("w")
    kept = weather.groupBy("station_id", "day").agg(latest).select(
        "station_id", "day", "w.tmin_c", "w.tmax_c", "w.tmean_c"
    )
    cleaned = kept.select(
        "station_id", "day",
        _valid_temp("tmin_c").alias("tmin_c"),
        _valid_temp("tmax_c").alias("tmax_c"),
        _valid_temp("tmean_c").alias("tmean_c"),
    )
    return cleaned.withColumn(
        "tmean_c", F.coalesce(F.col("tmean_c"), (F.col("tmin_c") + F.col("tmax_c")) / F.lit(2.0))
    )


def degree_days(clean_weather: DataFrame, base_c: float = DEGREE_DAY_BASE_C) -> DataFrame:
    """Heating and cooling degree days per station and day (null without a mean)."""
    t = F.col("tmean_c")
    return clean_weather.select(
        "station_id", "day", "tmean_c",
        F.when(t.isNotNull(), F.greatest(F.lit(0.0), F.lit(base_c) - t)).alias("hdd"),
        F.when(t.isNotNull(), F.greatest(F.lit(0.0), t - F.lit(base_c))).alias("cdd"),
    )


def meter_weather_daily(daily: DataFrame, versions: DataFrame, dd: DataFrame) -> DataFrame:
    """Daily energy next to the temperature and degree days of the meter's station.

    Only meter days with a contract version in force are kept; the station
    is that version's. Weather is joined on (station, day) and may be absent.
    """
    with_station = attach_contract(daily.select("meter_ref", "day", "total_wh"), versions)
    weather = dd.select("station_id", "day", "tmean_c", "hdd")
    return with_station.join(weather, ["station_id", "day"], "left").select(
        "meter_ref", "day", "total_wh", "station_id", "tmean_c", "hdd"
    )


def thermosensitivity(meter_weather: DataFrame, complete: DataFrame, min_days: int = 10) -> DataFrame:
    """Least-squares line of daily energy against heating degree days, per meter.

    Uses complete meter days with a known hdd. One aggregation per meter
    gives the regression through Spark's built-in regression aggregates; a
    meter needs ``min_days`` days and a non-constant hdd.
    """
    x, y = F.col("hdd"), F.col("total_wh")
    rows = meter_weather.where(x.isNotNull()).join(complete, ["meter_ref", "day"])
    agg = rows.groupBy("meter_ref").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(y, x).alias("slope_wh_per_hdd"),
        F.regr_intercept(y, x).alias("intercept_wh"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"),
        F.min(x).alias("x_min"), F.max(x).alias("x_max"),
        F.min(y).alias("y_min"), F.max(y).alias("y_max"),
    )
    fit = agg.where((F.col("n_days") >= min_days) & (F.col("x_min") < F.col("x_max")))
    return fit.select(
        "meter_ref", "n_days", "slope_wh_per_hdd", "intercept_wh",
        F.when(F.col("y_min") < F.col("y_max"), F.col("r") * F.col("r")).alias("r2"),
    )


def daily_anomalies(daily: DataFrame, complete: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each complete meter day against the meter's median day.

    median and MAD come from two windows over the same per-meter partition
    (one shuffle); a partition holds one row per complete day of the meter.
    """
    rows = daily.join(complete, ["meter_ref", "day"]).select("meter_ref", "day", "total_wh")
    w = Window.partitionBy("meter_ref")
    with_median = rows.withColumn("median_wh", F.median("total_wh").over(w))
    with_mad = with_median.withColumn("mad", F.median(F.abs(F.col("total_wh") - F.col("median_wh"))).over(w))
    z = F.when(F.col("mad") != 0, (F.col("total_wh") - F.col("median_wh")) / (F.lit(1.4826) * F.col("mad")))
    return with_mad.select(
        "meter_ref", "day", "total_wh", "median_wh", z.alias("robust_z"),
        F.coalesce(F.abs(z) > F.lit(threshold), F.lit(False)).alias("anomaly"),
    )
