"""Energy reports over current readings (the output of ``clean_reads``).

Every report is a grouping whose key holds a time component (local day,
hour, month) besides the meter. A grouping combines map-side before its
shuffle, so a meter that holds a large share of the rows sends only a few
partial rows per task instead of all its readings. Energies are added
exactly (``exact_sum``), which makes totals independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.functions.localtime import (
    MICROS_PER_HOUR,
    local_date,
    local_hour,
    local_minute,
    month_start,
)
from enerlake.functions.values import EXACT_TYPE, exact_mean, exact_sum

WHOLE_METER_CHANNEL = "T"
PHASE_CHANNELS = ("L1", "L2", "L3")


def half_hourly(clean: DataFrame) -> DataFrame:
    """Readings of the whole-meter channel (one every 30 minutes)."""
    return clean.where(F.col("channel") == F.lit(WHOLE_METER_CHANNEL))


def with_local_day(clean: DataFrame) -> DataFrame:
    return clean.withColumn("day", local_date("ts"))


def daily_energy(clean: DataFrame) -> DataFrame:
    """Readings and energy per meter and local day, all channels together."""
    return (
        with_local_day(clean)
        .groupBy("meter_ref", "day")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("value_wh").alias("total_wh"))
    )


def day_summary(clean: DataFrame) -> DataFrame:
    """One row per meter and local day: ``daily_energy``, and count and energy of the half-hourly readings.

    Jobs that need days in several branches write this small table instead of the readings.
    """
    half_hour = F.when(F.col("channel") == F.lit(WHOLE_METER_CHANNEL), F.col("value_wh"))
    return (
        with_local_day(clean)
        .groupBy("meter_ref", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            exact_sum("value_wh").alias("total_wh"),
            F.count(half_hour).alias("present"),
            exact_sum(half_hour).alias("half_hourly_wh"),
        )
    )


def _daily_exact(clean: DataFrame) -> DataFrame:
    """Per meter and local day: count, exact total, first and last instant."""
    return (
        with_local_day(clean)
        .groupBy("meter_ref", "day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("value_wh").cast(EXACT_TYPE)).alias("total_exact"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def monthly_energy(clean: DataFrame) -> DataFrame:
    """Readings, energy and days with data per meter and local month.

    Days are counted from a first per-day grouping, so no distinct
    aggregation is needed and both groupings combine map-side.
    """
    return (
        _daily_exact(clean)
        .groupBy("meter_ref", month_start("day").alias("month"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("total_exact").cast("double").alias("total_wh"),
            F.count(F.lit(1)).alias("days_with_data"),
        )
    )


def hourly_profile(clean: DataFrame) -> DataFrame:
    """Mean reading per meter and local hour of day, all days pooled."""
    return (
        clean.groupBy("meter_ref", local_hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("value_wh").alias("mean_wh"))
    )


def hourly_totals(clean: DataFrame) -> DataFrame:
    """Energy per meter channel and clock hour (an instant)."""
    hour = F.timestamp_micros(
        F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )
    return (
        clean.groupBy("meter_ref", "channel", hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"), exact_sum("value_wh").alias("total_wh"))
    )


def weekday_profile(clean: DataFrame) -> DataFrame:
    """Half-hour load shape per meter for weekdays, Saturdays and Sundays."""
    dow = F.dayofweek(local_date("ts"))  # 1 = Sunday ... 7 = Saturday
    day_type = (
        F.when(dow == 1, F.lit("sunday")).when(dow == 7, F.lit("saturday")).otherwise(F.lit("weekday"))
    )
    slot = (local_hour("ts") * 2 + F.when(local_minute("ts") >= 30, 1).otherwise(0)).cast("int")
    return (
        half_hourly(clean)
        .groupBy("meter_ref", day_type.alias("day_type"), slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), exact_mean("value_wh").alias("mean_wh"))
    )


def phase_imbalance_daily(clean: DataFrame) -> DataFrame:
    """Daily energy per phase and its spread, for days with all three phases."""
    phases = with_local_day(clean.where(F.col("channel").isin(*PHASE_CHANNELS)))
    aggs = []
    for ph in PHASE_CHANNELS:
        value = F.when(F.col("channel") == F.lit(ph), F.col("value_wh"))
        aggs.append(exact_sum(value).alias(f"{ph.lower()}_wh"))
        aggs.append(F.count(value).alias(f"n_{ph.lower()}"))
    daily = phases.groupBy("meter_ref", "day").agg(*aggs)
    complete = daily.where((F.col("n_l1") > 0) & (F.col("n_l2") > 0) & (F.col("n_l3") > 0))
    l1, l2, l3 = F.col("l1_wh"), F.col("l2_wh"), F.col("l3_wh")
    mean = (l1 + l2 + l3) / F.lit(3.0)
    imbalance = F.when(mean != 0, (F.greatest(l1, l2, l3) - F.least(l1, l2, l3)) / mean)
    return complete.select("meter_ref", "day", "l1_wh", "l2_wh", "l3_wh", imbalance.alias("imbalance"))


def meter_peak(clean: DataFrame) -> DataFrame:
    """Highest reading per meter channel, its first instant, and mean / peak.

    The peak and its earliest instant come from one max over
    (value, -instant); mean and peak come from the same grouping.
    """
    best = F.max(F.struct(F.col("value_wh"), (-F.unix_micros("ts")).alias("neg_us"))).alias("best")
    agg = clean.groupBy("meter_ref", "channel").agg(
        best, F.sum(F.col("value_wh").cast(EXACT_TYPE)).alias("total_exact"), F.count(F.lit(1)).alias("n")
    )
    peak = F.col("best.value_wh")
    mean = F.col("total_exact").cast("double") / F.col("n")
    return agg.select(
        "meter_ref",
        "channel",
        F.timestamp_micros(-F.col("best.neg_us")).alias("peak_ts"),
        peak.alias("peak_value_wh"),
        F.when(peak != 0, mean / peak).alias("mean_to_peak"),
    )


def baseload_monthly(clean: DataFrame, night_hours: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Night-time base load per meter and month: median and minimum reading.

    A (meter, month) group holds at most the night slots of one month, so
    the exact median stays bounded however long the history is.
    """
    night = half_hourly(clean).where(local_hour("ts").isin(*night_hours))
    return (
        night.groupBy("meter_ref", month_start(local_date("ts")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_night"),
            F.median("value_wh").alias("base_wh"),
            F.min("value_wh").alias("min_wh"),
        )
    )


def distinct_meters_daily(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Readings and approximate distinct meters per local day.

    HyperLogLog++ sketches merge map-side, so a day's meters are never
    gathered in one place; ``rsd`` is the relative standard deviation.
    """
    return (
        with_local_day(clean)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.approx_count_distinct("meter_ref", rsd).alias("approx_meters"),
        )
    )
