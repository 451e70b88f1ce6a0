"""Meter contracts: version history, the version in force, and the reports
that need it (tariff split, power exceedance, rankings, rebuilt curves).

Several versions of a meter may cover the same day; the one with the latest
``valid_from`` is in force. The version table is first turned into
non-overlapping segments per meter, so each reading matches at most one
segment and the join needs no de-duplication afterwards. The join with the
readings is an equi-join on the meter plus a range condition on the day;
adaptive execution splits a meter that holds many readings (skew join) or
broadcasts the segments when their measured size is small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.localtime import (
    hhmm_minutes,
    local_date,
    local_hour,
    local_minute,
    local_time_of_day_minutes,
    month_start,
)
from enerlake.functions.values import EXACT_TYPE, exact_mean, exact_sum
from enerlake.operators.consumption import half_hourly

VERSION_COLUMNS = [
    "meter_ref", "valid_from", "valid_to", "profile", "power_band", "subscribed_kva",
    "tariff", "offpeak_code", "station_id", "commune", "postcode", "current",
]
CONTRACT_FIELDS = ["profile", "power_band", "subscribed_kva", "tariff", "offpeak_code", "station_id"]

# Band label of a profile's curve pooled over all its published bands.
POOLED_BANDS = "*"

MINUTES_PER_DAY = 1440

# Largest tariff schedule table broadcast to every task.
MAX_BROADCAST_SCHEDULE_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def meter_versions(meters: DataFrame) -> DataFrame:
    """Clean contract history: one row per (meter_ref, valid_from).

    Repeated rows collapse; town names are trimmed and upper-cased so that
    spellings differing only in case or spaces become equal.
    """
    dedup = meters.dropDuplicates(["meter_ref", "valid_from"])
    return dedup.select(
        "meter_ref", "valid_from", "valid_to", "profile", "power_band", "subscribed_kva",
        "tariff", "offpeak_code", "station_id",
        F.upper(F.trim(F.col("commune"))).alias("commune"),
        "postcode",
        F.col("valid_to").isNull().alias("current"),
    )


def version_segments(versions: DataFrame) -> DataFrame:
    """Non-overlapping day ranges per meter with the version in force.

    Segment bounds are every ``valid_from`` and every ``valid_to + 1``; the
    version in force on a segment is the covering version with the latest
    ``valid_from``. A meter's versions (a short contract history) are
    gathered in one grouping and the segments built with array functions,
    so the whole step is a single shuffle. Columns: meter_ref (trimmed),
    seg_from, seg_to (null when open-ended), valid_from of the winner and the
    contract fields.
    """
    v = versions.select(
        F.trim("meter_ref").alias("meter_ref"),
        F.struct("valid_from", "valid_to", *CONTRACT_FIELDS).alias("v"),
    )
    per_meter = v.groupBy("meter_ref").agg(F.collect_list("v").alias("vs"))
    starts = F.transform("vs", lambda x: x["valid_from"])
    ends = F.transform(F.filter("vs", lambda x: x["valid_to"].isNotNull()), lambda x: F.date_add(x["valid_to"], 1))
    bounds = per_meter.select("meter_ref", "vs", F.array_sort(F.array_distinct(F.concat(starts, ends))).alias("b"))
    segs = bounds.select(
        "meter_ref", "vs", F.col("b"), F.posexplode("b").alias("i", "seg_from")
    ).select(
        "meter_ref", "vs", "seg_from",
        F.date_sub(F.get(F.col("b"), F.col("i") + 1), 1).alias("seg_to"),
    )
    covering = F.filter(
        "vs",
        lambda x: (x["valid_from"] <= F.col("seg_from"))
        & (x["valid_to"].isNull() | (x["valid_to"] >= F.col("seg_from"))),
    )
    ranked = F.transform(covering, lambda x: F.struct(x["valid_from"].alias("valid_from"), *[x[c].alias(c) for c in CONTRACT_FIELDS]))
    winner = F.array_max(ranked)
    return segs.select("meter_ref", "seg_from", "seg_to", winner.alias("w")).where(F.col("w").isNotNull()).select(
        "meter_ref", "seg_from", "seg_to", "w.valid_from", *[f"w.{c}" for c in CONTRACT_FIELDS]
    )


def attach_contract(df: DataFrame, versions: DataFrame, day_col: str = "day", how: str = "inner") -> DataFrame:
    """Join rows keyed by (meter_ref, day) to the version in force that day."""
    segs = version_segments(versions).withColumnRenamed("meter_ref", "_seg_meter")
    cond = (
        (F.col("meter_ref") == F.col("_seg_meter"))
        & (F.col(day_col) >= F.col("seg_from"))
        & (F.col("seg_to").isNull() | (F.col(day_col) <= F.col("seg_to")))
    )
    return df.join(segs, cond, how).drop("_seg_meter", "seg_from", "seg_to")


def reads_with_contract(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Each clean reading with the contract version in force on its local day."""
    reads = clean.select("meter_ref", "channel", "ts", "value_wh", local_date("ts").alias("day"))
    return attach_contract(reads, versions).select("meter_ref", "channel", "ts", "value_wh", *CONTRACT_FIELDS)


def window_steps(tariff_hours: DataFrame) -> Column:
    """For every minute of the day, the last minute until then at which an off-peak window of any schedule starts or ends.

    Minutes with the same value (0 before the first) lie in the same windows, whatever the schedule.
    """
    ends = tariff_hours.select(F.explode(F.array(hhmm_minutes("start_hhmm"), hhmm_minutes("end_hhmm"))).alias("m"))
    last = lambda minute: F.coalesce(F.array_max(F.filter("ends", lambda m: m <= minute)), F.lit(0))
    minutes = F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))
    return ends.agg(F.collect_set("m").alias("ends")).select(F.transform(minutes, last)).scalar()


def minute_energy(clean: DataFrame, tariff_hours: DataFrame, *keys: str) -> DataFrame:
    """Exact energy per meter, local day and part of the day, and further ``keys``.

    What depends on the contract and the time of day can start from here. A part of the day is named by its first
    ``minute`` and ends where a window of some schedule starts or ends (``window_steps``), so a meter has a few rows a
    day before its rows meet the contracts, however often it delivers.

    Readings always have a day. Saying so keeps Spark from testing it in the scan, which would type every line twice.
    """
    day = F.coalesce(local_date("ts"), F.lit(date(1970, 1, 1))).alias("day")
    minute = F.get(window_steps(tariff_hours), local_time_of_day_minutes("ts")).alias("minute")
    rows = clean.select("meter_ref", day, minute, *keys, F.col("value_wh").cast(EXACT_TYPE).alias("wh"))
    return rows.groupBy("meter_ref", "day", "minute", *keys).agg(F.sum("wh").alias("wh"))


def schedules(tariff_hours: DataFrame) -> DataFrame:
    """One row per off-peak schedule with its windows as an array of minutes (s, e)."""
    window = F.struct(hhmm_minutes("start_hhmm").alias("s"), hhmm_minutes("end_hhmm").alias("e"))
    return tariff_hours.groupBy("offpeak_code").agg(F.collect_list(window).alias("windows"))


def in_windows(windows: Column, minute: Column) -> Column:
    """Whether a minute of the day lies in one of the windows, which may wrap past midnight."""
    return F.exists(
        F.coalesce(windows, F.array()),
        lambda w: F.when(w["s"] <= w["e"], (w["s"] <= minute) & (minute < w["e"])).otherwise(
            (minute >= w["s"]) | (minute < w["e"])
        ),
    )


def contract_energy(minutes: DataFrame, versions: DataFrame, tariff_hours: DataFrame) -> DataFrame:
    """``minute_energy`` with the contract in force and whether the minute is ``offpeak`` under it.

    The schedule table is small, and its size is checked before it is broadcast.
    """
    windows = broadcast_if_small(schedules(tariff_hours), MAX_BROADCAST_SCHEDULE_ROWS)
    offpeak = (F.col("tariff") == F.lit("HPHC")) & in_windows(F.col("windows"), F.col("minute"))
    return (
        attach_contract(minutes, versions)
        .join(windows, "offpeak_code", "left")
        .withColumn("offpeak", offpeak)
        .drop("windows")
    )


def tariff_split_daily(energy: DataFrame) -> DataFrame:
    """Off-peak and peak energy per meter and local day, from ``contract_energy``.

    A day has one contract, so its tariff can be a key: as a maximum of texts it would make Spark sort all rows.
    """

    def total(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col("wh"))).cast("double"), F.lit(0.0))

    return energy.groupBy("meter_ref", "day", "tariff").agg(
        total(F.col("offpeak")).alias("offpeak_wh"),
        total(~F.col("offpeak")).alias("peak_wh"),
    )


def power_exceedance(with_contract: DataFrame) -> DataFrame:
    """Half-hours per meter and month whose mean power exceeded the subscription."""
    t = half_hourly(with_contract)
    avg_kw = F.col("value_wh") * F.lit(2.0) / F.lit(1000.0)
    rows = t.select(
        "meter_ref", month_start(local_date("ts")).alias("month"), "ts", avg_kw.alias("avg_kw"), "subscribed_kva"
    )
    best = F.max(F.struct(F.col("avg_kw"), (-F.unix_micros("ts")).alias("neg_us"))).alias("best")
    agg = rows.groupBy("meter_ref", "month").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count(F.when(F.col("avg_kw") > F.col("subscribed_kva"), 1)).alias("n_exceed"),
        best,
    )
    return agg.select(
        "meter_ref", "month", "n_slots", "n_exceed",
        F.col("best.avg_kw").alias("max_kw"),
        F.timestamp_micros(-F.col("best.neg_us")).alias("max_kw_ts"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """The version with the latest valid_from of each meter (trimmed ref)."""
    latest = F.max(F.struct("valid_from", *CONTRACT_FIELDS)).alias("w")
    return versions.groupBy(F.trim("meter_ref").alias("meter_ref")).agg(latest).select(
        "meter_ref", *[F.col(f"w.{c}").alias(c) for c in ["valid_from", *CONTRACT_FIELDS]]
    )


def top_consumers(clean: DataFrame, versions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registered meters with the most energy in each profile class.

    The ``rank <= k`` filter over a row number lets Spark keep only the
    first ``k`` rows per profile in each task before the shuffle, so a large
    profile class never gathers all its meters in one task.
    """
    totals = clean.groupBy("meter_ref").agg(exact_sum("value_wh").alias("total_wh"))
    profiles = latest_versions(versions).select("meter_ref", "profile")
    w = Window.partitionBy("profile").orderBy(F.col("total_wh").desc(), F.col("meter_ref").asc())
    ranked = totals.join(profiles, "meter_ref").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("profile", F.col("rank").cast("int"), "meter_ref", "total_wh")


def value_quantiles(with_contract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of half-hour readings per profile.

    The quantile sketches merge map-side; the rank error is at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("value_wh", [0.5, 0.9, 0.99], accuracy)
    agg = half_hourly(with_contract).groupBy("profile").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("profile", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def profile_rebuild(with_contract: DataFrame) -> DataFrame:
    """Half-hour mean load per profile and power band from individual meters."""
    return (
        half_hourly(with_contract)
        .groupBy("profile", "power_band", "ts")
        .agg(F.count(F.lit(1)).alias("n_meters"), exact_sum("value_wh").alias("total_wh"))
        .withColumn("mean_wh", F.col("total_wh") / F.col("n_meters"))
    )


def meter_coverage(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Every meter seen in readings or register, its data span and registration."""
    per_day = clean.groupBy("meter_ref", local_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    seen = per_day.groupBy("meter_ref").agg(
        F.sum("n").alias("n_readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_days"),
    )
    registered = versions.select(F.trim("meter_ref").alias("meter_ref")).distinct().withColumn("reg", F.lit(True))
    joined = seen.join(registered, "meter_ref", "full_outer")
    return joined.select(
        "meter_ref",
        F.coalesce(F.col("reg"), F.lit(False)).alias("in_register"),
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
        "first_ts",
        "last_ts",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
    )


def half_hour_slot(ts) -> Column:
    """Local half-hour slot of the day, 0 to 47 (hour * 2, plus 1 from minute 30)."""
    return (local_hour(ts) * 2 + F.when(local_minute(ts) >= 30, 1).otherwise(0)).cast("int")


def _shares(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Share of each slot in the sum of the per-slot means, per ``keys``.

    The window holds at most 48 rows per key (one per slot).
    """
    means = df.groupBy(*keys, "slot").agg(exact_mean(value).alias("mean"))
    total = F.sum("mean").over(Window.partitionBy(*keys))
    return means.select(*keys, "slot", F.when(total > 0, F.col("mean") / total).alias("share"))


def profile_deviation(clean: DataFrame, versions: DataFrame, typed_curves: DataFrame) -> DataFrame:
    """How far each meter's half-hour load shape is from its class's published curve.

    The meter's shape is the share of each local half-hour slot in its mean
    day (whole-meter readings). The class is the profile and power band of
    the meter's latest contract version; its shape comes the same way from
    the published mean curve of that profile and band (all areas and days
    pooled), or, when that band is not published, from all published bands
    of the profile (``curve_band`` is then ``*``). ``deviation`` is half the
    sum of absolute share differences over the 48 slots: 0 for identical
    shapes, 1 for disjoint ones.
    """
    t = half_hourly(clean).select("meter_ref", "value_wh", half_hour_slot("ts").alias("slot"))
    meter_shape = _shares(t, ["meter_ref"], "value_wh")
    counts = t.groupBy("meter_ref").agg(F.count(F.lit(1)).alias("n_readings"))
    curves = typed_curves.where(F.col("mean_wh").isNotNull()).select(
        "profile", "power_band", "mean_wh", half_hour_slot("ts").alias("slot")
    )
    class_shape = _shares(curves, ["profile", "power_band"], "mean_wh").unionByName(
        _shares(curves.withColumn("power_band", F.lit(POOLED_BANDS)), ["profile", "power_band"], "mean_wh")
    )
    published = curves.select("profile", "power_band").distinct().withColumn("published", F.lit(True))
    classes = (
        latest_versions(versions).select("meter_ref", "profile", "power_band")
        .join(published, ["profile", "power_band"], "left")
        .withColumn("curve_band", F.when(F.col("published"), F.col("power_band")).otherwise(F.lit(POOLED_BANDS)))
        .drop("published")
    )
    expected = classes.join(
        class_shape.withColumnRenamed("power_band", "curve_band"), ["profile", "curve_band"]
    ).select("meter_ref", "slot", F.col("share").alias("class_share"))
    slots = meter_shape.withColumnRenamed("share", "meter_share").join(expected, ["meter_ref", "slot"], "full_outer")
    with_class = slots.join(counts, "meter_ref").join(classes, "meter_ref")
    m, c = F.coalesce(F.col("meter_share"), F.lit(0.0)), F.coalesce(F.col("class_share"), F.lit(0.0))
    agg = with_class.groupBy("meter_ref", "profile", "power_band", "curve_band", "n_readings").agg(
        (F.sum(F.abs(m - c)) / F.lit(2.0)).alias("deviation"),
        F.max(F.struct(m, (-F.col("slot")).alias("neg"))).alias("mp"),
        F.max(F.struct(c, (-F.col("slot")).alias("neg"))).alias("cp"),
        F.count(F.col("class_share")).alias("class_slots"),
    )
    return agg.where(F.col("class_slots") > 0).select(
        "meter_ref", "profile", "power_band", "curve_band", "n_readings", "deviation",
        (-F.col("mp.neg")).cast("int").alias("meter_peak_slot"),
        (-F.col("cp.neg")).cast("int").alias("class_peak_slot"),
    )
