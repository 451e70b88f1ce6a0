"""Time-series operators over current readings: gaps, completeness, filling,
rolling means and duration curves.

A window partitioned by meter would put all of one meter's readings in one
task. These operators avoid that: they work per (meter, day) bucket, whose
size is bounded by the calendar, and connect buckets through a small
per-meter table with one row per day. The duration curve ranks with a
range-partitioned sort, which splits even a single meter across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.localtime import MICROS_PER_DAY, wall_to_instant
from enerlake.functions.values import EXACT_TYPE
from enerlake.operators.consumption import half_hourly
from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize

HALF_HOUR_US = 30 * 60 * 1_000_000
DEFAULT_MAX_GAP_US = 24 * 3_600_000_000


def reading_gaps(clean: DataFrame, max_gap_us: int = DEFAULT_MAX_GAP_US) -> DataFrame:
    """Consecutive readings of a meter channel more than ``max_gap_us`` apart.

    With a maximum gap of at least one day, two readings of the same UTC day
    are never a gap, so only the last reading of a day and the first reading
    of the next day with data are compared. Those come from a per-day
    grouping; the window then runs over one row per day and channel.
    """
    if max_gap_us < MICROS_PER_DAY:
        return _reading_gaps_fine(clean, max_gap_us)
    bucket = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY))
    per_day = clean.groupBy("meter_ref", "channel", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    w = Window.partitionBy("meter_ref", "channel").orderBy("bucket")
    paired = per_day.select(
        "meter_ref", "channel", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end")
    )
    return paired.where(
        F.col("gap_start").isNotNull()
        & ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(max_gap_us))
    )


def _reading_gaps_fine(clean: DataFrame, max_gap_us: int) -> DataFrame:
    """Gaps shorter than a day: pairs inside a day bucket plus bucket edges."""
    bucket = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY))
    b = clean.select("meter_ref", "channel", "ts", bucket.alias("bucket"))
    inner_w = Window.partitionBy("meter_ref", "channel", "bucket").orderBy("ts")
    inner = b.select("meter_ref", "channel", F.lag("ts").over(inner_w).alias("gap_start"), F.col("ts").alias("gap_end"))
    per_day = b.groupBy("meter_ref", "channel", "bucket").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    w = Window.partitionBy("meter_ref", "channel").orderBy("bucket")
    edges = per_day.select("meter_ref", "channel", F.lag("last_ts").over(w).alias("gap_start"), F.col("first_ts").alias("gap_end"))
    pairs = inner.unionByName(edges)
    return pairs.where(
        F.col("gap_start").isNotNull()
        & ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(max_gap_us))
    )


def local_midnight(day_col) -> F.Column:
    """Instant of local midnight starting a date (midnight is never skipped)."""
    wall = F.timestamp_micros(F.unix_date(day_col).cast("long") * F.lit(MICROS_PER_DAY))
    return wall_to_instant(wall)


def half_hours_in_day(day_col) -> F.Column:
    """Half-hour slots in a local day: 46 on the spring change, 50 on the autumn one."""
    start = F.unix_micros(local_midnight(day_col))
    end = F.unix_micros(local_midnight(F.date_add(day_col, 1)))
    return ((end - start) / F.lit(HALF_HOUR_US)).cast("int")


def daily_completeness(days: DataFrame, *carried: str) -> DataFrame:
    """Expected and present half-hour readings per meter and local day, from ``day_summary``.

    Every day between a meter's first and last whole-meter reading appears,
    days without readings included. The span table has one row per meter;
    it is expanded into days (bounded by the calendar) and joined to the
    per-day counts on (meter, day). ``carried`` names further columns of
    ``days`` to keep; they are null on days without readings.
    """
    present = days.where("present > 0").select("meter_ref", "day", "present", *carried)
    spans = present.groupBy("meter_ref").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    all_days = spans.select("meter_ref", F.explode(F.sequence("d0", "d1")).alias("day"))
    expected = half_hours_in_day(F.col("day"))
    return (
        all_days.join(present, ["meter_ref", "day"], "left")
        .select(
            "meter_ref",
            "day",
            expected.alias("expected"),
            F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
            *carried,
        )
        .withColumn("ratio", F.col("present") / F.col("expected"))
    )


def complete_days(days: DataFrame) -> DataFrame:
    """(meter_ref, day) pairs of ``day_summary`` whose half-hour readings are all present."""
    complete = (F.col("present") > 0) & (F.col("present") == half_hours_in_day(F.col("day")))
    return days.where(complete).select("meter_ref", "day")


def gap_fill_linear(clean: DataFrame) -> DataFrame:
    """A complete 30-minute series per half-hourly meter, gaps interpolated.

    The grid runs from a meter's first to its last reading. Each reading
    gives the grid points from its own instant up to the next reading, so the
    readings are dealt out and sorted once, per (meter, UTC day) bucket. The
    next reading of a bucket's last one comes from a table with one row per
    meter and day with data.
    """
    reads = half_hourly(clean).select(
        "meter_ref", F.unix_micros("ts").alias("us"), F.col("value_wh").alias("v")
    )
    reads = reads.withColumn("bucket", F.floor(F.col("us") / F.lit(MICROS_PER_DAY)))

    of_meter = Window.partitionBy("meter_ref")
    next_buckets = reads.groupBy("meter_ref", "bucket").agg(F.min(F.struct("us", "v")).alias("first_r")).select(
        "meter_ref", "bucket",
        F.min("first_r.us").over(of_meter).alias("t0"),
        F.lead("first_r").over(of_meter.orderBy("bucket")).alias("next_out"),
    )
    next_in = F.lead(F.struct("us", "v")).over(Window.partitionBy("meter_ref", "bucket").orderBy("us"))
    pairs = reads.withColumn("next_in", next_in).join(next_buckets, ["meter_ref", "bucket"]).select(
        "meter_ref", "us", "v", "t0", F.coalesce("next_in", "next_out").alias("next")
    )

    # Grid points t0 + k * 30 min from a reading to just before the next; of the last reading, its own instant only.
    step = F.lit(HALF_HOUR_US)
    k_lo = F.ceil((F.col("us") - F.col("t0")) / step)
    k_hi = F.floor((F.coalesce(F.col("next.us") - 1, F.col("us")) - F.col("t0")) / step)
    grid = pairs.where(k_lo <= k_hi).select("*", F.explode(F.sequence(k_lo, k_hi)).alias("k")).withColumn(
        "at", F.col("t0") + F.col("k") * step
    )
    exact = F.col("at") == F.col("us")
    since, apart = (F.col("at") - F.col("us")).cast("double"), (F.col("next.us") - F.col("us")).cast("double")
    interpolated = F.col("v") + (F.col("next.v") - F.col("v")) * since / apart
    return grid.select(
        "meter_ref",
        F.timestamp_micros("at").alias("ts"),
        F.when(exact, F.col("v")).otherwise(interpolated).alias("value_wh"),
        (~exact).alias("filled"),
    )


def rolling_mean_7d(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling mean of daily energy (day - 6 to day).

    The window covers calendar days, not rows, so missing days shrink the
    count. A meter's partition holds one row per day with data, bounded by
    the calendar.
    """
    w = Window.partitionBy("meter_ref").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    total = F.sum(F.col("total_wh").cast(EXACT_TYPE)).over(w).cast("double")
    n_days = F.count(F.lit(1)).over(w)
    return daily.select("meter_ref", "day", n_days.alias("n_days"), (total / n_days).alias("avg_7d_wh"))


def rank_within(df: DataFrame, key: list[str], order: list, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Exact row number within ``key`` by ``order`` (a total order), skew-proof.

    Rows are range-partitioned on (key, order): the sampled bounds split a
    key holding many rows over several partitions, and each row's partition
    is written down with it in the work folder. Each row is numbered within
    its (partition, key) run; a small table of run sizes, one row per
    (partition, key), gives each run its offset within the key.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition of each row is written down once: both branches below
    # read it, and recomputing the range shuffle could not be shared.
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(k) for k in key], *order).withColumn("_part", F.spark_partition_id()),
        fresh_dir(spark, "ranked"),
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *key).orderBy(*order))
    )
    runs = ranged.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_run"))
    offsets = runs.select(
        "_part", *key,
        F.coalesce(
            F.sum("_run").over(Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_run").over(Window.partitionBy(*key)).alias("_key_rows"),
    )
    return (
        local.join(offsets, ["_part", *key])
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def load_duration_curve(clean: DataFrame) -> DataFrame:
    """Each half-hourly meter's readings ranked from highest to lowest value."""
    t = half_hourly(clean).select("meter_ref", "ts", "value_wh")
    ranked = rank_within(t, ["meter_ref"], [F.col("value_wh").desc(), F.col("ts").asc()])
    return ranked.select(
        "meter_ref", "rank", "ts", "value_wh", (F.col("rank") / F.col("_key_rows")).alias("exceed_share")
    )
