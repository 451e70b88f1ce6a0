"""Times at which many meters around one station fell silent together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.localtime import MICROS_PER_DAY
from enerlake.operators.consumption import half_hourly
from enerlake.operators.series import HALF_HOUR_US, reading_gaps
from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize


def common_outages(clean: DataFrame, stations: DataFrame, min_silent: int = 2, min_share: float = 0.2) -> DataFrame:
    """Unbroken periods in which at least ``min_silent`` of a station's meters, and ``min_share`` of its active ones, were silent.

    ``stations`` has one row (meter_ref, station_id) per meter. A meter is active from the half-hour of its first reading
    to that of its last, and silent in a half-hour between them in which none of its readings starts.

    Only the ends of silences and of active periods are counted: summed per station and half-hour, they give the numbers of
    silent and active meters by running sums over at most one row for each half-hour of the calendar, however many meters a
    station has. Returns (station_id, outage_start, outage_end, n_meters, peak_silent).
    """
    slot = F.timestamp_micros((F.floor(F.unix_micros("ts") / F.lit(HALF_HOUR_US)) * F.lit(HALF_HOUR_US)).cast("long"))
    reads = half_hourly(clean).join(stations, "meter_ref").select("meter_ref", "station_id", "channel", slot.alias("ts")).distinct()
    reads = materialize(reads, fresh_dir(clean.sparkSession, "present-half-hours"))
    step = F.expr("INTERVAL 30 MINUTES")
    silences = reading_gaps(reads, HALF_HOUR_US).join(stations, "meter_ref").select(
        "station_id", "meter_ref", (F.col("gap_start") + step).alias("start"), F.col("gap_end").alias("end"))
    spans = reads.groupBy("station_id", "meter_ref").agg(F.min("ts").alias("start"), (F.max("ts") + step).alias("end"))

    def ends(periods: DataFrame, silent: int) -> DataFrame:
        one = lambda at, n: F.struct(F.col(at).alias("at"), F.lit(n * silent).alias("silent"), F.lit(n * (1 - silent)).alias("active"))
        return periods.select("station_id", F.inline(F.array(one("start", 1), one("end", -1))))

    by_time = Window.partitionBy("station_id").orderBy("at")
    changes = ends(silences, 1).unionByName(ends(spans, 0)).groupBy("station_id", "at").agg(F.sum("silent").alias("silent"), F.sum("active").alias("active"))
    counts = changes.select("station_id", "at", F.sum("silent").over(by_time).alias("silent"), F.sum("active").over(by_time).alias("active"),
                            F.lead("at").over(by_time).alias("until"))
    out = (F.col("silent") >= min_silent) & (F.try_divide("silent", "active") >= min_share)
    marked = counts.withColumn("out", out).withColumn("begins", (F.col("out") & ~F.coalesce(F.lag("out").over(by_time), F.lit(False))).cast("int"))
    outages = marked.withColumn("outage", F.sum("begins").over(by_time)).where("out").groupBy("station_id", "outage").agg(
        F.min("at").alias("outage_start"), F.max("until").alias("outage_end"), F.max("silent").alias("peak_silent"))

    def by_days(periods: DataFrame, start: str, end: str) -> DataFrame:
        """A row for each UTC day that a period touches, so that overlaps are looked for within one day."""
        day = lambda us: F.floor(us / F.lit(MICROS_PER_DAY))
        return periods.withColumn("day", F.explode(F.sequence(day(F.unix_micros(start)), day(F.unix_micros(end) - 1))))

    touched = by_days(outages, "outage_start", "outage_end").join(by_days(silences, "start", "end"), ["station_id", "day"]).where(
        "start < outage_end AND outage_start < end")
    meters = touched.select("station_id", "outage", "meter_ref").distinct().groupBy("station_id", "outage").agg(F.count(F.lit(1)).alias("n_meters"))
    return outages.join(meters, ["station_id", "outage"]).select("station_id", "outage_start", "outage_end", "n_meters", "peak_silent")
