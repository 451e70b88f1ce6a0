"""Pairs of meters that deliver the same readings, such as one meter known under two references."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enerlake.functions.localtime import MICROS_PER_DAY
from enerlake.operators.consumption import half_hourly
from enerlake.settings import fresh_dir
from enerlake.sources.tables import materialize

# Readings in a row that make a sketch, and one of how many readings starts one.
RUN = 4
SAMPLED = 6
# Days after which a meter's rows are put in order anew, so that no task holds a long history.
PERIOD_DAYS = 32


def reading_sketches(reads: DataFrame) -> DataFrame:
    """(sketch, meter_ref): hashes of some stretches of ``RUN`` readings of each meter.

    Where a stretch starts depends only on its time, so meters with the same readings at any time have the same sketches
    there, whatever else they have. Stretches of one value repeated say little, as idle meters share them; they are left out.
    """
    period = F.floor(F.unix_micros("ts") / F.lit(PERIOD_DAYS * MICROS_PER_DAY))
    order = Window.partitionBy("meter_ref", "period").orderBy("ts")
    one = F.struct("ts", F.round("value_wh", 1).alias("value"))
    stretch = F.array(one, *[F.lead(one, k).over(order) for k in range(1, RUN)])
    rows = reads.withColumn("period", period).select("meter_ref", "ts", stretch.alias("stretch"))
    sampled = (F.pmod(F.xxhash64("ts"), F.lit(SAMPLED)) == 0) & F.element_at("stretch", RUN).isNotNull()
    varied = F.size(F.array_distinct(F.transform("stretch", lambda r: r["value"]))) > 1
    return rows.where(sampled & varied).select(F.xxhash64("stretch").alias("sketch"), "meter_ref")


def meter_twins(clean: DataFrame, min_common: int = 48, min_equal: float = 0.9, tolerance_wh: float = 0.001) -> DataFrame:
    """(meter_a, meter_b, n_common, n_equal): pairs of meters whose readings are equal at ``min_equal`` of their common times.

    Times count at which both have a half-hourly reading and not both are 0. Counts are exact. Only pairs with a common sketch
    are compared: with a tenth of 48 common readings differing, one pair in thousands has none.
    """
    reads = materialize(half_hourly(clean).select("meter_ref", "ts", "value_wh"), fresh_dir(clean.sparkSession, "half-hourly"))
    sketches = materialize(reading_sketches(reads), fresh_dir(clean.sparkSession, "sketches"))
    shared = sketches.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("sketch")
    sketches = sketches.join(shared, "sketch", "left_semi")
    other = sketches.select("sketch", F.col("meter_ref").alias("meter_b"))
    pairs = sketches.withColumnRenamed("meter_ref", "meter_a").join(other, "sketch").where("meter_a < meter_b").select("meter_a", "meter_b").distinct()

    of = lambda side: reads.select(F.col("meter_ref").alias(f"meter_{side}"), "ts", F.col("value_wh").alias(side))
    common = pairs.join(of("a"), "meter_a").join(of("b"), ["meter_b", "ts"]).where("a <> 0 OR b <> 0")
    counts = common.groupBy("meter_a", "meter_b").agg(
        F.count(F.lit(1)).alias("n_common"), F.count(F.when(F.abs(F.col("a") - F.col("b")) < tolerance_wh, 1)).alias("n_equal"))
    return counts.where((F.col("n_common") >= min_common) & (F.col("n_equal") / F.col("n_common") >= min_equal))
