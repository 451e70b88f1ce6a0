"""Operators stay exact when one meter holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from enerlake.operators.series import rank_within, reading_gaps
from tests.compare import assert_same_dataframes


def _skewed_readings(spark, n_rows: int = 30_000):
    """Made-up readings: meter HOT has a third of the rows; values repeat to force ties."""
    ids = spark.range(n_rows)
    meter = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("M"), (F.col("id") % 97).cast("string")))
    # half-hour steps with holes of several days for some meters
    step = F.col("id") * F.lit(1800) + F.when(F.col("id") % 500 == 0, F.lit(3 * 86400)).otherwise(F.lit(0))
    ts = F.timestamp_seconds(F.lit(1_704_067_200) + step)
    value = (F.col("id") * 7919 % 101).cast("double")
    return ids.select(meter.alias("meter_ref"), F.lit("T").alias("channel"), ts.alias("ts"), value.alias("value_wh"))


def test_rank_within_splits_hot_key_and_matches_window(spark):
    df = _skewed_readings(spark)
    order = [F.col("value_wh").desc(), F.col("ts").asc()]
    ranked = rank_within(df, ["meter_ref"], order, num_partitions=8)
    brute = df.withColumn("rank", F.row_number().over(Window.partitionBy("meter_ref").orderBy(*order)).cast("long"))
    assert_same_dataframes(ranked.select("meter_ref", "ts", "value_wh", "rank"), brute)
    # the hot meter is spread over several range partitions
    parts = (
        df.repartitionByRange(8, F.col("meter_ref"), *order)
        .where(F.col("meter_ref") == "HOT")
        .select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert parts > 1


def test_reading_gaps_match_consecutive_pairs(spark):
    df = _skewed_readings(spark)
    w = Window.partitionBy("meter_ref", "channel").orderBy("ts")
    brute = (
        df.select("meter_ref", "channel", F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
        .where(F.col("gap_start").isNotNull()
               & ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(24 * 3_600_000_000)))
    )
    assert_same_dataframes(reading_gaps(df), brute)
    short = reading_gaps(df, max_gap_us=3_600_000_000)
    brute_short = (
        df.select("meter_ref", "channel", F.lag("ts").over(w).alias("gap_start"), F.col("ts").alias("gap_end"))
        .where(F.col("gap_start").isNotNull()
               & ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(3_600_000_000)))
    )
    assert_same_dataframes(short, brute_short)
