"""Scan helpers: spreading a single-split scan, writing shared inputs once."""

from __future__ import annotations

import os

from enerlake.sources.tables import materialize, spread_narrow_scan
from tests.compare import assert_same_dataframes


def test_single_split_scan_is_spread_over_the_cores(spark, scratch):
    path = os.path.join(scratch, "one")
    spark.range(1000).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert df.rdd.getNumPartitions() == 1
    spread = spread_narrow_scan(df)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert_same_dataframes(spread, df)


def test_wide_scan_is_left_alone(spark, scratch):
    path = os.path.join(scratch, "wide")
    parts = spark.sparkContext.defaultParallelism * 2
    spark.range(0, 10_000, 1, parts).write.parquet(path)
    df = spark.read.option("maxPartitionBytes", "1024").parquet(path)
    assert spread_narrow_scan(df) is df


def test_materialize_keeps_rows_nulls_and_schema(spark, scratch):
    # made-up rows with nulls and repeats
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "")], "k bigint, v string")
    written = materialize(df, os.path.join(scratch, "m"))
    assert written.schema == df.schema
    assert_same_dataframes(written, df)
