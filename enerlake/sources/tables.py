"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables a metering data folder holds.
TABLES = ("meter_reads", "meters", "register_reads", "profile_curves", "weather_daily", "tariff_hours", "tariff_prices")

# Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; projections and filters are pushed into it."""
    return spark.read.parquet(table_path(base_dir, name))


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer splits than cores.

    A Parquet file is split by row groups; a table written as one large row
    group is read by a single task, which would then also run all of the
    per-row typing. Below the cluster's default parallelism the rows are
    redistributed round-robin first; a scan with enough splits (any large
    table) is returned unchanged. Only planning is needed to count the
    splits, no job runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a Parquet table in ``folder`` and return a scan of it.

    Used where a job reads the same derived data in several branches:
    Spark does not reuse an exchange whose branches were pruned
    differently, so without the written table each branch would recompute
    the data from the raw input. The written table also cuts the lineage,
    and scans of it get column pruning and filter pushdown.

    Once the table is written, nothing reads the shuffle files behind it
    again, so Spark is told to drop them then instead of when the session's
    objects are collected; a long job holds the disk of one step at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(folder)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(SHUFFLE_CLEANUP_CONF, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).meter_reads``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
