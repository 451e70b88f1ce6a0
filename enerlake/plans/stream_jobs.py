"""Streaming jobs over a folder of tables, run until the input is consumed.

Each function streams ``meter_reads`` with an available-now trigger (every
file present is consumed, in micro-batches, then the query stops) and
returns the job's sink. Passing the same ``root`` and ``checkpoint`` again
resumes from the checkpoint: files already consumed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enerlake.operators.contracts import meter_versions
from enerlake.settings import fresh_dir
from enerlake.sources.tables import read_table
from enerlake.streaming.readings_stream import (
    DailyTotalsStream,
    PowerAlertsStream,
    UpsertStream,
    read_lines_stream,
    run_to_end,
    table_file_glob,
)


def _source(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_lines_stream(spark, table_file_glob(base_dir, "meter_reads"), max_files_per_trigger)


def stream_upsert(spark: SparkSession, base_dir: str, root: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Current reading per meter, channel and instant, maintained from a stream."""
    root = root or fresh_dir(spark, "stream-upsert")
    job = UpsertStream(spark, root)
    run_to_end(job.start(_source(spark, base_dir, max_files_per_trigger), checkpoint or f"{root}/_checkpoint"))
    return job.result()


def stream_daily_totals(spark: SparkSession, base_dir: str, root: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily energy per meter emitted once per day when it closes."""
    root = root or fresh_dir(spark, "stream-daily")
    job = DailyTotalsStream(spark, root)
    run_to_end(job.start(_source(spark, base_dir, max_files_per_trigger), checkpoint or f"{root}/_checkpoint"))
    job.close_days(end_of_input=True)
    return job.result()


def stream_power_alerts(spark: SparkSession, base_dir: str, root: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only alerts for half-hours above the subscribed power."""
    root = root or fresh_dir(spark, "stream-alerts")
    job = PowerAlertsStream(spark, root, meter_versions(read_table(spark, base_dir, "meters")))
    run_to_end(job.start(_source(spark, base_dir, max_files_per_trigger), checkpoint or f"{root}/_checkpoint"))
    return job.result()
