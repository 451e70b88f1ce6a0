"""Streaming jobs: several micro-batches, a restart with new files, replays."""

from __future__ import annotations

from datetime import datetime

import os
import shutil

from pyspark.sql import functions as F

from enerlake.operators.contracts import meter_versions
from enerlake.operators.reference_sql import reference_sql
from enerlake.sources.tables import read_table
from enerlake.streaming.readings_stream import (
    DailyTotalsStream,
    PowerAlertsStream,
    read_lines_stream,
    run_to_end,
)
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

BASE = "sf0.001"


def _split_files(spark, scratch, parts=4):
    """meter_reads as `parts` files in arrival order, in a folder of their own."""
    out = os.path.join(scratch, "split")
    lines = read_table(spark, data_dir(BASE), "meter_reads")
    lines.repartitionByRange(parts, "received_at", "read_id").write.parquet(out)
    return sorted(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet"))


def _copy_in_order(path, folder, rank):
    """Copy a file, giving it a modification time that follows its rank."""
    target = shutil.copy(path, folder)
    stamp = 1_700_000_000 + rank * 60
    os.utime(target, (stamp, stamp))


def _run_in_two_steps(spark, scratch, job, files):
    """Consume half of the files, stop, add the rest and restart from the checkpoint."""
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        _copy_in_order(f, src, i)
    checkpoint = os.path.join(scratch, "checkpoint")
    run_to_end(job.start(read_lines_stream(spark, src, max_files_per_trigger=1), checkpoint))
    for i, f in enumerate(files[half:], start=half):
        _copy_in_order(f, src, i)
    run_to_end(job.start(read_lines_stream(spark, src, max_files_per_trigger=1), checkpoint))


def test_daily_totals_stream_emits_each_day_once(spark, scratch):
    files = _split_files(spark, scratch)
    job = DailyTotalsStream(spark, os.path.join(scratch, "sink"))
    _run_in_two_steps(spark, scratch, job, files)
    job.close_days(end_of_input=True)
    result = job.result()
    assert result.groupBy("meter_ref", "day").count().where(F.col("count") > 1).count() == 0
    assert_same_rows(result, duck(data_dir(BASE)), reference_sql("stream_daily_totals"))
    dropped = {r["fate"]: r["n"] for r in job.dropped().groupBy("fate").agg(F.sum("n_lines").alias("n")).collect()}
    assert dropped.get("invalid", 0) > 0


def test_daily_totals_in_any_file_order(spark, scratch):
    """Made-up lines: the later delivery is read first, and the last day is still open when the input ends."""
    lines = spark.read.parquet(f"{data_dir(BASE)}/meter_reads.parquet")
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    for rank, (day, received) in enumerate([("2024-06-20", "2024-06-21"), ("2024-06-01", "2024-06-02")]):
        row = lines.limit(1).selectExpr(
            f"{rank} AS read_id", "'1' AS meter_ref", "'T' AS channel", f"'{day} 10:00:00' AS ts_text", "'5' AS value_text", "'Wh' AS unit",
            "'R' AS status", "'f' AS file_name", f"TIMESTAMP '{received} 00:00:00' AS received_at", "'' AS remark")
        row.coalesce(1).write.parquet(part := os.path.join(scratch, f"part{rank}"))
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        _copy_in_order(os.path.join(part, name), src, rank)
    job = DailyTotalsStream(spark, os.path.join(scratch, "sink"))
    run_to_end(job.start(read_lines_stream(spark, src, max_files_per_trigger=1), os.path.join(scratch, "checkpoint")))
    job.close_days(end_of_input=True)
    job.close_days(end_of_input=True)
    assert sorted((str(r["day"]), r["n"], r["total_wh"]) for r in job.result().collect()) == [("2024-06-01", 1, 5.0), ("2024-06-20", 1, 5.0)]


def test_power_alerts_stream_never_repeats(spark, scratch):
    files = _split_files(spark, scratch)
    versions = meter_versions(read_table(spark, data_dir(BASE), "meters"))
    job = PowerAlertsStream(spark, os.path.join(scratch, "sink"), versions)
    _run_in_two_steps(spark, scratch, job, files)
    result = job.result()
    assert result.groupBy("meter_ref", "ts").count().where(F.col("count") > 1).count() == 0
    assert_same_rows(result, duck(data_dir(BASE)), reference_sql("stream_power_alerts"))
