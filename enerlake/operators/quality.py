"""Delivery quality: per delivered file, how many lines were repeated,
invalid or late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.functions.localtime import MICROS_PER_HOUR
from enerlake.operators.readings import validate_lines

LATE_AFTER_HOURS = 48


def delivery_quality_report(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Line, repeat, invalid and late counts per delivered file.

    A first grouping on (file, read_id) collapses repeated lines and keeps
    how many copies there were; a second one per file adds them up. Both
    combine map-side and neither needs a distinct aggregation.
    """
    lines = validate_lines(raw)
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    per_line = lines.groupBy("file_name", "read_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("reason").alias("reason"),
        F.max(delay_us).alias("delay_us"),
    )
    valid = F.col("reason").isNull()
    delay_h = F.when(valid, F.col("delay_us") / F.lit(float(MICROS_PER_HOUR)))
    return per_line.groupBy("file_name").agg(
        F.sum("copies").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(~valid, 1)).alias("n_invalid"),
        F.count(F.when(valid & (F.col("delay_us") > F.lit(late_after_hours * MICROS_PER_HOUR)), 1)).alias("n_late"),
        F.max(delay_h).alias("max_delay_h"),
    )
