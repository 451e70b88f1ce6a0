"""Delivered reading lines: typing, validation and the current reading.

A delivery line becomes a typed reading when its meter, its time and its
value are valid. Lines are repeated verbatim (same ``read_id``), corrected by
later lines for the same meter, channel and instant, and can arrive months
late. The current reading of a key is its valid line with the latest
``received_at`` (ties to the larger ``read_id``), so the result depends only
on the set of lines, never on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enerlake.functions.localtime import parse_delivery_time
from enerlake.functions.values import parse_number
from enerlake.settings import MAX_PLAUSIBLE_WH

READ_KEY = ["meter_ref", "channel", "ts"]

TYPED_COLUMNS = ["read_id", "meter_ref", "channel", "ts", "value_wh", "status", "file_name", "received_at"]
CLEAN_COLUMNS = ["meter_ref", "channel", "ts", "value_wh", "status", "read_id", "received_at"]
QUARANTINE_COLUMNS = ["read_id", "reason", "file_name", "received_at"]
CLEAN_SCHEMA = (
    "meter_ref string, channel string, ts timestamp, value_wh double, status string, "
    "read_id bigint, received_at timestamp"
)
QUARANTINE_SCHEMA = "read_id bigint, reason string, file_name string, received_at timestamp"

# Validation checks in the order they are applied; the first failing one is
# the reason a line is rejected.
REJECT_REASONS = ("missing_meter", "bad_time", "bad_value", "negative_value", "implausible_value")


def validate_lines(raw: DataFrame, *carried: str) -> DataFrame:
    """Type every delivered line and attach the first failing check.

    ``carried`` names further columns to keep. One row per input row (repeats kept), with ``reason`` null for a valid
    line. Parsing and checking are separate projections: each text is parsed
    once, and the checks read the parsed columns (Catalyst keeps a costly
    expression that is used several times in its own projection instead of
    copying it into every use).
    """
    parsed = raw.select(
        "read_id",
        F.trim(F.col("meter_ref")).alias("meter_ref"),
        "channel",
        parse_delivery_time(F.col("ts_text")).alias("ts"),
        parse_number(F.col("value_text")).alias("_number"),
        F.lower(F.col("unit")).alias("_unit"),
        "status",
        "file_name",
        "received_at",
        *carried,
    )
    typed = parsed.withColumn(
        "value_wh",
        F.when(F.col("_unit") == F.lit("kwh"), F.col("_number") * F.lit(1000.0)).otherwise(F.col("_number")),
    )
    reason = _first_failure(F.col("meter_ref"), F.col("ts"), F.col("_number"), F.col("value_wh"))
    return typed.select(*TYPED_COLUMNS, reason.alias("reason"), *carried)


def _first_failure(meter: Column, ts: Column, number: Column, value_wh: Column) -> Column:
    return (
        F.when(meter.isNull() | (meter == F.lit("")), F.lit("missing_meter"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when(number.isNull(), F.lit("bad_value"))
        .when(value_wh < F.lit(0.0), F.lit("negative_value"))
        .when(value_wh > F.lit(MAX_PLAUSIBLE_WH), F.lit("implausible_value"))
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Valid typed lines, repeats still present."""
    return validate_lines(raw).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def one_per_read_id(validated: DataFrame) -> DataFrame:
    """One row per read_id (repeated lines are identical copies)."""
    rest = [c for c in TYPED_COLUMNS if c != "read_id"] + ["reason"]
    return validated.groupBy("read_id").agg(F.max(F.struct(*rest)).alias("line")).select("read_id", "line.*")


def load_typed(raw: DataFrame) -> DataFrame:
    """Each valid line once, keyed by ``read_id``; corrections stay separate rows.

    Validity is tested after the grouping, so Catalyst cannot push the test
    below it and every line is typed exactly once.
    """
    once = one_per_read_id(validate_lines(raw))
    return once.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Each invalid line once with the first reason it fails."""
    once = one_per_read_id(validate_lines(raw))
    return once.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


_WINNER_FIELDS = ("received_at", "read_id", "value_wh", "status")


def current_reads(lines: DataFrame) -> DataFrame:
    """Keep the winning line per (meter_ref, channel, ts).

    ``lines`` are valid typed lines, repeats allowed. The winner has the
    latest ``received_at``, ties to the larger ``read_id``. The max of a
    struct compares field by field, so one aggregation with map-side partial
    combining picks it; no window and no second pass.
    """
    winner = F.max(F.struct(*_WINNER_FIELDS)).alias("w")
    return lines.groupBy(*READ_KEY).agg(winner).select(
        "meter_ref", "channel", "ts", "w.value_wh", "w.status", "w.read_id", "w.received_at"
    )


def clean_reads(raw: DataFrame) -> DataFrame:
    """One current valid reading per meter, channel and instant."""
    return clean_validated(validate_lines(raw))


def clean_validated(validated: DataFrame) -> DataFrame:
    """``clean_reads`` from lines that ``validate_lines`` has typed.

    Invalid lines take part in the grouping with no candidate (their max
    ignores them) and the groups left without one are dropped afterwards: a
    filter on validity before the grouping would be pushed into the scan
    and make Spark type every line twice.
    """
    valid = F.col("reason").isNull()
    winner = F.max(F.when(valid, F.struct(*_WINNER_FIELDS))).alias("w")
    return (
        validated
        .groupBy(*READ_KEY)
        .agg(winner)
        .where(F.col("w").isNotNull())
        .select("meter_ref", "channel", "ts", "w.value_wh", "w.status", "w.read_id", "w.received_at")
    )
