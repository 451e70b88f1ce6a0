"""Published aggregate load-curve files (e.g. a ``RES2-6-9`` curve file).

A curve file is delimited text with a header line, usually ';'-separated,
ISO-8859-1 encoded, with decimal commas and empty fields for missing values.
Every field is read as text with a declared schema, then typed here, so a
malformed line becomes a reject with its file and line text instead of
silently turning into nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enerlake.functions.localtime import parse_iso_offset_time
from enerlake.functions.values import parse_number

# Columns of a curve file, in file order.
CURVE_FILE_COLUMNS = [
    "horodate", "area_code", "profile", "power_band", "n_points",
    "total_wh", "mean_wh", "representativity", "published_on",
]
CORRUPT_COLUMN = "_corrupt_line"
CURVE_FILE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CURVE_FILE_COLUMNS]
    + [T.StructField(CORRUPT_COLUMN, T.StringType())]
)
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _integer(c: Column) -> Column:
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("long"))


def read_curve_files(spark: SparkSession, path: str | list[str], sep: str = ";",
                     encoding: str = "ISO-8859-1", decimal_comma: bool = True) -> DataFrame:
    """Parse curve files into typed rows plus a ``reject_reason`` per line.

    Returns the profile-curve columns typed (``n_points`` and ``total_wh``
    bigint, ``mean_wh`` and ``representativity`` double, ``published_on``
    date), with ``source_file``, ``line_text`` (the line as delivered) and
    ``reject_reason`` (null for a good line). A line with the wrong number of
    fields gives ``bad_field_count``; a field that is present but not a number
    gives ``bad_number``; a slot time that is missing or cannot be read gives
    ``bad_time``. Header lines, whose first field is ``horodate``, and empty
    lines are left out.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
    # The text source reads lines as they are; their bytes are decoded here.
    lines = (
        spark.read.text(path)
        .select(F.decode(F.col("value").cast("binary"), encoding).alias("value"), F.col("_metadata.file_path").alias("source_file"))
        .where((F.trim("value") != "") & ~F.lower("value").rlike(rf'^\W*horodate"?\s*({re.escape(sep)}|$)'))
    )
    raw = lines.select("source_file", F.col("value").alias("line_text"),
                       F.from_csv("value", F.lit(CURVE_FILE_SCHEMA.simpleString()[7:-1].replace(":", " ")), options).alias("x")
                       ).select("source_file", "line_text", "x.*")
    n_points, total_wh = _integer(F.col("n_points")), _integer(F.col("total_wh"))
    mean_wh = parse_number(F.col("mean_wh"), decimal_comma)
    rep = parse_number(F.col("representativity"), decimal_comma)
    published = F.when(F.col("published_on").rlike(DATE_PATTERN), F.try_to_date(F.col("published_on")))

    def bad(text: str, parsed: Column) -> Column:
        return F.col(text).isNotNull() & parsed.isNull()

    reason = (
        F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.lit("bad_field_count"))
        .when(
            bad("n_points", n_points) | bad("total_wh", total_wh) | bad("mean_wh", mean_wh)
            | bad("representativity", rep) | bad("published_on", published),
            F.lit("bad_number"),
        )
        .when(parse_iso_offset_time("horodate").isNull(), F.lit("bad_time"))
    )
    return raw.select(
        "horodate", "area_code", "profile", "power_band",
        n_points.alias("n_points"), total_wh.alias("total_wh"),
        mean_wh.alias("mean_wh"), rep.alias("representativity"), published.alias("published_on"),
        "source_file", "line_text", reason.alias("reject_reason"),
    )


def good_curve_rows(parsed: DataFrame) -> DataFrame:
    """Lines that parsed, with the columns of the published curve table."""
    return parsed.where(F.col("reject_reason").isNull()).select(*CURVE_FILE_COLUMNS)


def rejected_curve_lines(parsed: DataFrame) -> DataFrame:
    """Lines that did not parse: file, line text and reason."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "line_text", F.col("reject_reason").alias("reason")
    )
