"""Local-time and number parsing on small rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from enerlake.functions.localtime import local_date, local_hour, parse_delivery_time
from enerlake.functions.values import parse_energy_wh, parse_number
from enerlake.operators.series import half_hours_in_day

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_delivery_time_formats_and_daylight_saving(spark):
    cases = [
        ("2024-01-05 10:30:00", _utc(2024, 1, 5, 9, 30)),          # winter, +01:00
        ("05/01/2024 10:30", _utc(2024, 1, 5, 9, 30)),             # day-first format
        ("2024-07-05 10:30:00", _utc(2024, 7, 5, 8, 30)),          # summer, +02:00
        ("2024-10-27 02:30:00", _utc(2024, 10, 27, 0, 30)),        # repeated hour: earlier instant
        ("27/10/2024 02:30", _utc(2024, 10, 27, 0, 30)),
        ("2024-10-27T02:30:00+01:00", _utc(2024, 10, 27, 1, 30)),  # offset given: the later one
        ("2024-10-27T02:30:00+02:00", _utc(2024, 10, 27, 0, 30)),
        ("2024-03-31 02:30:00", None),                             # skipped in spring
        ("31/03/2024 02:00", None),
        ("2024-02-30 10:00:00", None),                             # impossible date
        ("2024-13-45 25:61:00", None),
        ("2024-02-29 23:30:00", _utc(2024, 2, 29, 22, 30)),        # leap day
        ("not-a-date", None),
        ("##########", None),
        ("", None),
        (None, None),
        (" 2024-01-05 10:30:00", None),                            # not exactly a format
        ("2024-1-5 10:30:00", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = df.select("t", F.unix_micros(parse_delivery_time("t")).alias("us")).collect()
    for (text, expected), row in zip(cases, got):
        want = None if expected is None else int(expected.timestamp() * 1_000_000)
        assert row["us"] == want, text


def test_local_calendar_fields_at_midnight_and_dst(spark):
    rows = [
        (_utc(2024, 1, 4, 23, 0), dt.date(2024, 1, 5), 0),    # local midnight starts the new day
        (_utc(2024, 1, 4, 22, 59), dt.date(2024, 1, 4), 23),
        (_utc(2024, 7, 4, 22, 0), dt.date(2024, 7, 5), 0),
        (_utc(2024, 10, 27, 0, 30), dt.date(2024, 10, 27), 2),  # both instants of the repeated hour
        (_utc(2024, 10, 27, 1, 30), dt.date(2024, 10, 27), 2),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "ts timestamp")
    got = df.select(local_date("ts").alias("d"), local_hour("ts").alias("h")).collect()
    for (_, day, hour), row in zip(rows, got):
        assert (row["d"], row["h"]) == (day, hour)


def test_half_hours_per_local_day(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 31),), (dt.date(2024, 10, 27),), (dt.date(2024, 6, 1),)], "d date"
    )
    assert [r[0] for r in df.select(half_hours_in_day(F.col("d"))).collect()] == [46, 50, 48]


def test_numbers_with_decimal_comma_and_units(spark):
    cases = [
        ("12,5", "Wh", 12.5), ("12.5", "wh", 12.5), ("0,123", "kWh", 123.0), ("2", "KWH", 2000.0),
        ("-3,2", "Wh", -3.2), ("n/a", "Wh", None), ("-", "Wh", None), ("", "Wh", None),
        (None, "Wh", None), ("1,2,3", "Wh", None), ("9999999", "Wh", 9999999.0), (" 7 ", "Wh", 7.0),
    ]
    df = spark.createDataFrame([(v, u) for v, u, _ in cases], "v string, u string")
    got = df.select(parse_energy_wh("v", "u").alias("wh"), parse_number("v").alias("n")).collect()
    for (text, unit, want), row in zip(cases, got):
        assert row["wh"] == want, (text, unit)
