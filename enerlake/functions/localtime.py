"""Local wall time <-> instant, as built-in column expressions.

Instants are Spark ``TIMESTAMP`` values. Local calendar fields are derived
from the microseconds of the wall-clock time in ``LOCAL_TZ``
(``unix_micros(from_utc_timestamp(ts, zone))``), which does not depend on
the session time zone, so a job gives the same days and hours wherever it
runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enerlake.settings import LOCAL_TZ

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000

# The three text formats of a delivered interval start, as strict patterns.
LOCAL_SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"  # 2024-01-05 10:30:00, local
LOCAL_MINUTES_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"  # 05/01/2024 10:30, local
ISO_OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"  # ...T10:30:00+01:00


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_text_to_instant(text: Column) -> Column:
    """Spark's own string-to-timestamp cast; null for impossible calendar values."""
    return text.try_cast("timestamp")


def wall_to_instant(wall_as_utc: Column, zone: str = LOCAL_TZ) -> Column:
    """Instant of a wall-clock time in ``zone``; null when the zone skips it.

    An ambiguous time (the repeated autumn hour) takes the earlier instant,
    that is the summer offset. A time inside the spring gap does not map back
    to itself and gives null.
    """
    inst = F.to_utc_timestamp(wall_as_utc, zone)
    return F.when(F.from_utc_timestamp(inst, zone) == wall_as_utc, inst)


def parse_iso_offset_time(text: Column | str) -> Column:
    """ISO 8601 text with an explicit offset (``YYYY-MM-DDTHH:MM:SS+HH:MM``), as an instant."""
    text = _col(text)
    return F.when(text.rlike(ISO_OFFSET_PATTERN), _utc_text_to_instant(text))


def parse_delivery_time(text: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Instant of a delivered interval start, or null when it is not valid.

    Accepts ``YYYY-MM-DD HH:MM:SS`` and ``DD/MM/YYYY HH:MM`` as wall time in
    ``zone`` and ``YYYY-MM-DDTHH:MM:SS+HH:MM`` with its own offset. Anything
    else, impossible calendar values and wall times skipped by the zone give
    null. Each text is parsed only by the format whose exact shape it has,
    with Spark's built-in cast (a wall time is read as UTC and then moved to
    ``zone``), so no parse is attempted that is bound to fail.
    """
    text = _col(text)
    seconds = F.when(text.rlike(LOCAL_SECONDS_PATTERN), _utc_text_to_instant(F.concat(text, F.lit("Z"))))
    reordered = F.concat(
        F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2),
        F.lit(" "), F.substring(text, 12, 5), F.lit(":00Z"),
    )
    minutes = F.when(text.rlike(LOCAL_MINUTES_PATTERN), _utc_text_to_instant(reordered))
    return F.coalesce(parse_iso_offset_time(text), wall_to_instant(F.coalesce(seconds, minutes), zone))


def local_micros(ts: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall-clock time of ``ts``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Local calendar date of an instant; local midnight starts the new day."""
    return F.date_from_unix_date(F.floor(local_micros(ts, zone) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_hour(ts: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Local hour of day, 0 to 23."""
    return F.pmod(F.floor(local_micros(ts, zone) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def local_minute(ts: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Local minute of the hour, 0 to 59."""
    return F.pmod(F.floor(local_micros(ts, zone) / F.lit(MICROS_PER_MINUTE)), F.lit(60)).cast("int")


def local_time_of_day_minutes(ts: Column | str, zone: str = LOCAL_TZ) -> Column:
    """Minutes since local midnight, 0 to 1439."""
    return F.pmod(F.floor(local_micros(ts, zone) / F.lit(MICROS_PER_MINUTE)), F.lit(1440)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def hhmm_minutes(text: Column | str) -> Column:
    """Minutes since midnight of an ``HH:MM`` text."""
    text = _col(text)
    return (F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int")).cast("int")
