"""Column expressions shared by the jobs (all built-in Spark functions)."""

from enerlake.functions.localtime import (
    local_date,
    local_hour,
    local_micros,
    local_minute,
    month_start,
    parse_delivery_time,
    parse_iso_offset_time,
)
from enerlake.functions.values import exact_mean, exact_sum, parse_energy_wh, parse_number

__all__ = [
    "exact_mean",
    "exact_sum",
    "local_date",
    "local_hour",
    "local_micros",
    "local_minute",
    "month_start",
    "parse_delivery_time",
    "parse_energy_wh",
    "parse_iso_offset_time",
    "parse_number",
]
