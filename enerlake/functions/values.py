"""Numbers as delivered (decimal comma, units) and order-independent sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after the decimal comma became a dot: optional sign,
# digits with an optional fraction, optional exponent, optional spaces around.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Exact type used to add up energies: a sum does not depend on row order, so
# every run (and every engine) gives the same total to the last bit.
EXACT_TYPE = "decimal(24,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str, decimal_comma: bool = True) -> Column:
    """Double value of a delivered number text; null when it is not a number."""
    text = _col(text)
    if decimal_comma:
        text = F.regexp_replace(text, ",", ".")
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def parse_energy_wh(value_text: Column | str, unit: Column | str) -> Column:
    """Energy in Wh: kWh (any case) is multiplied by 1000, anything else kept."""
    value = parse_number(value_text)
    return F.when(F.lower(_col(unit)) == F.lit("kwh"), value * F.lit(1000.0)).otherwise(value)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double column, added exactly and returned as double."""
    return F.sum(_col(c).cast(EXACT_TYPE)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Mean of a double column from an exact sum; null for an empty group."""
    c = _col(c)
    return F.sum(c.cast(EXACT_TYPE)).cast("double") / F.count(c)
