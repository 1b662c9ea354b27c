"""Numeric helpers for text cells and wages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paid hours per day; the hourly rate is the annual wage / 52 weeks / 5 days / 8 hours.
HOURS_PER_DAY = 8


# Decimal or scientific notation with optional sign and surrounding spaces. Spark's own
# string-to-double cast also accepts Java forms such as '12d' or '3f', which a cell of hex junk
# can look like, so text must pass this pattern before it is cast.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """Cell text -> double when it is written as a plain number, else NULL."""
    return F.when(is_number_text(text), F.trim(text).try_cast("double"))


def parse_double(text: Column) -> Column:
    """Cell text -> double, surrounding spaces ignored; text that is not a number gives NULL."""
    return to_double(text)


def parse_whole(text: Column) -> Column:
    """Cell text -> bigint: whole numbers and whole-valued decimals such as '12.0'."""
    trimmed = F.when(is_number_text(text), F.trim(text))
    as_long = trimmed.try_cast("long")
    as_dec = trimmed.try_cast("decimal(38,10)")
    from_dec = F.when(as_dec == F.floor(as_dec), as_dec.try_cast("long"))
    return F.coalesce(as_long, from_dec)


def hourly_rate(wage: Column) -> Column:
    """Annual wage -> hourly rate, dividing left to right in double precision."""
    return wage.cast("double") / F.lit(52.0) / F.lit(5.0) / F.lit(8.0)


def daily_cost(rate: Column) -> Column:
    return rate * F.lit(float(HOURS_PER_DAY))
