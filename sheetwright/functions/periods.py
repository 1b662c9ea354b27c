"""Fortnight periods and per-unit file names.

A period is (year, fortnight) with fortnight = day_of_year div 14 inside the calendar year,
so buckets run 0..26: bucket 0 has 13 days and bucket 26 has 2 or 3. It resets every year,
which is why it is not Spark's tumbling ``window(ts, '14 days')``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fortnight(date: Column) -> Column:
    return F.floor(F.dayofyear(date) / F.lit(14)).cast("int")


def year(date: Column) -> Column:
    return F.year(date).cast("int")


def fill_template(template: Column | str, placeholder: str, value: Column) -> Column:
    """Replace ``{placeholder}`` in a name template with a value's text."""
    tmpl = F.lit(template) if isinstance(template, str) else template
    return F.replace(tmpl, F.lit("{" + placeholder + "}"), value.cast("string"))
