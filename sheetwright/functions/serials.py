"""Spreadsheet serial dates: whole days counted from 1899-12-30."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwright.functions.numbers import is_number_text, to_double

SERIAL_EPOCH = "1899-12-30"
# Serials outside this span are not calendar dates a workbook can hold (9999-12-31 is 2958465).
MAX_SERIAL = 2958465


def serial_to_date(text: Column, strict: bool = False) -> Column:
    """Cell text -> date: the epoch plus the cell's number rounded to whole days.

    '45292' and '45292.0' both give 2024-01-01. Text that is not a number, or a number too
    large to be a day count, gives NULL; with ``strict`` such text raises instead.
    """
    if strict:
        number = F.when(is_number_text(text) | text.isNull(), text.cast("double")).otherwise(
            F.raise_error(F.concat(F.lit("not a serial date: "), text)))
    else:
        number = to_double(text)
    days = F.round(number, 0)
    in_range = F.abs(days) <= F.lit(float(MAX_SERIAL) * 40)
    whole = F.when(in_range, days).try_cast("int")
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), whole)


def date_to_serial(date: Column) -> Column:
    """Date -> serial day number, the inverse of ``serial_to_date`` for whole days."""
    return F.datediff(date, F.lit(SERIAL_EPOCH).cast("date"))


def is_plain_serial(text: Column) -> Column:
    """True when the cell is a run of ASCII digits only, as a well-written serial is."""
    return F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))


def is_serial_number(text: Column) -> Column:
    """True when the cell is the text of a number from 1 to the last valid serial."""
    number = to_double(text)
    return F.coalesce((number >= 1) & (number <= MAX_SERIAL), F.lit(False))
