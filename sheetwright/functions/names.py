"""Name columns: splitting a written full name and composing one back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _token(text: Column, delimiter: str, position: int) -> Column:
    # try_element_at gives NULL for a missing token instead of raising under ANSI mode.
    return F.try_element_at(F.split(text, delimiter), F.lit(position))


def split_name(text: Column, style: str) -> tuple[Column, Column]:
    """Split a full-name cell into (first_name, last_name) by token rules.

    ``last_comma_first`` ("Last, First"): first is the second space token and last is the
    text before the first comma, so "Van Dyke, Bo" yields first name "Dyke,".
    ``first_space_last`` ("First Last"): the first and second space tokens, so
    "Mary Ann Lee" yields ("Mary", "Ann") and "Cher" yields ("Cher", NULL).
    """
    if style == "last_comma_first":
        return _token(text, " ", 2), _token(text, ",", 1)
    if style == "first_space_last":
        return _token(text, " ", 1), _token(text, " ", 2)
    raise ValueError(f"unknown name style {style!r}")


def full_name(first: Column, last: Column, style: str) -> Column:
    """Compose a full name; NULL when either part is NULL (``concat`` propagates NULL)."""
    if style == "first_space_last":
        return F.concat(first, F.lit(" "), last)
    if style == "last_comma_first":
        return F.concat(last, F.lit(", "), first)
    raise ValueError(f"unknown name style {style!r}")
