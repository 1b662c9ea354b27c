"""Fill down: carry the last non-NULL value of a column forward in row order.

This is how a grid row learns which header it sits under. A group is one sheet, which its file
format holds to 1,048,576 rows, so one window per group spreads over the cluster however many
sheets there are, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def fill_down(by: Sequence[str], order: str, value: str) -> Column:
    """The value of ``value`` at the latest row at or before this one (by ``order``) inside the
    same ``by`` group whose ``value`` is not NULL. Of rows at the same place, those with a value
    come first, the smallest leading."""
    rows = (Window.partitionBy(*by).orderBy(F.asc(order), F.asc_nulls_last(value))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.last(value, ignorenulls=True).over(rows)
