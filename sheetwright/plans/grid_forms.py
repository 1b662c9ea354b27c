"""The two shapes of a cell grid.

Wide: ``filepath, sheet, row, A, B, ...`` with one text column per spreadsheet column, as a
headerless all-text read gives it. List: ``filepath, sheet, row, cells`` with one array of
cell texts per row, which has no fixed width and so holds sheets of any width in one schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.functions.grid import cell_columns, letter


def last_filled_length(cells: F.Column) -> F.Column:
    """1-based index of the last non-NULL cell, 0 for an all-NULL row."""
    positions = F.transform(cells, lambda c, i: F.when(c.isNotNull(), i + 1))
    return F.coalesce(F.array_max(positions), F.lit(0))


def lettered_to_list(grid: DataFrame) -> DataFrame:
    """Wide -> list form; trailing NULL cells are dropped, inner NULLs stay in place."""
    full = F.array(*[F.col(c) for c in cell_columns(grid.columns)])
    return grid.select("filepath", "sheet", "row",
                       F.slice(full, 1, last_filled_length(full)).alias("cells"))


def list_to_lettered(grid: DataFrame, width: int) -> DataFrame:
    """List -> wide form with ``width`` lettered columns, padded with NULL.

    Cells past ``width`` are not silently cut: a row wider than ``width`` fails the job.
    """
    too_wide = F.size("cells") > F.lit(width)
    checked = grid.withColumn(
        "cells", F.when(too_wide, F.raise_error(F.lit(f"row wider than {width} columns")))
        .otherwise(F.col("cells")))
    return checked.select("filepath", "sheet", "row",
                          *[F.get("cells", F.lit(i)).alias(letter(i)) for i in range(width)])
