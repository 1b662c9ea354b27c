"""Combining frames and listing values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack frames by column name, filling columns a frame lacks with NULL; with
    ``distinct`` identical rows appear once (``DataFrame.union`` alone keeps them)."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.distinct() if distinct else out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of a column, sorted (NULL first)."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``by`` group (one total row when ``by`` is empty)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def sorted_records(df: DataFrame, keys: Sequence[str], limit: int | None = None) -> DataFrame:
    """Rows sorted by ``keys`` ascending with NULLs last (a range-partitioned global sort),
    optionally only the first ``limit``."""
    out = df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    return out.limit(limit) if limit is not None else out
