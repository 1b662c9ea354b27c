"""Keep one row per key: the first by a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys`` (NULLs equal), the one ranked first by ``order``.

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the shuffle, so a
    hot key is cut to one row per map task before it crosses the network; the final limit
    then sees at most one row per upstream task for it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "_kf_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def ranked(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
           out: str = "copy_rank") -> DataFrame:
    """Number the rows of each key from 1 in ``order`` without dropping any."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))
