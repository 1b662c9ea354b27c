"""Consecutive row numbers in a total order, computed across the whole cluster.

``row_number() over (order by ...)`` with no partition runs in a single task. Here the rows
are range-partitioned and sorted by the order, each row takes its position inside its
partition from ``monotonically_increasing_id`` (partition id in the upper bits), the frame is
written as a table so the ids are frozen, and a table with one row per partition turns local
positions into global ones. Numbers inside groups subtract each group's first number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetwright.operators.joins import join_null_safe
from sheetwright.operators.spread import shuffle_partitions
from sheetwright.session import work_path
from sheetwright.sinks.tables import materialize

_LOCAL_BITS = 33


def _sort_columns(by: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(b).asc_nulls_last() for b in by] + list(order)


def sequence_numbers(df: DataFrame, order: Sequence[Column], out: str,
                     by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: 1-based consecutive numbers in ``order`` (within each ``by`` group).

    The order should be total (unique); ties are numbered in an arbitrary but fixed way.
    Needs a checkpoint folder (``spark.checkpoint.dir``) to freeze the ids. Sorted rows take little
    space there, as a table's columns are packed.
    """
    cols = _sort_columns(by, order)
    mid, path = "_seq_mid", work_path(df.sparkSession, "sequence")
    # with a number, adaptive execution can't merge parts into ones too large to sort in memory
    parts = shuffle_partitions(df.sparkSession)
    frozen = materialize(df.repartitionByRange(parts, *cols).sortWithinPartitions(*cols)
                         .withColumn(mid, F.monotonically_increasing_id()), f"{path}/rows")
    part = F.shiftright(F.col(mid), _LOCAL_BITS)
    local = F.col(mid).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    tagged = frozen.withColumn("_seq_part", part).withColumn("_seq_local", local)

    # One row per partition: how many rows precede it. Its size is the partition count.
    sizes = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_seq_part",
                           F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_off"))
    numbered = (tagged.join(F.broadcast(offsets), "_seq_part")
                .withColumn(out, F.col("_seq_off") + F.col("_seq_local") + 1))
    if by:
        # Written, so that its size is known and a small one is broadcast.
        firsts = materialize(numbered.groupBy(*by).agg(F.min(out).alias("_seq_first")),
                             f"{path}/groups")
        numbered = (join_null_safe(numbered, firsts, by)
                    .withColumn(out, F.col(out) - F.col("_seq_first") + 1).drop("_seq_first"))
    return numbered.drop(mid, "_seq_part", "_seq_local", "_seq_off")

