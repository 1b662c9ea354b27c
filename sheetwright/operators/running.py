"""Running totals per group without holding a whole group in one task.

Rows are cut into blocks: a window sums inside fixed blocks of rows, a small
per-block table holds the totals of all earlier blocks, and a join on the block key adds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def running_totals(df: DataFrame, by: Sequence[str], order: str, values: Sequence[str],
                   outs: Sequence[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``outs[i]``: the sum of ``values[i]`` over rows of the same ``by`` group whose
    integer ``order`` is at or below this row's (ties are not expected)."""
    by = list(by)
    blk = "_rt_blk"
    blocked = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_rows)))
    in_block = (Window.partitionBy(*by, blk).orderBy(order)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocked
    for v, o in zip(values, outs):
        local = local.withColumn(f"_rt_local_{o}", F.sum(v).over(in_block))
    totals = local.groupBy(*by, blk).agg(*[F.sum(v).alias(f"_rt_tot_{o}")
                                          for v, o in zip(values, outs)])
    earlier = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*by, blk, *[
        F.coalesce(F.sum(f"_rt_tot_{o}").over(earlier), F.lit(0)).alias(f"_rt_carry_{o}")
        for o in outs])
    out = local.join(carried, on=[*by, blk], how="left")
    for o in outs:
        out = out.withColumn(o, F.col(f"_rt_local_{o}") + F.col(f"_rt_carry_{o}"))
    return out.drop(blk, *[f"_rt_local_{o}" for o in outs], *[f"_rt_carry_{o}" for o in outs])
