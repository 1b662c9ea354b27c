"""Joins on keys whose NULLs must match each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL-safe equality, keeping one copy of the key columns.

    Catalyst plans ``<=>`` keys as ordinary hash/sort-merge join keys (coalesced value plus
    a null flag), so this shuffles exactly like a plain equi-join.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])
