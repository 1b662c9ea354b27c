"""Shuffling rows whose packed size says little about the work that they make."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bring rows of equal ``keys`` together, in all of the session's shuffle partitions.

    Adaptive execution merges partitions by their packed size. Payroll rows repeat most of their
    neighbours' cells and take a tenth of their space when packed, so merged ones no longer fit in
    memory when they are sorted; and short rows can name long files. It leaves a number that was asked
    for alone.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
