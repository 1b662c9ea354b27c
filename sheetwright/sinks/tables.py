"""Writing tables: Parquet stages and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write a Parquet table; by default the path must not exist yet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and return a frame reading it back.

    Everything downstream starts from the written files: lineage is cut and a lost executor
    costs a re-read, not a recomputation of the whole plan.
    """
    write_table(df, path)
    spark: SparkSession = df.sparkSession
    return spark.read.parquet(path)
