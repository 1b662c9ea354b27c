"""Reading the staged tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_stage(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one staged Parquet path or several, merging differing column sets by name.

    Without ``mergeSchema`` Spark takes one file's schema and silently loses the columns
    only other files carry, e.g. a grid staged wider in some sheets.
    """
    return spark.read.option("mergeSchema", "true").parquet(*paths)
