"""Tables at a stable path that change all at once.

The data of a published table lies in folders that are written once and never changed. A version is
a list of such folders, and writing it is what publishes them: until Spark marks the list complete,
readers find the version before. A new version names the folders of the old one again where nothing
changed, so a small correction to a large table writes little. Nothing is deleted; whoever runs the
table removes old versions when no reader needs them.

Two writers that start from the same version can't both succeed. The later one is told so, and may
start again from the new version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from sheetwright.sinks.folders import committed_at, committed_folders, partition_values

_PARTS = "table string, period string, folder string"


class ChangedMeanwhile(RuntimeError):
    """Another writer published a version first."""


@dataclass(frozen=True)
class Part:
    """One folder of a version: a ``period`` of one of its tables."""

    table: str
    period: str
    folder: str


@dataclass(frozen=True)
class Version:
    number: int
    parts: tuple[Part, ...]


def new_folder(root: str) -> str:
    """A name for a folder of new data under a table's path."""
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the latest version. Of two with the same number the earlier one counts."""
    folders = committed_folders(spark, f"{root.rstrip('/')}/versions", "version=")
    if not folders:
        return 0, None
    number = int(max(folders).rsplit("version=", 1)[1].split("-")[0])
    same = [folder for folder in folders if f"/version={number:010d}-" in folder]
    return number, min(same, key=lambda folder: (committed_at(spark, folder), folder))


def current_version(spark: SparkSession, root: str) -> Version:
    """The version that readers see now; number 0, without parts, before the first one."""
    number, folder = _latest(spark, root)
    if folder is None:
        return Version(0, ())
    rows = spark.read.schema(_PARTS).parquet(folder).collect()
    return Version(number, tuple(Part(*row) for row in rows))


def publish_parts(spark: SparkSession, root: str, parts: list[Part], before: Version) -> Version:
    """Make ``parts`` the next version after ``before``."""
    name = f"version={before.number + 1:010d}-{uuid.uuid4().hex}"
    (spark.createDataFrame([astuple(part) for part in parts], _PARTS).coalesce(1)
     .write.parquet(f"{root.rstrip('/')}/versions/{name}"))
    if not _latest(spark, root)[1].endswith(name):
        raise ChangedMeanwhile(f"another version than {before.number} was published in {root}")
    return Version(before.number + 1, tuple(parts))


def read_version(spark: SparkSession, version: Version, schema, table: str = "data") -> DataFrame:
    """One table of a version, as it was published, whatever is published later."""
    folders = [part.folder for part in version.parts if part.table == table]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Publish ``df`` in place of what the table held, and read it back."""
    spark, folder = df.sparkSession, new_folder(root)
    before = current_version(spark, root)
    df.write.parquet(folder)
    return read_version(spark, publish_parts(spark, root, [Part("data", "", folder)], before), df.schema)


def reuse_table(df: DataFrame, root: str) -> DataFrame:
    """The table as it was published before; only if it never was, publish ``df``."""
    version = current_version(df.sparkSession, root)
    return read_version(df.sparkSession, version, df.schema) if version.number else replace_table(df, root)


def write_by_period(df: DataFrame, root: str, table: str, period: str = "period",
                    near: Sequence[str] = ()) -> list[Part]:
    """Write new data of a table, a folder for each value of ``period``, which must have few. A long
    period is split over several tasks; within a period, rows equal in ``near`` stay together."""
    folder = new_folder(root)
    df.hint("rebalance", *near, period).write.partitionBy(period).parquet(folder)
    return [Part(table, value, f"{folder}/{period}={value}")
            for value in partition_values(df.sparkSession, folder, period)]
