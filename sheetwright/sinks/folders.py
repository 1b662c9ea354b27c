"""Committed sub-folders of a table folder.

Spark writes a folder's files under ``_temporary`` and marks the folder complete with a
``_SUCCESS`` file only when the whole job commits. Readers here only ever see folders that
carry that marker, so a job stopped half-way (or retried after a lost executor) never
exposes partial output, and nothing has to be deleted to recover.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_folders(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Sub-folders of ``root`` whose names start with ``prefix`` and hold ``_SUCCESS``,
    sorted by name. The listing is metadata (one entry per committed write), not data."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(status.getPath().toString())
    return sorted(out)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def partition_values(spark: SparkSession, root: str, column: str) -> list[str]:
    """The values that a table written with ``partitionBy(column)`` has folders for."""
    fs, hroot = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hroot) if status.isDirectory()]
    return sorted(name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}="))


def committed_at(spark: SparkSession, folder: str) -> int:
    """When a folder was marked complete, by its storage's clock."""
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    return fs.getFileStatus(marker).getModificationTime()


def open_storage(uri: str):
    """For tasks: (file system, path) of a local path, a 'file:' URI or any URI pyarrow knows."""
    from pyarrow import fs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
