"""Session helpers: a tuned builder for local runs and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from hashlib import sha256

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so dates never shift, AQE so shuffle partition counts and
# skewed partitions are re-planned at run time, Arrow for the executor-side workbook codec.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sheetwright",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster the submitter normally owns the session; this helper is for local runs and
    tests, where ``shuffle_partitions`` should match the core count rather than Spark's 200.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any.

    Jobs that cut lineage (iterative label propagation, restartable staging) write there, so
    a lost executor never takes state with it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir() or value
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's written tables, inside the shared checkpoint folder.

    Written tables are how long plans cut lineage and how results survive lost executors, so
    they must live on storage every executor sees; a machine-local folder would not do.
    """
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    return f"{base.rstrip('/')}/sheetwright/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, source: str) -> str:
    """The path of the table ``name`` made from the data folder ``source``: the same in every run, so
    that a run can replace what an earlier one left and readers find it."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for written tables")
    # Spark names a new folder below the configured one for each session
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or base
    return f"{configured.rstrip('/')}/sheetwright/tables/{name}-{sha256(source.encode()).hexdigest()[:12]}"
