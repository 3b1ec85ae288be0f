"""Session settings and shared working folders.

Jobs that cut lineage (iterative graph algorithms), keep streaming state or
stage intermediate tables write under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only when it is unset (local runs and tests) does
:func:`work_root` pick a fresh local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "statuslake",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Timestamps are UTC, AQE re-plans joins and coalesces small shuffles at run
    time, and partition overwrites are dynamic so a job replaces only the
    partitions it writes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Only a local session may go without one: it gets a fresh local folder.  On a cluster
    every machine would write to its own disk, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        current = tempfile.mkdtemp(prefix="statuslake-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def work_root(spark: SparkSession) -> str:
    """Folder for staged tables and stream state: beside the checkpoint folder."""
    root = checkpoint_root(spark)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under :func:`work_root` for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts lineage, and is computed once however many branches use it; the files outlive
    any executor.  Parquet holds at least a hundred rows in memory, and reads thousands at
    once; where single rows take megabytes, ``rows_per_file`` keeps that low.
    """
    path = new_work_dir(df.sparkSession, name) + "/table"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
