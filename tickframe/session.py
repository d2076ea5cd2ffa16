"""Session helpers: UTC pinning and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in the landing tables are UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from the session (the context's checkpoint directory or
    ``spark.checkpoint.dir``). Only a local-mode session without one gets a
    fresh temporary folder, as in tests; on a cluster a machine-local folder
    would not survive the loss of an executor, so the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared working folder: set spark.checkpoint.dir (or "
                "SparkContext.setCheckpointDir) before running jobs that write tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


_MADE: list[str] = []


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to this run of a job."""
    path = f"{checkpoint_root(spark)}/tickframe/{name}/{uuid.uuid4().hex}"
    _MADE.append(path)
    return path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, computed once and read back from a fresh table under the shared root."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made; nothing happens when it is gone already."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def clear_scratch(spark: SparkSession) -> None:
    """Delete all tables that this process stored under the shared root.

    For long sessions, between jobs: results of earlier jobs can't be read any more.
    """
    while _MADE:
        delete_folder(spark, _MADE.pop())
