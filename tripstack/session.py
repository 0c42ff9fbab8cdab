"""Where jobs keep intermediate and output stores.

Jobs never pick a machine-local folder on their own: they work under the
shared checkpoint folder of the session, which a cluster names with
``spark.checkpoint.dir``.  Only when no such folder is configured (a laptop or
a test run) is one created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripstack-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tripstack/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that several steps read to a fresh folder, and read them from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
