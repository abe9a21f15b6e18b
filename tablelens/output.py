"""Where written results go, and how they are written.

Written tables live under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can read it, so a written table
survives the loss of any executor and cuts the lineage of what follows).
Each write goes to a new sub-folder of its own, so runs never overwrite one
another.  Only in local mode, when the setting is absent, does the library
make a fresh folder of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without direct access to the context (Spark Connect).
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    current = sc.getCheckpointDir() or configured
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tablelens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one written result."""
    return f"{shared_dir(spark)}/tablelens/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (which must not exist) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and return the written table."""
    return write_table(df, new_location(spark, name))
