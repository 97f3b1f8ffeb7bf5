"""Shared working folder for stores, checkpoints and report files.

Jobs that must write (a store, a stream checkpoint, CSV files) take a root
folder. When none is given, a fresh sub-folder of the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) is used, so every executor sees
the same files and lineage can be cut against durable storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may work in a local folder; a cluster may not.
        root = tempfile.mkdtemp(prefix="carelake-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir or pass a folder explicitly"
        )
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused sub-folder of the shared folder, named for its purpose."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write df into the shared folder and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
