"""Where jobs put intermediate and output folders they create themselves.

The shared folder named by ``spark.checkpoint.dir`` holds them, so every
executor of a cluster sees the same files.  When the setting is missing in a
local session (tests, a laptop), a fresh temporary folder is made and set;
on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="graphshard-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.conf.get("spark.checkpoint.dir", None) or root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (not created yet)."""
    root = checkpoint_root(spark)
    return os.path.join(root, "graphshard", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived table to the checkpoint folder once, for a job that reads it twice.

    Reliable checkpoints survive lost executors, unlike cached or locally
    checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a table of a repeated computation to files and read it back, as ``materialize`` does.

    Spark then knows its true size.  A checkpoint keeps the estimate of the plan behind it, which
    multiplies with every join: over many rounds that number alone takes longer than the work.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
