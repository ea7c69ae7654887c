"""Session settings the jobs rely on: the shared checkpoint folder and a work root."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Lineage is cut by checkpointing there, so it must be on storage every executor
    reaches (HDFS, object store). Only a session that runs in a single process may leave
    it unset; it then gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder that all executors share")
        root = tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/starmart-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint root and read it back.

    Cuts the lineage like a checkpoint, but later steps read only the columns they use.
    """
    path = new_work_root(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Largest table, in bytes of its values, that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def is_small(df: DataFrame, row_bytes: int) -> bool:
    """Whether the counted rows of `df`, of `row_bytes` each, stay below BROADCAST_BYTES."""
    return df.count() * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast of `df` if it is small."""
    return F.broadcast(df) if is_small(df, row_bytes) else df
