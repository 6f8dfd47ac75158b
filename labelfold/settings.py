"""Session-level settings the operators share: piece counts and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def piece_count(spark: SparkSession) -> int:
    """Number of ordered pieces used to split a large group across tasks."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def shared_root(spark: SparkSession) -> str:
    """The folder that driver and executors share for intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir``, else the one set on the Spark context. A
    local session without either gets a temporary folder of its own. On a cluster there is no
    such fallback, since executors would not see each other's files.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="labelfold-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job's written outputs."""
    return f"{shared_root(spark)}/labelfold/{name}-{uuid.uuid4().hex[:12]}"


def saved(df, name: str):
    """Write ``df`` once to the shared folder and read it back.

    Later readers take the written rows instead of computing them again, also after an executor
    is lost. Unlike a checkpoint, the copy forgets how it was partitioned, so that a join on it
    shuffles both sides and adaptive execution can split a skewed key.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df):
    """Compute ``df`` once into a reliable checkpoint in the shared folder and return it.

    For small intermediate results read by several branches of one plan: each branch then
    reads the checkpoint instead of recomputing the chain, and a lost executor re-reads it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
