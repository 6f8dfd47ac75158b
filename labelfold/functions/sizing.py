"""Broadcast hints that are backed by a size estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (class lists, catalogs, per-class thresholds) shipped whole to every task.
BROADCAST_BYTES_LIMIT = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, computed from the plan without running it.

    A scan reports its file size, which is compressed for Parquet, so rows may take several times
    as much in memory. Filters and aggregates mostly report their input's size.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES_LIMIT) -> DataFrame:
    """Hint a broadcast join only when ``df`` is estimated at no more than ``max_bytes``.

    Otherwise the join keeps Spark's own choice, and adaptive execution may still broadcast
    it once the real size is known at run time.
    """
    size = estimated_size(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df
