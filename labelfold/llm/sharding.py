"""Shards of near-equal size in which rows with the same text stay together.

Longest-processing-time scheduling: groups go, largest first, to the shard with the least load, kept
in a heap. A corpus has too many groups to schedule one by one, so groups are first bundled by the
hash of their text into a fixed number of bundles. A bundle holds whole groups, and one large group
dominates its bundle, so the largest groups are still placed first and the many small bundles level
the loads. Only the bundles' sizes reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.operators.ordering import running_totals

BUNDLES = 1 << 16
# Rows of a shard are numbered in this many independent pieces.
NUMBERING_PIECES = 1 << 10
ROW_OVERHEAD_BYTES = 8


def least_loaded(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each key: largest size first (ties: smaller key), each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def text_size(text: Column) -> Column:
    """Stored size of a row: its text's UTF-8 bytes (null: none) and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_OVERHEAD_BYTES)


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    bundles: int = BUNDLES,
) -> DataFrame:
    """Per row: id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its position in the shard from 0.

    Every row gets a slot of its own, also rows that repeat an id or have none. A null text counts as
    an empty one. A group of equal texts that exceeds an even share makes its shard larger than the
    others, since groups are never split.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col),
        text_size(F.col(text_col)).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(bundles)).cast("int").alias("_bundle"),
    )
    sizes = rows.groupBy("_bundle").agg(F.sum("size").alias("size"))
    placed = least_loaded({row["_bundle"]: row["size"] for row in sizes.toLocalIterator()}, shards)
    plan = docs.sparkSession.createDataFrame(list(placed.items()) or [(0, 0)], "_bundle int, shard int")
    piece = F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(NUMBERING_PIECES))
    numbered = running_totals(
        rows.join(F.broadcast(plan), "_bundle"),
        ["shard"],
        [piece, id_col, "text_crc32"],
        position_col="_position",
        piece=piece,
    )
    return numbered.select(id_col, "size", "text_crc32", "shard", (F.col("_position") - 1).cast("long").alias("slot"))
