"""Exact positions and running totals within groups, without putting a whole group in one task.

A window partitioned by a class label gives each class one task, so a class holding a third of
the rows would be sorted by a single task. Instead the rows are range-partitioned on
``(group, order)`` (Spark samples the keys, so pieces are balanced whatever the skew), each piece
is numbered by a window over ``(group, piece)``, and a small per-piece summary supplies the
offsets (rows and sums of earlier pieces) and the first row of the following piece. The result
is exact and does not depend on the input order or the number of pieces.

The range bounds come from sampling, and the order in which a task sees shuffled rows varies,
so two evaluations of the same range partitioning can cut the pieces differently. The piece
assignment is therefore checkpointed once (a reliable checkpoint in the shared checkpoint
folder), and both the piece summary and the numbered rows read that one copy; a lost executor
re-reads it rather than re-sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelfold.settings import piece_count, shared_root

_PIECE = "_piece"
_LOCAL_POS = "_local_pos"
_PIECE_ROWS = "_piece_rows"


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_cols: Sequence[str] = (),
    next_cols: Sequence[str] = (),
    position_col: str = "position",
    pieces: int | None = None,
    piece: Column | None = None,
    keep_piece: str | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add, per group and in the given order, a 1-based ``position_col``.

    ``group_size_col`` names an output column with the group's row count, taken from the
    piece summary at no extra cost.

    ``keep_piece`` names an output column holding the piece number, so a later pass over a
    subset of these rows in the same order can reuse the pieces instead of sampling again.

    ``piece`` may give a deterministic piece number that never decreases along the order
    within a group (for instance a prefix of a hash-like key); then no range sampling and no
    checkpoint are needed. Without it, pieces come from checkpointed range partitioning.

    For each name ``c`` in ``sum_cols`` adds ``cum_c``, the inclusive running sum; for each name
    in ``next_cols`` adds ``next_c``, the value in the following row of the group (null on the
    group's last row), and ``is_last`` marks that last row. The order must be total within a
    group (end ``order_cols`` with a unique key) for positions to be reproducible.
    """
    group = list(group_cols)
    order = _as_columns(order_cols)
    n = pieces or piece_count(df.sparkSession)

    if piece is not None:
        ranged = df.withColumn(_PIECE, piece)
    else:
        shared_root(df.sparkSession)
        ranged = (
            df.repartitionByRange(n, *[F.col(g) for g in group], *order)
            .withColumn(_PIECE, F.spark_partition_id())
            .checkpoint(eager=True)
        )
    in_piece = Window.partitionBy(*group, _PIECE).orderBy(*order)
    local = ranged.withColumn(_LOCAL_POS, F.row_number().over(in_piece))
    for c in sum_cols:
        local = local.withColumn(
            f"_local_cum_{c}",
            F.sum(c).over(in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    for c in next_cols:
        local = local.withColumn(f"_local_next_{c}", F.lead(c).over(in_piece))

    summary_aggs = [F.count(F.lit(1)).alias(_PIECE_ROWS)]
    summary_aggs += [F.sum(c).alias(f"_piece_sum_{c}") for c in sum_cols]
    summary_aggs += [F.max(F.when(F.col(_LOCAL_POS) == 1, F.col(c))).alias(f"_piece_first_{c}") for c in next_cols]
    summary = local.groupBy(*group, _PIECE).agg(*summary_aggs)

    across = Window.partitionBy(*group).orderBy(_PIECE)
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *group,
        _PIECE,
        _PIECE_ROWS,
        F.coalesce(F.sum(_PIECE_ROWS).over(earlier), F.lit(0)).alias("_offset_rows"),
        *[F.coalesce(F.sum(f"_piece_sum_{c}").over(earlier), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols],
        *[F.lead(f"_piece_first_{c}").over(across).alias(f"_following_first_{c}") for c in next_cols],
        (F.lead(_PIECE).over(across).isNull()).alias("_last_piece"),
        F.sum(_PIECE_ROWS).over(Window.partitionBy(*group)).alias("_group_rows"),
    )

    out = local.join(offsets, [*group, _PIECE])
    at_piece_end = F.col(_LOCAL_POS) == F.col(_PIECE_ROWS)
    out = out.withColumn(position_col, F.col("_offset_rows") + F.col(_LOCAL_POS))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_offset_{c}") + F.col(f"_local_cum_{c}"))
    for c in next_cols:
        out = out.withColumn(
            f"next_{c}", F.when(at_piece_end, F.col(f"_following_first_{c}")).otherwise(F.col(f"_local_next_{c}"))
        )
    if next_cols:
        out = out.withColumn("is_last", at_piece_end & F.col("_last_piece"))
    keep = [c for c in df.columns] + [position_col]
    keep += [f"cum_{c}" for c in sum_cols] + [f"next_{c}" for c in next_cols]
    keep += ["is_last"] if next_cols else []
    if keep_piece:
        out = out.withColumn(keep_piece, F.col(_PIECE))
        keep.append(keep_piece)
    if group_size_col:
        out = out.withColumn(group_size_col, F.col("_group_rows"))
        keep.append(group_size_col)
    return out.select(*keep)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    rank_col: str = "rank",
    pieces: int | None = None,
    piece: Column | None = None,
    group_size_col: str | None = None,
) -> DataFrame:
    """1-based row number within each group under a total order, balanced across tasks."""
    return running_totals(df, group_cols, order_cols, position_col=rank_col, pieces=pieces, piece=piece,
                          group_size_col=group_size_col)
