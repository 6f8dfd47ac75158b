"""Mix sources to target weights by drawing fixed-length blocks of words.

The documents of a source form one stream of words in a pseudorandom order, cut into blocks of equal
length. Each output shard draws how many blocks it takes from every source: a multinomial draw,
conditioned on the sources' totals so that each source meets its target exactly. A source's draws are
numbered across the shards, and a pseudorandom permutation of the source's block numbers, another one
for each pass over the source, turns each draw into a block. So blocks repeat only after all others of
their source were used, and the plan is a join by block number. Nothing but one row per source reaches
the driver. The same documents always give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelfold.settings import saved
from labelfold.llm.text_arrays import text_slices, word_spans
from labelfold.operators.ordering import running_totals

BLOCK_WORDS = 1024
OUTPUT_SHARDS = 64
MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)
# The order of a source's documents is cut into this many independent pieces.
STREAM_PIECES = 1 << 10
_SLOTS_PER_ROW = 4096


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight; a source stops at ``max_repeats`` times its size, and the others take the rest."""
    result = [0.0] * len(sizes)
    active = {k for k, size in enumerate(sizes) if size > 0 and weights[k] > 0}
    left = float(total)
    while active:
        weight = sum(weights[k] for k in active)
        full = {k for k in active if left * weights[k] / weight > max_repeats * sizes[k]}
        for k in full or active:
            result[k] = float(max_repeats * sizes[k]) if full else left * weights[k] / weight
        if not full:
            break
        left -= sum(result[k] for k in full)
        active -= full
    return result


@dataclass(frozen=True)
class SourcePlan:
    """One source's part in the mix; ``number`` is its place in the order of sources."""

    number: int
    source: str | None
    size: int
    target: float

    @property
    def words(self) -> int:
        return round(self.target)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size`` in words (null text: 0) and ``text_hash``."""

    def count(batches):
        for batch in batches:
            for part in text_slices(batch.column(2)):
                own = [batch.column(k).slice(part.first, part.rows) for k in (0, 1, 3)]
                sizes = pa.array(np.diff(word_spans(part)[2]).astype(np.int64))
                yield pa.RecordBatch.from_arrays([own[0], own[1], sizes, own[2]], names=["doc_id", "source", "size", "text_hash"])

    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).alias("source"),
        F.col(text_col).alias("text"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    return rows.mapInArrow(count, "doc_id long, source string, size long, text_hash long")


def plan_sources(sized: DataFrame, weight_cycle: Sequence[float] = WEIGHT_CYCLE, share: float = 1.0,
                 max_repeats: float = MAX_REPEATS) -> list[SourcePlan]:
    """Targets of all sources, in code-point order with null last, whose weights repeat ``weight_cycle``."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()  # one row per source
    rows = sorted(rows, key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in rows]
    weights = [weight_cycle[k % len(weight_cycle)] for k in range(len(rows))]
    wanted = targets(sizes, weights, share * sum(sizes), max_repeats)
    return [SourcePlan(k, row["source"], row["size"], wanted[k]) for k, row in enumerate(rows)]


def shard_draws(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard (row) draws from each source (column); columns sum to ``blocks``."""
    random, left, out = np.random.default_rng(seed), np.array(blocks, dtype=np.int64), []
    for shard in range(shards):
        wanted = -(-int(left.sum()) // (shards - shard))
        drawn = random.multivariate_hypergeometric(left, wanted, method="marginals") if wanted else left * 0
        left = left - drawn
        out.append(drawn)
    return np.array(out, dtype=np.int64).reshape(shards, len(blocks))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. count - 1`` for each key, evaluated at ``index``.

    Four Feistel rounds permute the next power of four; results beyond ``count`` go round again.
    """
    half = np.maximum((np.ceil(np.log2(np.maximum(count, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2), 1).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(1, 5):
            x = (right + key[todo].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((x >> np.uint64(32)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = value >= count.astype(np.uint64)
    return value.astype(np.int64)


def _draws(spark: SparkSession, plan: list[SourcePlan], block_words: int, shards: int, seed: int) -> DataFrame:
    """One row per drawn block: ``number``, ``shard``, ``slot``, ``pass``, ``block`` and ``words`` to take from its start."""
    per_pass = [-(-p.size // block_words) for p in plan]
    slots = []
    for p, blocks in zip(plan, per_pass):
        passes, rest = divmod(p.words, p.size) if p.size else (0, 0)
        slots.append(passes * blocks + -(-rest // block_words))
    drawn = shard_draws(slots, shards, seed)
    before = np.cumsum(drawn, axis=0) - drawn
    rows = [
        (p.number, shard, int(before[shard, p.number]), int(drawn[shard, p.number]), per_pass[p.number], p.size, p.words)
        for p in plan
        for shard in range(shards)
        if drawn[shard, p.number]
    ]
    schema = "number int, shard int, first long, n long, blocks long, size long, total long"

    @F.pandas_udf("long")
    def permute(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), count.to_numpy(), key.to_numpy()))

    each = spark.createDataFrame(rows, schema).select(
        "*", F.explode(F.expr(f"sequence(0L, (n - 1) div {_SLOTS_PER_ROW})")).alias("part")
    )
    each = each.repartition("number", "shard", "part").select(
        "*", F.explode(F.expr(f"sequence(part * {_SLOTS_PER_ROW}, least((part + 1) * {_SLOTS_PER_ROW}, n) - 1)")).alias("k")
    )
    full = F.expr(f"size div {block_words}")  # blocks of whole length
    at = each.withColumn("slot", F.col("first") + F.col("k")).withColumn("pass", F.expr("slot div blocks"))
    at = at.withColumn("place", F.expr("slot % blocks")).withColumn("left", F.expr("total - pass * size"))
    # The last pass takes whole blocks first, then a part of one more.
    partial = F.col("left") < F.col("size")
    among = F.when(partial, full).otherwise(F.col("blocks"))
    fixed = partial & (F.col("place") >= full)
    key = F.col("number") * 1009 + F.col("pass") * 31 + F.lit(seed)
    block = permute(F.when(fixed, F.lit(0)).otherwise(F.col("place")), F.greatest(among, F.lit(1)), key.cast("long"))
    words = F.when(partial, F.least(F.lit(block_words), F.col("left") - F.col("place") * block_words)).otherwise(F.lit(block_words))
    return at.select(
        "number", "shard", "slot", "pass", F.when(fixed, full).otherwise(block).alias("block"), words.cast("long").alias("words")
    )


def word_streams(sized: DataFrame, plan: list[SourcePlan]) -> DataFrame:
    """Add ``number`` of the source and ``start``, the words before the document in its source's stream."""
    spark = sized.sparkSession
    numbers = spark.createDataFrame([(p.source, p.number) for p in plan] or [(None, 0)], "_source string, number int")
    piece = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(STREAM_PIECES))
    joined = sized.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = running_totals(joined, ["number"], [piece, "doc_id", "text_hash"], sum_cols=["size"], piece=piece)
    return placed.withColumn("start", F.col("cum_size") - F.col("size")).drop("cum_size")


def mix(streams: DataFrame, plan: list[SourcePlan], block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS,
        seed: int = 42) -> DataFrame:
    """The mix, one row per stretch of a document in a drawn block.

    ``streams`` is the saved result of :func:`word_streams`. Each row has the output ``shard``, the
    ``slot`` and ``pass`` of the draw, the document (``number``, ``start``, ``doc_id``, ``text_hash``,
    ``size``), and the words taken, ``first_word`` up to ``end_word`` (exclusive), from 0.
    """
    pieces = streams.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    drawn = _draws(streams.sparkSession, plan, block_words, shards, seed)
    begin = F.col("block") * block_words
    joined = pieces.join(drawn, ["number", "block"]).select(
        "shard", "slot", "pass", "number", "start", "doc_id", "text_hash", "size",
        F.greatest(begin - F.col("start"), F.lit(0)).alias("first_word"),
        F.least(begin + F.col("words") - F.col("start"), F.col("size")).alias("end_word"),
    )
    return joined.where("first_word < end_word")


def words_taken(streams: DataFrame, mixed: DataFrame, plan: list[SourcePlan]) -> DataFrame:
    """Per document row: ``doc_id``, ``size``, ``source_size``, ``target`` of its source and ``taken`` words."""
    key = ["number", "start", "doc_id", "text_hash", "size"]
    none = streams.select(*key, F.lit(0).cast("long").alias("taken"), F.lit(1).alias("own"))
    parts = mixed.select(*key, (F.col("end_word") - F.col("first_word")).alias("taken"), F.lit(0).alias("own"))
    totals = none.unionAll(parts).groupBy(*key).agg(F.sum("taken").alias("taken"), F.sum("own").alias("copies"))
    sources = streams.sparkSession.createDataFrame(
        [(p.number, p.size, p.target) for p in plan] or [(0, 0, 0.0)], "number int, source_size long, target double"
    )
    # Repeated rows without words share a start; each keeps a row of its own.
    return totals.withColumn("_copy", F.explode(F.expr("sequence(1, copies)"))).join(F.broadcast(sources), "number").select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def sized_streams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"):
    """The saved word streams of ``docs`` and the plan of their sources."""
    sized = saved(document_sizes(docs, id_col, text_col, source_col), "mix-sizes")
    plan = plan_sources(sized)
    return saved(word_streams(sized, plan), "mix-streams"), plan


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document gives one row for every pass over its source that takes words of it. A row holds the
    stretches taken, each as it stands in the text, joined by line feeds; ``n_chars``, where present,
    follows the text. Documents without words are never drawn.
    """
    streams, plan = sized_streams(docs)
    spans = (
        mix(streams, plan)
        .groupBy("doc_id", "text_hash", "start", "size", "pass")
        .agg(F.array_sort(F.collect_list(F.struct("first_word", "end_word"))).alias("_spans"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "size", "_spans")
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_stretches(text, taken) for text, taken in zip(texts, spans)], dtype=object)

    first, end = F.col("_spans")[0]["first_word"], F.col("_spans")[0]["end_word"]
    whole = (F.size("_spans") == 1) & (first == 0) & (end == F.col("size"))
    spans = spans.select("_id", "_hash", F.when(~whole, F.col("_spans")).alias("_spans"))
    once = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", F.xxhash64("text").alias("_text_hash"))
    once = once.dropDuplicates(["doc_id", "_text_hash"])
    joined = once.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    taken = joined.select("_doc", cut("_doc.text", "_spans").alias("_text"))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return taken.select(*[changed.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])


def _stretches(text: str, spans) -> str:
    """The word stretches of ``text``, adjoining ones together, joined by line feeds; all of it without ``spans``."""
    if spans is None:
        return text
    data = text.encode()
    starts, ends, _ = word_spans(next(text_slices(pa.array([text]))))
    merged: list[list[int]] = []
    for span in spans:
        first, end = span["first_word"], span["end_word"]
        if merged and merged[-1][1] == first:
            merged[-1][1] = end
        else:
            merged.append([first, end])
    return "\n".join(data[starts[a] : ends[b - 1]].decode() for a, b in merged)
