"""Pack tokenized documents into fixed-length training sequences with little padding.

A document longer than a sequence is cut into full sequences and a rest. Fitting the rests together is
a cutting-stock problem: which combinations of lengths (patterns) fill a sequence best, and how often
is each used? Column generation solves it on the histogram of lengths: a linear program over the known
patterns prices the lengths, a knapsack over those prices finds the pattern that would help most, and
so on until none does. The counts are rounded down and what is left over is placed first-fit. Where there are
many lengths, long ones are rounded up for the program, and short pieces fill the room that this leaves. Documents
are then ranked within their length class, and the ranks are dealt to the patterns' places. Only the
histogram and the patterns pass through the driver; their size depends on the sequence length alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelfold.settings import saved
from labelfold.llm.text_arrays import text_slices
from labelfold.llm.tokens import ENCODING_SLICE_BYTES, MAX_REMEMBERED_CHUNKS, text_encoder
from labelfold.operators.ordering import running_totals

SEQUENCE_TOKENS = 2048
# The linear program takes at most so many lengths; more are rounded up to a common step.
PROGRAM_LENGTHS = 128
# When lengths are rounded, pieces below one of these shares of the longest fill the room that the program's patterns
# leave. The share that needs the fewest sequences is taken.
FILLING_SHARES = (0, 1 / 8, 1 / 4)
RANKING_PIECES = 1 << 8
# The linear program ends within this share of its optimum.
TOLERANCE = 1e-3
_MAX_COLUMNS = 5000

Pattern = tuple[tuple[int, int], ...]  # (length class, how many), longest first


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The combination of sizes within ``capacity`` with the highest total price (sizes may repeat)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room], last[room] = value[room - 1], -1
        fitting = np.searchsorted(sizes, room, side="right")
        if fitting:
            gains = value[room - sizes[:fitting]] + prices[:fitting]
            best = int(gains.argmax())
            if gains[best] > value[room] + 1e-12:
                value[room], last[room] = gains[best], best
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= sizes[last[room]]
    return value[capacity], counts


def _fractional_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each, from the linear program."""
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    amounts = demand / np.diag(columns)
    for _ in range(_MAX_COLUMNS):
        value, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        if not rising.any():
            break
        ratios = np.where(rising, amounts / np.where(rising, change, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaving] = step
        inverse[leaving] /= change[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(change[others], inverse[leaving])
        columns[:, leaving] = pattern
    return columns, amounts


def cutting_stock(demand: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """How often to use which pattern so that ``demand[size]`` pieces of each size all find a place."""
    sizes = np.array(sorted(size for size, count in demand.items() if count), dtype=np.int64)
    if not len(sizes):
        return {}
    wanted = np.array([demand[size] for size in sizes.tolist()], dtype=np.int64)
    columns, amounts = _fractional_patterns(sizes, wanted.astype(float), capacity)
    used: Counter[Pattern] = Counter()
    left = wanted.copy()
    for k in np.argsort(-amounts, kind="stable"):
        pattern = columns[:, k].astype(np.int64)
        held = pattern > 0
        times = min(int(amounts[k] + 1e-9), int((left[held] // pattern[held]).min()))
        if times > 0:
            left -= times * pattern
            used[tuple((int(sizes[i]), int(pattern[i])) for i in np.flatnonzero(held)[::-1])] += times
    bins: list[tuple[int, Counter]] = []
    for i in range(len(sizes) - 1, -1, -1):  # first fit, longest first; at most a few pieces per pattern
        for _ in range(int(left[i])):
            size = int(sizes[i])
            k = next((k for k, (room, _) in enumerate(bins) if room >= size), None)
            if k is None:
                bins.append((capacity, Counter()))
                k = len(bins) - 1
            bins[k] = (bins[k][0] - size, bins[k][1] + Counter([size]))
    for _, held in bins:
        used[tuple(sorted(held.items(), reverse=True))] += 1
    return dict(used)


def _filled(used: Mapping[Pattern, int], demand: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """The patterns ``used``, with pieces of ``demand`` in their room and in further sequences, longest first."""
    left = {size: demand[size] for size in sorted(demand, reverse=True) if demand[size]}
    filled: Counter[Pattern] = Counter()
    waiting = sorted(used.items(), reverse=True)
    while waiting or left:
        pattern, times = waiting.pop() if waiting else ((), sum(left.values()))
        room, added = capacity - sum(size * count for size, count in pattern), []
        for size, count in left.items():
            if size <= room:
                added.append((size, min(room // size, count)))
                room -= size * added[-1][1]
        now = min([times, *[left[size] // count for size, count in added]])
        for size, count in added:
            left[size] -= now * count
            if not left[size]:
                del left[size]
        filled[(*pattern, *added)] += now
        if pattern and now < times:
            waiting.append((pattern, times - now))
    return dict(filled)


def packing_plan(lengths: Mapping[int, int], capacity: int) -> tuple[int, int, dict[Pattern, int]]:
    """Which patterns to use how often for so many pieces of each length.

    Returns the length from which on lengths are rounded up, the step of this rounding, and the patterns.
    """
    longest = max(lengths, default=1)
    if len(lengths) <= PROGRAM_LENGTHS:
        return longest + 1, 1, cutting_stock(lengths, capacity)
    least = -(-longest // PROGRAM_LENGTHS)
    step = next(step for step in range(least, capacity + 1) if capacity % step == 0)  # so that the longest still fit
    plans = []
    for exact in (int(share * longest) for share in FILLING_SHARES):
        rounded: Counter[int] = Counter()
        for length, count in lengths.items():
            if length >= exact:
                rounded[-(-length // step)] += count
        used = {tuple((size * step, n) for size, n in p): k for p, k in cutting_stock(rounded, capacity // step).items()}
        plans.append((exact, step, _filled(used, {n: count for n, count in lengths.items() if n < exact}, capacity)))
    return min(plans, key=lambda plan: sum(plan[2].values()))


_PIECES = pa.schema([
    ("piece_id", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32())),
])


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    remembered: int = MAX_REMEMBERED_CHUNKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text with ``end_id`` after it and cut it into pieces of at most ``capacity`` ids.

    Returns ``piece_id``, ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers) and, if asked for, the ``ids``. Null texts count as empty ones:
    one piece with the end id. ``remembered`` bounds the chunks of text whose ids a worker keeps: fewer
    take less memory and more time. Save the result before use, since piece ids follow the tasks.
    """
    schema = pa.schema([f for f in _PIECES if with_ids or f.name != "ids"])

    def cut(batches):
        encoder, number = text_encoder(vocabulary, remembered), TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in text_slices(batch.column(1), ENCODING_SLICE_BYTES):
                tokens, begins = encoder.encode(part, end_id)
                counts = np.diff(begins)
                pieces = -(-counts // capacity)
                owner = np.repeat(np.arange(part.rows), pieces)
                start = (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * capacity if len(owner) else owner
                length = np.minimum(counts[owner] - start, capacity)
                first = begins[owner] + start
                checksums = [zlib.crc32(tokens[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                columns = [
                    pa.array(number + np.arange(len(owner))),
                    batch.column(0).take(pa.array(owner + part.first)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(counts[owner]),
                    pa.array(checksums, pa.int64()),
                ]
                if with_ids:  # the pieces lie one after another in the slice's ids
                    offsets = pa.array(np.append(first, len(tokens)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(tokens.astype(np.int32))))
                number += len(owner)
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    fields = "piece_id long, doc_id long, start long, length long, doc_tokens long, ids_crc32 long"
    return rows.mapInArrow(cut, fields + (", ids array<int>" if with_ids else ""))


def assign_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` in the sequence to saved ``pieces``; at most ``capacity`` ids each."""
    spark = pieces.sparkSession
    lengths = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    exact, step, plan = packing_plan(lengths, capacity)
    length = F.col("length")
    sized = pieces.withColumn("_class", F.when(length < exact, length).otherwise(F.ceil(length / step) * step).cast("int"))
    places, first_sequence, rank = [], 0, Counter()
    for pattern, times in sorted(plan.items(), reverse=True):
        for size, each in pattern:
            places.append((size, rank[size], rank[size] + times * each, each, first_sequence))
            rank[size] += times * each
        first_sequence += times
    plan = spark.createDataFrame(places or [(0, 0, 0, 1, 0)], "_class int, _from long, _to long, _each long, _first long")
    piece = F.pmod(F.xxhash64("piece_id"), F.lit(RANKING_PIECES))
    ranked = running_totals(sized, ["_class"], [piece, "piece_id"], position_col="_rank", piece=piece)
    at = F.col("_rank") - 1
    dealt = ranked.join(F.broadcast(plan), "_class").where((at >= F.col("_from")) & (at < F.col("_to")))
    dealt = dealt.withColumn("sequence_id", F.col("_first") + F.floor((at - F.col("_from")) / F.col("_each")))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return dealt.select(*pieces.columns, F.col("sequence_id").cast("long"), offset.cast("long").alias("offset"))


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_TOKENS, remembered: int = MAX_REMEMBERED_CHUNKS
) -> DataFrame:
    """Packed training sequences: every piece with its ``ids``, ``sequence_id`` and ``offset``."""
    pieces = saved(token_pieces(docs, vocabulary, end_id, capacity, remembered=remembered), "token-pieces")
    places = assign_sequences(pieces.select("piece_id", "length"), capacity).drop("length")
    return pieces.join(places, "piece_id").drop("piece_id")
