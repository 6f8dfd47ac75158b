"""Remove passages that an earlier document, or an earlier place of the same one, already has.

Texts are cut into chunks where a rolling gear hash of the bytes is lowest among its neighbours. So the cuts
depend on the bytes around them alone, and words inserted earlier in a text move no later cut. Chunks are
compared by their 128-bit digests. The first occurrence of a chunk, by document id and place, owns it. A run
of chunks that others own is where a repeated passage shows; at both ends the text is compared with the
owner's byte by byte, so that the passage goes from its first whole word to its last. It is removed if it
then has ``PASSAGE_BYTES`` or more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.llm.storage import small_side
from labelfold.llm.text_arrays import IS_SPACE, TextSlice, text_slices
from labelfold.settings import saved

# Repeated text is a passage, not a common phrase, from this length on.
PASSAGE_BYTES = 120
# A cut has the lowest hash among so many neighbouring bytes; chunks have some 50 bytes.
WINDOW = 80
# Of two cuts that are nearer than this, the one with the lower hash stays.
SHORTEST_CHUNK = 24
# The owner's text is compared for so many bytes beyond a run of chunks.
BESIDE_BYTES = 160
# A passage's edge is moved to the next word boundary, unless that is further away than this.
MAX_WORD_BYTES = 40
_HASHED_BYTES = 16
_GEAR = np.random.default_rng(31).integers(0, 2**16, 256, dtype=np.uint16)
# ASCII letters and digits, and characters of two bytes. Many scripts of longer ones have no spaces.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 0xE0)]] = True


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte: ``h = 2 h + gear[byte]`` modulo 2^16, so over the last 16 bytes.

    The sum over 16 bytes is built by doubling: 1, 2, 4, 8 and then 16 bytes at a time.
    """
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << np.uint16(width)
    return hashes


def cut_points(part: TextSlice) -> np.ndarray:
    """Where in ``part.data`` chunks begin, apart from the beginnings of the texts."""
    size, first = len(part.data), part.ends[:-1]
    places = np.maximum(np.diff(part.ends) - _HASHED_BYTES + 1, 0)
    windows = np.where(places > 0, np.maximum(places - WINDOW + 1, 1), 0)

    def within(counts: np.ndarray) -> np.ndarray:
        change = np.bincount(first, counts > 0, size + 1) - np.bincount(first + counts, counts > 0, size + 1)
        return np.cumsum(change[:size]) > 0

    inside = within(places)
    hashes = np.full(size, 2**16 - 1, dtype=np.uint16)
    hashes[: max(size - _HASHED_BYTES + 1, 0)] = np.maximum(gear_hashes(part.data)[_HASHED_BYTES - 1 :], 1)
    hashes[~inside] = 2**16 - 1
    # The lowest hash of the window from each byte on, then the highest of these among a byte's windows.
    lowest = hashes.copy()
    for step in (1, 2, 4, 8, 16, 32, WINDOW - 64):
        lowest[:-step] = np.minimum(lowest[:-step], lowest[step:])
    lowest[~within(windows)] = 0
    for step in (1, 2, 4, 8, 16, 32, WINDOW - 64):
        lowest[step:] = np.maximum(lowest[step:], lowest[:-step])
    cuts = np.flatnonzero((lowest == hashes) & inside)
    if len(cuts) < 2:
        return cuts
    # Text that repeats itself at short distance ties throughout: both ends stay, and one in 40 bytes between.
    tied = (hashes[cuts[1:]] == hashes[cuts[:-1]]) & (np.diff(cuts) < WINDOW)
    begins = np.flatnonzero(np.append(True, ~tied))
    run = np.cumsum(np.append(True, ~tied)) - 1
    bucket = (cuts - cuts[begins[run]]) // (WINDOW // 2)
    cuts = cuts[np.append(True, ~tied) | np.append(~tied, True) | np.append(True, np.diff(bucket) != 0)]
    text, height = np.searchsorted(part.ends, cuts, side="right"), hashes[cuts]
    near = (np.diff(cuts) < SHORTEST_CHUNK) & (text[1:] == text[:-1])
    higher = near & (height[1:] >= height[:-1])
    return cuts[~(np.append(False, higher) | np.append(near & ~higher, False))]


def chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of every chunk; too short ones at either end of a text are left out."""
    bounds = np.unique(np.concatenate([part.ends, cut_points(part)]))
    begins, lengths = bounds[:-1], np.diff(bounds)
    at_end = np.isin(begins, part.ends) | np.isin(bounds[1:], part.ends)
    kept = (lengths >= SHORTEST_CHUNK) | ~at_end
    return begins[kept], lengths[kept]


_CHUNKS = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_hash", "begin", "length", "digest_a", "digest_b")])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` of every row."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )


def text_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every chunk: its document (``doc_id``, ``text_hash``), first byte, length and digest in two halves."""

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch.column(2)):
                data, (begins, lengths) = part.data.tobytes(), chunks(part)
                digests = [
                    hashlib.blake2b(data[a : a + n], digest_size=16).digest() for a, n in zip(begins.tolist(), lengths.tolist())
                ]
                halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
                row = np.searchsorted(part.ends, begins, side="right") - 1
                at = pa.array(row + part.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(begins - part.ends[row], pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                    schema=_CHUNKS,
                )

    return _keyed(docs, id_col, text_col).mapInArrow(cut, ", ".join(f"{name} long" for name in _CHUNKS.names))


def _run_edges(found: str) -> Column:
    """The two ends of each run of adjoining chunks in the sorted array ``found``, as ``at``, ``opens`` and ``owner``."""
    end = lambda x: x["begin"] + x["owner"]["length"]
    chunk = lambda k: F.get(F.col(found), k)
    first = F.filter(found, lambda x, k: F.coalesce(x["begin"] > end(chunk(k - 1)), F.lit(True)))
    last = F.filter(found, lambda x, k: F.coalesce(end(x) < chunk(k + 1)["begin"], F.lit(True)))
    edge = lambda at, opens, x: F.struct(at.alias("at"), F.lit(opens).alias("opens"), x["owner"].alias("owner"))
    return F.concat(
        F.transform(first, lambda x: edge(x["begin"], True, x)),
        F.transform(last, lambda x: edge(end(x), False, x)),
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``edges`` of what other places own, per document (``doc_id``, ``text_hash``).

    An edge is the byte ``at`` which a run of repeated chunks ``opens`` or ends, with the owner's bytes
    ``beside`` it. Most chunks occur once. They are sorted out by a count over half of their digest, which
    shuffles two numbers a chunk; only the others are kept and compared by the whole digest.
    """
    cut = text_chunks(docs, id_col, text_col)
    digest, place = ["digest_a", "digest_b"], ["doc_id", "text_hash", "begin", "length"]
    frequent = saved(cut.groupBy("digest_a").count().where("count > 1").select("digest_a"), "repeated-digests")
    repeated = saved(cut.join(frequent, "digest_a"), "repeated-chunks")
    owners = saved(repeated.groupBy(*digest).agg(F.min(F.struct(*place)).alias("owner")), "chunk-owners")
    # A chunk close behind its owner, as in a line of dashes, is no second copy.
    same_text = F.col("doc_id").eqNullSafe(F.col("owner.doc_id")) & (F.col("text_hash") == F.col("owner.text_hash"))
    copies = repeated.join(owners, digest).where(~(same_text & (F.col("begin") < F.col("owner.begin") + PASSAGE_BYTES)))
    found = copies.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("begin", "owner"))).alias("found"))
    edges = saved(found.select("doc_id", "text_hash", F.inline(_run_edges("found"))), "passage-edges")

    owning = small_side(saved(edges.select("owner.*").distinct(), "edge-owners")).alias("o")
    texts = _keyed(docs, id_col, text_col).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("t.text_hash") == F.col("o.text_hash"))
    data, begin = F.col("t.text").cast("binary"), F.col("o.begin").cast("int")
    before = F.least(begin, F.lit(BESIDE_BYTES))
    beside = texts.join(owning, same).select(
        F.struct("o.doc_id", "o.text_hash", "o.begin", "o.length").alias("owner"),
        F.substring(data, begin - before + 1, before).alias("before"),
        F.substring(data, begin + F.col("o.length").cast("int") + 1, F.lit(BESIDE_BYTES)).alias("after"),
    )
    beside = saved(beside.distinct(), "owners-text")
    edge = F.struct("at", "opens", F.when(F.col("opens"), F.col("before")).otherwise(F.col("after")).alias("beside"))
    return edges.join(beside, "owner").groupBy("doc_id", "text_hash").agg(F.collect_set(edge).alias("edges"))


def _common(one: bytes, other: bytes) -> int:
    """How many first bytes are the same."""
    return next((k for k, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))


def _word_edge(data: bytes, at: int, step: int) -> int:
    """The nearest word boundary from ``at`` on in the direction ``step``; in a long word, a character's."""

    def splits_character(k: int) -> bool:
        return 0 < k < len(data) and data[k] & 0xC0 == 0x80

    for k in range(at, at + step * MAX_WORD_BYTES, step):
        if not splits_character(k) and not (0 < k < len(data) and _IN_WORD[data[k - 1]] and _IN_WORD[data[k]]):
            return k
    while splits_character(at):
        at += step
    return at


def without_passages(text: str, edges) -> str:
    """``text`` without the passages between ``edges``, each extended as far as the owner's text is the same."""
    data, kept, last = text.encode(), [], 0
    ordered = sorted((e["at"], e["beside"]) for e in edges)
    for (begin, before), (end, after) in zip(ordered[::2], ordered[1::2]):
        begin -= _common(data[max(begin - BESIDE_BYTES, 0) : begin][::-1], before[::-1])
        end += _common(data[end : end + BESIDE_BYTES], after)
        if end - begin < PASSAGE_BYTES:
            continue
        begin = _word_edge(data, begin, 1)
        while 0 < begin < end and IS_SPACE[data[begin]]:  # keeps the words around the passage apart
            begin += 1
        end = _word_edge(data, end, -1)
        kept.append(data[last:begin])
        last = max(last, end)
    return b"".join([*kept, data[last:]]).decode()


def dedupe_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of their texts; all columns stay.

    A text that repeats earlier ones altogether becomes empty, and its row stays. Null texts stay null.
    Rows that repeat both id and text count as one document and keep equal texts.
    """
    found = repeated_passages(docs, id_col, text_col).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("edges").alias("_edges")
    )

    @F.pandas_udf("string")
    def clean(texts: pd.Series, edges: pd.Series) -> pd.Series:
        return pd.Series([t if e is None or t is None else without_passages(t, e) for t, e in zip(texts, edges)], dtype=object)

    same = docs[id_col].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_hash"])
    text = clean(docs[text_col], found["_edges"])
    return docs.join(found, same, "left").select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
