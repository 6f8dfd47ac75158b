"""Fingerprints of documents that tell how near two texts are by edit distance (order MinHash).

A text is taken as its stretches of ``STRETCH`` characters. Each is numbered by its occurrence in the text, so
that repeats count, and hashed into one of ``SLOTS`` slots. Every slot keeps its ``TUPLE`` smallest stretches,
puts them back in the order in which the text has them, and hashes them as a tuple. Two texts agree in a slot
only if they share these stretches in the same order. So moving a passage counts as a change, which it does not
when sets of stretches are compared.

A fingerprint is a string of four hexadecimal digits a slot. Slots without a stretch are 0000, which short
texts have many of; such a slot is left out where both texts have it so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.llm.text_arrays import TextSlice, mixed, span_hashes, text_slices
from labelfold.settings import saved

STRETCH = 12
TUPLE = 2
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
# Of long texts only the stretches with the smallest hashes are sorted: about so many a slot.
CANDIDATES = 24
SLICE_BYTES = 1 << 18

_NEXT_OCCURRENCE = np.uint64(0xD1B54A32D192ED03)
_OWNER = np.uint64(0x8CB92BA72F3D8DD7)
_PLACES = np.random.default_rng(71).integers(1, 2**63, TUPLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _stretches(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text of every stretch, and the number of characters of each text.

    A text of fewer than ``STRETCH`` characters is one stretch, an empty one has none.
    """
    begins = np.flatnonzero((part.data & 0xC0) != 0x80)
    firsts = np.searchsorted(begins, part.ends)
    n_chars = np.diff(firsts)
    counts = np.where(n_chars > 0, np.maximum(n_chars - STRETCH + 1, 1), 0)
    owner = np.repeat(np.arange(part.rows), counts)
    at = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner] + firsts[owner]
    begins = np.append(begins, len(part.data))
    hashes = span_hashes(part.data, begins[at], begins[np.minimum(at + STRETCH, firsts[owner + 1])])
    return hashes, owner, n_chars


def _numbered(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of the stretches together with how often their text had them before."""
    keys = hashes ^ (owner.astype(np.uint64) * _OWNER)
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[1:] |= equal
    repeated[:-1] |= equal
    rows = order[repeated]
    rows = rows[np.lexsort((rows, keys[rows]))]
    starts = np.flatnonzero(np.append(True, keys[rows][1:] != keys[rows][:-1])) if len(rows) else rows
    before = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    numbered = hashes.copy()
    numbered[rows] += before.astype(np.uint64) * _NEXT_OCCURRENCE
    return mixed(numbered)


def _places(groups: np.ndarray) -> np.ndarray:
    """Place of each element in its run of equal values."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def order_minhash(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each text (a row of ``SLOTS`` 16-bit numbers), and its number of characters."""
    hashes, owner, n_chars = _stretches(part)
    values = _numbered(hashes, owner)
    slots = owner * SLOTS + (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    share = np.minimum(CANDIDATES * SLOTS / np.maximum(n_chars, 1), 1)
    limits = np.minimum(share * 2.0**64, 2.0**64 - 2048).astype(np.uint64)
    small = (values << np.uint64(SLOT_BITS) <= limits[owner]) | (share == 1)[owner]
    held = np.bincount(slots[small], minlength=part.rows * SLOTS).reshape(-1, SLOTS)
    small |= (held.min(axis=1) < TUPLE)[owner]  # a slot would lack some: sort all of that text

    rows = np.flatnonzero(small)
    rows = rows[np.lexsort((values[rows], slots[rows]))]
    rows = rows[_places(slots[rows]) < TUPLE]
    rows = rows[np.lexsort((rows, slots[rows]))]  # back in text order
    place = _places(slots[rows])
    tuples = np.zeros(part.rows * SLOTS, dtype=np.uint64)
    for k in range(TUPLE):
        here = rows[place == k]
        tuples[slots[here]] += hashes[here] * _PLACES[k]
    codes = mixed(tuples) % np.uint64(65535) + np.uint64(1)
    codes[np.bincount(slots[rows], minlength=len(codes)) == 0] = 0
    return codes.astype(np.uint16).reshape(-1, SLOTS), n_chars


def likeness(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of slots in which each pair of rows agrees; 1 for two empty texts."""
    used = (codes > 0) | (others > 0)
    agree = ((codes == others) & used).sum(axis=1)
    return np.where(used.any(axis=1), agree / np.maximum(used.sum(axis=1), 1), 1.0)


def _strings(codes: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in codes.astype(">u2")]


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = [order_minhash(part) for part in text_slices(texts, SLICE_BYTES)]
    return np.concatenate([codes for codes, _ in found]), np.concatenate([n_chars for _, n_chars in found])


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_chars`` and ``fingerprint`` of every row; a null text counts as an empty one."""

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch.column(1), SLICE_BYTES):
                codes, n_chars = order_minhash(part)
                columns = [batch.column(0).slice(part.first, part.rows), pa.array(n_chars), pa.array(_strings(codes))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_chars", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"id {id_type}, n_chars long, fingerprint string").withColumnRenamed("id", id_col)


def spliced(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + other[:cut]


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
_FIELDS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(ids: pa.Array, texts: Sequence[str], following: Sequence[str], codes, n_chars, next_codes) -> list[pa.Array]:
    """Columns of ``_COMPARED`` for texts, each with the one that follows it."""
    edited = [spliced(text, other) for text, other in zip(texts, following)]
    edited_codes, _ = _codes(pa.array(edited, pa.large_string()))
    return [
        ids, pa.array(n_chars), pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array(_strings(codes)), pa.array(_strings(edited_codes)),
        pa.array(likeness(codes, edited_codes)), pa.array(likeness(codes, next_codes)),
    ]


def _compare_sorted(batches):
    """Compare each row of a sorted partition with the next; the last one waits, with the partition's first text."""
    schema = _COMPARED.append(pa.field("part", pa.int32())).append(pa.field("first", pa.string())).append(pa.field("last", pa.string()))
    first = waiting = None
    for batch in batches:
        for part in text_slices(batch.column("text"), SLICE_BYTES):
            codes, n_chars = order_minhash(part)
            ids = batch.column("doc_id").slice(part.first, part.rows)
            texts = batch.column("text").slice(part.first, part.rows).to_pylist()
            if waiting is None:
                first = texts[0]
            else:
                ids, texts = pa.concat_arrays([waiting[0], ids]), [waiting[1], *texts]
                codes, n_chars = np.concatenate([waiting[2], codes]), np.concatenate([waiting[3], n_chars])
            waiting = ids[-1:], texts[-1], codes[-1:], n_chars[-1:]
            if len(texts) > 1:
                columns = _compared(ids[:-1], texts[:-1], texts[1:], codes[:-1], n_chars[:-1], codes[1:])
                columns += [pa.nulls(len(texts) - 1, field.type) for field in list(schema)[len(columns) :]]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
    if waiting is not None:
        row = {"doc_id": waiting[0][0].as_py(), "part": TaskContext.get().partitionId(), "first": first, "last": waiting[1]}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def _compare_pairs(batches):
    """The same for rows that hold both texts."""
    for batch in batches:
        if len(batch):
            codes, n_chars = _codes(batch.column("text"))
            next_codes, _ = _codes(batch.column("following"))
            texts, following = batch.column("text").to_pylist(), batch.column("following").to_pylist()
            columns = _compared(batch.column("doc_id"), texts, following, codes, n_chars, next_codes)
            yield pa.RecordBatch.from_arrays(columns, schema=_COMPARED)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far an edit moves each document's fingerprint, against how far the next document's is.

    Documents follow each other by descending id, the first after the last; equal ids are ordered by text, and
    rows without an id come last. The edit is ``spliced`` with the next text. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256`` (of the edited text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (``likeness`` of the fingerprint with that of the edited and of the next text). A null text counts as empty.

    Texts are sorted across partitions once, and compared as they pass by. Only a partition's last row has to wait
    for the first text of the next partition.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.desc("doc_id"), F.xxhash64("text")).sortWithinPartitions(
        F.desc("doc_id"), F.xxhash64("text"), "text"
    )
    compared = saved(ordered.mapInArrow(_compare_sorted, f"{_FIELDS}, part int, first string, last string"), "edit-fingerprints")
    ends = compared.where(F.col("part").isNotNull())
    parts = [row["part"] for row in ends.select("part").orderBy("part").collect()]  # one a partition
    following = spark.createDataFrame(list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    pairs = (
        ends.select("part", "doc_id", F.col("last").alias("text"))
        .join(F.broadcast(following), "part")
        .join(ends.select(F.col("part").alias("next_part"), F.col("first").alias("following")), "next_part")
    )
    finished = pairs.select("doc_id", "text", "following").mapInArrow(_compare_pairs, _FIELDS)
    return compared.where(F.col("part").isNull()).select(_COMPARED.names).unionByName(finished)
