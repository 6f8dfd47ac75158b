"""Groups of near-duplicate documents: a similarity join in the Jaccard metric.

A document is the set of its word shingles, and two documents are linked when their Jaccard distance is
at most ``1 - 0.75``. Equal sets are joined first and count as one from there on. Then:

1. *Regions.* Nearly all pairs of documents are at distance 1, so distances to a few pivots could not
   tell them apart. Pivots are therefore found through MinHash keys: documents within the threshold share
   one of the 64 keys except with a chance of about 3 in 10^11 at the threshold itself. The member of
   each key with the smallest set id is a pivot, and documents near a common pivot, as estimated from
   one-bit sketches, make up a region.
2. *Pivots.* Each document is compared exactly with the nearest of its pivots and with the region's first
   one. Documents within the threshold of a pivot are in one group with it and need no comparison among
   themselves. In most regions nothing is left to do.
3. *Windows.* A region that still has several groups is cut into shells by the distance to its first
   pivot. By the triangle inequality linked documents lie in the same or in adjoining shells, so each
   document joins the window of its own shell and of the next one, and windows are compared in blocks,
   between different groups only.
4. Documents of different regions that share a key are compared by their sketches, then exactly. A key that
   very many of them share, such as one from a passage that a whole site repeats, is split first: linked
   documents share other keys as well, so only those that do meet, and so on for the parts.

A large group of copies thus costs one or two comparisons per member. Links are never collected on the
driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelfold.llm.components import connected_components
from labelfold.llm.storage import saved_compactly, small_side
from labelfold.settings import saved
from labelfold.llm.text_arrays import mixed, shingle_sets, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
KEYS = 64
ROWS_PER_KEY = 4
_HASHES = KEYS * ROWS_PER_KEY
# Sketches of documents at the threshold differ in 32 of 256 bits, give or take 5.3; this is 8 deviations more.
MAX_SKETCH_DIFFERENCE = 75
# Wide enough that linked documents are in the same or in adjoining shells, rounding included.
SHELL_WIDTH = 1 - MIN_SIMILARITY_PERCENT / 100 + 1e-9
BLOCK_SETS = 64
# A key is split when its documents would meet more than so many of other regions each: splitting costs 63 rows.
MOST_MEETINGS = 1000
# Documents at the threshold share fewer keys than this about once in 10^8 pairs.
SHARED_KEYS = 3
_COLUMNS_AT_ONCE = 1 << 14
_RANDOM = np.random.default_rng(77)
_FACTORS = _RANDOM.integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_KEY_FACTORS = _RANDOM.integers(0, 2**63, (KEYS, ROWS_PER_KEY), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = [f"sketch_{k}" for k in range(_HASHES // 64)]


def _set_ids(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit number for each non-empty set."""
    return np.add.reduceat(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)), starts).view(np.int64)


def _signatures(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The region keys (rows x 64) and one-bit sketches (rows x 4 numbers) of non-empty sets."""
    folded = (sets >> np.uint64(32)).astype(np.uint32)
    lowest, turned = np.empty((len(starts), _HASHES), dtype=np.uint32), np.empty_like(folded)
    for k, factor in enumerate(_FACTORS):
        np.multiply(folded, factor, out=turned)
        lowest[:, k] = np.minimum.reduceat(turned, starts)
    grouped = lowest.reshape(-1, KEYS, ROWS_PER_KEY).astype(np.uint64) + np.uint64(1)
    keys = mixed((grouped * _KEY_FACTORS).sum(axis=2, dtype=np.uint64)).view(np.int64)
    bits = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return keys, np.packbits(bits.astype(bool), axis=1).view(np.int64)


def shingle_signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``n_shingles``, and for non-empty sets ``set_id``, the region ``keys`` and the sketch."""
    names = ["doc_id", "text_hash", "n_shingles", "set_id", "keys", *_SKETCH]

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sets, begins = shingle_sets(part, SHINGLE_WORDS)
                counts = np.diff(begins)
                some = np.flatnonzero(counts)
                place = np.full(part.rows, -1)
                place[some] = np.arange(len(some))
                at = pa.array(place, mask=place < 0)
                if len(some):
                    set_ids = _set_ids(sets, begins[some])
                    keys, sketches = _signatures(sets, begins[some])
                else:
                    set_ids, keys, sketches = np.zeros(0, np.int64), np.zeros((0, KEYS), np.int64), np.zeros((0, len(_SKETCH)), np.int64)
                key_lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1, dtype=np.int32) * KEYS), pa.array(keys.reshape(-1))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), batch.column(2).slice(part.first, part.rows),
                     pa.array(counts.astype(np.int64)),
                     pa.array(set_ids).take(at), key_lists.take(at),
                     *[pa.array(np.ascontiguousarray(sketches[:, k])).take(at) for k in range(len(_SKETCH))]],
                    names=names,
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    sketch = ", ".join(f"{name} long" for name in _SKETCH)
    return rows.mapInArrow(sign, f"doc_id long, text_hash long, n_shingles long, set_id long, keys array<long>, {sketch}")


def _difference(left: str, right: str) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))) for s in _SKETCH), F.lit(0))


def _shingles_of(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The sorted ``shingles`` of every ``set_id`` in ``wanted``, made anew from one of its texts."""
    wanted = small_side(saved(wanted.distinct(), "compared-sets"))
    wanted = saved(nodes.select("set_id", "doc_id").join(wanted, "set_id"), "compared-sets")

    def rebuild(batches):
        for batch in batches:
            for part in text_slices(batch.column(1)):
                sets, begins = shingle_sets(part, SHINGLE_WORDS)
                values = [sets[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
                some = np.flatnonzero(np.diff(begins))
                own = np.zeros(part.rows, dtype=np.int64)
                if len(some):
                    own[some] = _set_ids(sets, begins[some])
                # A repeated id brings other texts along; only the one that was asked for counts.
                right = own == batch.column(0).slice(part.first, part.rows).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[right]), pa.array([v for v, r in zip(values, right) if r], pa.binary())],
                    names=["set_id", "shingles"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    chosen = rows.join(small_side(wanted), F.col("id").eqNullSafe(F.col("doc_id"))).select("set_id", "text")
    return saved(chosen.mapInArrow(rebuild, "set_id long, shingles binary"), "shingle-sets")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The exact ``shared`` and ``total`` shingle counts of pairs of set ids (``a``, ``b``)."""

    def compare(batches):
        for batch in batches:
            shared, total = [], []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                shared.append(both)
                total.append(len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                names=["a", "b", "shared", "total"],
            )

    joined = (
        pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
        .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
        .select("a", "b", "left", "right")
    )
    return joined.mapInArrow(compare, "a long, b long, shared long, total long")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of ``left`` shares with each set of ``right``."""
    lengths = [len(s) for s in [*left, *right]]
    values, number, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    place = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[number]
    owner, common = np.repeat(np.arange(len(lengths)), lengths)[place >= 0], place[place >= 0]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int((count > 1).sum()), _COLUMNS_AT_ONCE):
        part = (common >= first) & (common < first + _COLUMNS_AT_ONCE)
        held = np.zeros((len(lengths), _COLUMNS_AT_ONCE), dtype=np.float32)
        held[owner[part], common[part] - first] = 1
        shared += held[: len(left)] @ held[len(left) :].T
    return shared.astype(np.int64)


_ROOT_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _links_in_block(rows: pa.Table) -> pa.Table:
    """Pairs of groups with a link between the two blocks of one window."""
    window, low, high = (rows.column(c)[0].as_py() for c in ("window", "low", "high"))
    block, shell, root = (rows.column(c).to_numpy() for c in ("block", "shell", "root"))
    sets = [np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in rows.column("shingles")]
    x, y = np.flatnonzero(block == low), np.flatnonzero(block == high)
    if not len(x) or not len(y) or len(np.unique(root)) < 2:
        return _ROOT_PAIRS.empty_table()
    lengths = np.array([len(s) for s in sets])
    shared = shared_counts([sets[k] for k in x], [sets[k] for k in y])
    total = lengths[x][:, None] + lengths[y][None, :] - shared
    linked = (100 * shared >= MIN_SIMILARITY_PERCENT * total) & (root[x][:, None] != root[y][None, :])
    linked &= np.maximum(shell[x][:, None], shell[y][None, :]) == window
    i, j = np.nonzero(linked)
    pairs = np.unique(np.stack([root[x[i]], root[y[j]]], axis=1), axis=0)
    return pa.table([pairs[:, 0], pairs[:, 1]], schema=_ROOT_PAIRS)


def _links_in_regions(inside: DataFrame, sets: DataFrame) -> DataFrame:
    """Linked groups (``a``, ``b``) within regions.

    ``inside`` has the members of open regions: ``set_id``, ``region``, ``root``, ``shell`` and the region's ``size``.
    """
    blocks = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    block = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    placed = (
        inside.join(sets, "set_id")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("window", F.explode(F.array("shell", F.col("shell") + 1)))
        .select(
            "region", "window", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "block", "shell", "root", "shingles",
        )
    )
    return placed.groupBy("region", "window", "low", "high").applyInArrow(_links_in_block, "a long, b long")


def _linked() -> Column:
    return F.lit(100) * F.col("shared") >= F.lit(MIN_SIMILARITY_PERCENT) * F.col("total")


def _similar_across(members: DataFrame) -> DataFrame:
    """Pairs of ``members`` with one key, different regions and similar sketches."""
    x, y = members.alias("x"), members.alias("y")
    return x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.region") < F.col("y.region"))
        & (_difference("x.sketch", "y.sketch") <= MAX_SKETCH_DIFFERENCE),
    ).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("x.root").alias("root_a"), F.col("y.root").alias("root_b")
    )


def _pairs_across_regions(members: DataFrame, nodes: DataFrame, rows: int) -> DataFrame:
    """Pairs of sets (``a``, ``b``) of different regions that may be linked, with their groups' roots.

    ``members`` has a row for each ``key`` of each ``set_id``, with its ``region`` and ``root``.
    """
    sketches = nodes.select("set_id", F.struct(*_SKETCH).alias("sketch"))
    found = []
    for shared in range(1, SHARED_KEYS + 1):
        crossed = members.groupBy("key").agg(F.min("region").alias("low"), F.max("region").alias("high")).where("low <> high")
        crossed = saved_compactly(crossed.select("key"), "crossed-keys", rows)
        rest = saved_compactly(members.join(crossed, "key").join(sketches, "set_id"), "crossed-members", rows)
        counts = rest.groupBy("key", "region").agg(F.count("*").cast("double").alias("n")).groupBy("key").agg(
            F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within")
        )
        hot = saved_compactly(counts.where(F.col("n") * F.col("n") - F.col("within") > MOST_MEETINGS * F.col("n")).select("key"), "hot-keys", rows)
        if shared == SHARED_KEYS or hot.isEmpty():
            found.append(_similar_across(rest))
            break
        hot = small_side(hot)
        found.append(_similar_across(rest.join(hot, "key", "left_anti")))
        used = F.col("used") if "used" in rest.columns else F.array("key")
        parts = rest.join(hot, "key").withColumn("used", used).join(nodes.select("set_id", "keys"), "set_id")
        parts = parts.withColumn("other", F.explode(F.array_except("keys", "used")))
        members = parts.select(
            F.xxhash64("key", "other").alias("key"), "set_id", "region", "root", F.array_append("used", F.col("other")).alias("used")
        )
    return saved_compactly(reduce(DataFrame.unionAll, found).distinct(), "crossing-pairs", rows)


def _grouped_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``doc_id``, ``text_hash``, ``n_shingles``, its group's ``root`` (null without shingles) and smallest id."""
    signed = saved(shingle_signatures(docs, id_col, text_col), "shingle-signatures")
    rows = signed.count()
    keyed_rows = KEYS * rows
    kept = ["doc_id", "n_shingles", "keys", *_SKETCH]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_last"), *kept)).alias("first")
    nodes = signed.where("n_shingles > 0").groupBy("set_id").agg(first)
    nodes = nodes.select("set_id", *[F.col(f"first.{c}").alias(c) for c in kept])
    nodes = saved_compactly(nodes, "distinct-sets", keyed_rows)
    sketches = nodes.select("set_id", F.struct(*_SKETCH).alias("sketch"))

    keyed = nodes.select("set_id", F.explode("keys").alias("key"))
    pivots = keyed.groupBy("key").agg(F.min("set_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    pivots = saved_compactly(pivots, "pivots", keyed_rows)
    members = saved_compactly(keyed.join(pivots, "key"), "region-members", keyed_rows)

    near = members.where("set_id <> pivot").select("set_id", "pivot").distinct()
    near = near.join(sketches.withColumnRenamed("sketch", "own"), "set_id").join(
        sketches.select(F.col("set_id").alias("pivot"), F.col("sketch").alias("other")), "pivot"
    )
    near = near.withColumn("difference", _difference("own", "other")).where(F.col("difference") <= MAX_SKETCH_DIFFERENCE)
    near = near.select(F.col("set_id").alias("a"), F.col("pivot").alias("b"), "difference")
    near = saved_compactly(near, "near-pivots", keyed_rows)
    regions = connected_components(near.select("a", "b")).select("node", F.col("root").alias("region"))

    # Distances to the nearest pivot and to the region's first one.
    nearest = near.groupBy("a").agg(F.min(F.struct("difference", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    asked = nearest.unionAll(regions.select(F.col("node").alias("a"), F.col("region").alias("b"))).distinct()
    asked = saved_compactly(asked, "pivot-pairs", rows)
    sets = _shingles_of(asked.select(F.col("a").alias("set_id")).unionAll(asked.select("b")), nodes, docs, id_col, text_col)
    measured = saved_compactly(_compared(asked, sets), "pivot-distances", keyed_rows)
    groups = connected_components(measured.where(_linked()).select("a", "b"))

    # Regions that still have several groups.
    firsts = regions.select(F.col("region").alias("node"), "region").distinct()
    distances = measured.select(F.col("a").alias("node"), F.col("b").alias("region"), (1 - F.col("shared") / F.col("total")).alias("distance"))
    inside = (
        regions.unionAll(firsts)
        .join(distances, ["node", "region"], "left")
        .join(small_side(groups), "node", "left")
        .select(
            F.col("node").alias("set_id"), "region", F.coalesce("root", "node").alias("root"),
            F.floor(F.coalesce("distance", F.lit(0.0)) / SHELL_WIDTH).cast("int").alias("shell"),
        )
    )
    inside = saved_compactly(inside, "region-sets", rows)
    still_open = inside.groupBy("region").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    still_open = still_open.where("low <> high").select("region", "size")
    still_open = small_side(saved_compactly(still_open, "open-regions", rows))
    within = _links_in_regions(inside.join(still_open, "region"), sets)

    # Documents of different regions that share a key.
    placed = members.join(small_side(inside), "set_id", "left").select(
        "key", "set_id", F.coalesce("region", "set_id").alias("region"), F.coalesce("root", "set_id").alias("root")
    )
    across = _pairs_across_regions(placed, nodes, keyed_rows)
    if not across.isEmpty():
        wanted = across.select(F.col("a").alias("set_id")).unionAll(across.select("b"))
        compared = _compared(across.select("a", "b"), _shingles_of(wanted, nodes, docs, id_col, text_col)).where(_linked())
        within = within.unionAll(compared.join(small_side(across), ["a", "b"]).select("root_a", "root_b"))

    merged = connected_components(within).select(F.col("node").alias("old"), F.col("root").alias("new"))
    moved = groups.join(small_side(merged), F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
    # Former roots that now hang on another one are nodes as well.
    roots = saved_compactly(moved.unionAll(merged), "group-roots", rows)

    named = nodes.select("set_id", "doc_id").join(small_side(roots), F.col("set_id") == F.col("node"), "left")
    named = named.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    names = saved_compactly(names, "group-names", rows)
    labels = saved_compactly(named.join(names, "root").select("set_id", "root", "component_id"), "set-groups", rows)
    return signed.select("doc_id", "text_hash", "n_shingles", "set_id").join(labels, "set_id", "left").drop("set_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    A null text and a text without words have no shingles and are linked with nothing. Every row is
    judged by its own text, also when its id is repeated; rows without an id take part, but never name
    a group that has other ids.
    """
    return _grouped_rows(docs, id_col, text_col).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and equal ids are told apart by their texts. Of rows that repeat both id
    and text one stays. Texts without words are in no group, and all of their rows stay.
    """
    rows = saved(_grouped_rows(docs, id_col, text_col).where("root is not null").select("root", "doc_id", "text_hash"), "grouped-rows")
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    firsts = rows.groupBy("root").agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1").select("root", "first")
    chosen = rows.join(small_side(saved(firsts, "group-firsts")), "root").withColumn("stays", key.eqNullSafe(F.col("first")))
    counted = chosen.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "stays").agg(F.count("*").alias("n"))
    counted = saved(counted.where("not stays or n > 1"), "near-duplicates")
    extra, repeated = small_side(counted.where("not stays")), small_side(counted.where("stays"))

    def among(found: DataFrame):
        return docs[id_col].cast("long").eqNullSafe(found["_id"]) & (F.xxhash64(docs[text_col]) == found["_hash"])

    kept = docs.join(extra, among(extra), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, among(repeated), "left_semi").dropDuplicates([id_col, text_col])
    return kept.join(repeated, among(repeated), "left_anti").unionAll(once)
