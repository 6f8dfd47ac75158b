"""Nearest vectors by inner product, found through one-bit codes of randomly rotated vectors.

Each vector is scaled to unit length, turned by one fixed random rotation and reduced to the signs
of its components: one bit each. With the vector's length and the inner product between the code
and the unit vector (its *agreement*), the packed bits give an unbiased estimate of the inner
product with any query, and a bound on the estimate's error that holds with high probability. Only
vectors whose estimate plus bound reaches the best exact scores known are compared exactly. A first search
over a share of the vectors tells each query which score its nearest vectors must reach.

Vectors and queries are dealt into blocks by a hash of their ids, and every query block meets every
vector block in a task of bounded size; the blocks' best candidates are then merged per query.
Vectors that are null, all zero, or hold a null or non-finite component take no part, and vectors of
different lengths are never compared.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelfold.settings import saved

BLOCK_VECTORS = 1024
BLOCK_QUERIES = 4096
# An estimate falls short of the truth by more than this many deviations about once in 30 times.
BOUND_DEVIATIONS = 1.8
# One vector in so many is searched first, to learn which scores the nearest vectors must reach.
FIRST_SHARE = 8
_QUERIES_AT_ONCE = 256


@functools.lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """The fixed random rotation for vectors of ``size`` components."""
    gaussian = np.random.default_rng(size).standard_normal((size, size))
    turned, triangle = np.linalg.qr(gaussian)
    return turned * np.sign(np.diag(triangle))


def usable(vector: Column) -> Column:
    """Whether a vector takes part in the search."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length and agreement of each row."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, agreement


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The index: ``id``, ``size``, ``vector`` (double), ``code``, ``length`` and ``agreement`` per usable row."""

    def encode(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes, lengths, agreement = one_bit_codes(_matrix(part.column("vector"), int(size)))
                packed = pa.array([code.tobytes() for code in codes], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("size"), part.column("vector"), packed,
                     pa.array(lengths), pa.array(agreement)],
                    names=["id", "size", "vector", "code", "length", "agreement"],
                )

    rows = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        F.size(vector_col).alias("size"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    schema = "id long, size int, vector array<double>, code binary, length double, agreement double"
    return rows.mapInArrow(encode, schema)


def best_in_block(queries: np.ndarray, query_ids, vectors: np.ndarray, ids, codes, lengths, agreement, k: int,
                  marks: np.ndarray | None = None, deviations: float = BOUND_DEVIATIONS):
    """Positions (query, vector) and exact scores of each query's ``k`` best vectors of a block.

    Vectors below a query's score in ``marks`` are left out.
    """
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    spread = lengths * np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement * deviations / np.sqrt(max(size - 1, 1))
    found = []
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        part = queries[first : first + _QUERIES_AT_ONCE]
        estimate = (part @ rotation(size)).astype(np.float32) @ signs.T / np.sqrt(size) * (lengths / agreement)
        bound = np.sqrt((part * part).sum(axis=1))[:, None] * spread
        same = query_ids[first : first + len(part), None] == ids[None, :]
        estimate[same] = -np.inf
        if len(ids) > k:
            # The exact scores of the k best estimates set the mark that others must be able to reach.
            likely = np.argpartition(-estimate, k - 1, axis=1)[:, :k]
            exact = (part[:, None, :] * vectors[likely]).sum(axis=2)
            exact[np.take_along_axis(same, likely, axis=1)] = -np.inf
            mark = exact.min(axis=1)
        else:
            mark = np.full(len(part), -np.inf)
        if marks is not None:
            mark = np.maximum(mark, marks[first : first + len(part)])
        mark -= 1e-9 * np.abs(np.where(np.isfinite(mark), mark, 0))
        row, column = np.nonzero((estimate + bound >= mark[:, None]) & ~same)
        scores = (part[row] * vectors[column]).sum(axis=1)
        high = scores >= mark[row]
        row, column, scores = row[high], column[high], scores[high]
        order = np.lexsort((ids[column], -scores, row))
        row, column, scores = row[order], column[order], scores[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        found.append((row[keep] + first, column[keep], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*found))


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _found_in_blocks(
    index: DataFrame, queries: DataFrame, k: int, n_vectors: int, n_queries: int, block_vectors: int, block_queries: int
) -> DataFrame:
    """Each query's best vectors of every block; ``queries`` have ``id``, ``size``, ``vector`` and ``mark``."""
    vector_blocks, query_blocks = max(-(-n_vectors // block_vectors), 1), max(-(-n_queries // block_queries), 1)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = index.withColumn("v", block(vector_blocks)).withColumn("q", every(query_blocks))
    right = queries.withColumn("q", block(query_blocks)).withColumn("v", every(vector_blocks))

    def compare(vectors: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(vectors) or not len(asked):
            return _FOUND.empty_table()
        size = vectors.column("size")[0].as_py()
        ids, query_ids = vectors.column("id").to_numpy(), asked.column("id").to_numpy()
        codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        row, column, scores = best_in_block(
            _matrix(asked.column("vector"), size), query_ids, _matrix(vectors.column("vector"), size), ids, codes,
            vectors.column("length").to_numpy(), vectors.column("agreement").to_numpy(), k, asked.column("mark").to_numpy(),
        )
        return pa.table([query_ids[row], ids[column], scores], schema=_FOUND)

    keys = ["size", "v", "q"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")


def search(
    index: DataFrame,
    query_rows: Column,
    k: int = 20,
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The ``k`` nearest other rows of ``index`` for each of its rows where ``query_rows`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact inner product in double
    precision; ties go to the smaller id. Rows that repeat an id are each a candidate, but never for
    their own id, and a repeated query id is searched once, with its smallest vector. ``index`` should
    be a saved table, since it is read several times.
    """
    queries = index.where(query_rows).groupBy("id", "size").agg(F.min("vector").alias("vector"))
    queries = saved(queries, "vector-queries")
    n_vectors, n_queries = index.select(F.count("*"), F.count_if(query_rows)).first()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def nearest(part: DataFrame, marked: DataFrame, count: int) -> DataFrame:
        found = _found_in_blocks(part, marked, k, count, n_queries, block_vectors, block_queries)
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    lowest = F.lit(float("-inf"))
    first = index.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(FIRST_SHARE)) == 0)
    marks = nearest(first, queries.withColumn("mark", lowest), -(-n_vectors // FIRST_SHARE)).where(F.col("rank") == k)
    marks = saved(marks.select(F.col("query_id").alias("id"), F.col("score").alias("mark")), "vector-marks")
    marked = queries.join(marks, "id", "left").withColumn("mark", F.coalesce("mark", lowest))
    return nearest(index, marked, n_vectors).select("query_id", "rank", "vec_id", "score")
