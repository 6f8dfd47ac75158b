"""Cluster integer vectors around centroids, with an exact search that skips most of the arithmetic.

A Walsh-Hadamard transform turns vectors and centroids into coefficients that run from coarse to fine. It
keeps squared distances up to a fixed factor, and on integers it is exact. A search adds up the squared
differences of the coefficients, coarse ones first. The centroid that looks best after the first few is
finished over all of them, and its distance is the mark. Others are dropped as soon as what they have so far
is strictly more than that; those left at the end have exact distances, so ties are seen and go to the smaller
number.

Vectors are transformed once and stay where they are. Each round adds up the members of every centroid in the
tasks; only these sums and the centroids pass through the driver, whose number is an argument.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelfold.settings import saved

SIZE = 64
SCALE = 64
# Components of scaled vectors stay below this, so that sums of squared coefficients fit 64 bits.
MAX_COMPONENT = 1 << 21
# Coefficients after which centroids are dropped.
LEVELS = (4, 8, 16, 32, 64)
ROWS_AT_ONCE = 4096


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row of integers, in natural order; twice gives ``SIZE`` times the row."""
    out = rows.astype(np.int64)
    half = 1
    while half < out.shape[1]:
        pairs = out.reshape(len(out), out.shape[1] // (2 * half), 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        half *= 2
    return out


def coarse_to_fine(size: int = SIZE) -> np.ndarray:
    """Places of the coefficients, ordered by how often their pattern changes its sign."""
    patterns = walsh_hadamard(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector and ``SIZE`` times its squared distance, both from coefficients.

    Columns run from coarse to fine. Of equally near centroids the smallest number is taken.
    """
    rows = np.arange(len(vectors))
    first = LEVELS[0]
    sums = np.square(vectors[:, None, :first] - centroids[None, :, :first]).sum(axis=2)
    likely = sums.argmin(axis=1)
    mark = np.square(vectors - centroids[likely]).sum(axis=1)
    row, centroid = np.nonzero(sums <= mark[:, None])
    sums = sums[row, centroid]
    for begin, end in zip(LEVELS, LEVELS[1:]):
        sums = sums + np.square(vectors[row, begin:end] - centroids[centroid, begin:end]).sum(axis=1)
        left = sums <= mark[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    order = np.lexsort((centroid, sums, row))
    best = order[np.searchsorted(row[order], rows)]
    return centroid[best], sums[best]


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` with each component times ``SCALE``, rounded down.

    Vectors of another length than ``SIZE``, or with a null or non-finite component, take no part, and neither
    do those with components of ``MAX_COMPONENT / SCALE`` (32,768) or more, whose distances would not fit.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < MAX_COMPONENT / SCALE))
    return vectors.where((F.size(vector_col) == SIZE) & sound).select(
        F.col(id_col).cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 hashes after ``seed``, in that order.

    Rows that repeat an id are ordered by their vectors, and a missing id counts as an empty one.
    """
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(count).select("vector").collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64).reshape(-1, SIZE)


def _coefficients(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _transformed(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``coefficients``, from coarse to fine."""

    def transform(batches):
        places = coarse_to_fine()
        for batch in _parts(batches):
            values = walsh_hadamard(_coefficients(batch.column("vector")))[:, places]
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * SIZE, values.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], names=["vec_id", "coefficients"])

    return vectors.mapInArrow(transform, "vec_id long, coefficients array<int>")


def _member_sums(transformed: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of vectors nearest to each centroid, and the sum of their coefficients."""
    names = [f"c{k}" for k in range(SIZE)]
    schema = pa.schema([("centroid", pa.int32()), ("n", pa.int64()), *[(name, pa.int64()) for name in names]])

    def add_up(batches):
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in _parts(batches):
            values = _coefficients(batch.column("coefficients"))
            nearest, _ = nearest_centroids(values, centroids)
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, values)
        columns = [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(counts), *map(pa.array, sums.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)

    parts = transformed.mapInArrow(add_up, ", ".join(["centroid int", *[f"{name} long" for name in schema.names[1:]]]))
    totals = parts.groupBy("centroid").agg(*[F.sum(name).alias(name) for name in schema.names[1:]]).collect()
    counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
    for row in totals:  # one for each centroid
        counts[row["centroid"]], sums[row["centroid"]] = row["n"], [row[name] for name in names]
    return counts, sums


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector of ``integer_vectors`` to one of ``clusters`` centroids.

    The centroids start as vectors chosen by ``first_centroids`` (all of them, if there are fewer). Each round
    assigns all vectors and moves every centroid that has members to their mean, rounded down by component.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances added
    up over the cluster and over all) and ``centroid_sha256``, the hash of the centroid's components joined by
    commas. Repeated rows are each assigned; without vectors the result is empty.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, clusters, seed)
    transformed = saved(_transformed(vectors), "vector-coefficients")
    places = coarse_to_fine()
    for _ in range(rounds if len(centroids) else 0):
        counts, sums = _member_sums(transformed, walsh_hadamard(centroids)[:, places])
        in_order = np.zeros_like(sums)
        in_order[:, places] = sums
        means = walsh_hadamard(in_order) // SIZE // np.maximum(counts, 1)[:, None]
        centroids = np.where(counts[:, None] > 0, means, centroids)
    final = walsh_hadamard(centroids)[:, places]

    def assign(batches):
        for batch in _parts(batches):
            nearest, distance = nearest_centroids(_coefficients(batch.column("coefficients")), final)
            columns = [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance // SIZE)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = saved(transformed.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [
        (k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for k, row in enumerate(centroids.tolist())
    ]
    about = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
