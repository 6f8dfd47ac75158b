"""Clustering against plain integer arithmetic on every pair of vector and centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from labelfold.llm.centroid_clusters import cluster_vectors, coarse_to_fine, integer_vectors, nearest_centroids, walsh_hadamard

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(rows, clusters=16, rounds=3) -> dict:
    """Result by id, with Python integers; ids are unique here."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in ids]

    def assigned() -> dict:
        def distances(v):
            return [(sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)]

        return {i: min(distances(v)) for i, v in kept.items()}

    for _ in range(rounds):
        near = assigned()
        for k in range(len(centroids)):
            members = [kept[i] for i in kept if near[i][1] == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    near = assigned()
    total = sum(d for d, _ in near.values())
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (k, d, sum(e for e, j in near.values() if j == k), total, hashes[k]) for i, (d, k) in near.items()}


def clustered(spark, rows) -> dict:
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    found = cluster_vectors(integer_vectors(table)).collect()
    assert len({r.vec_id for r in found}) == len(found)
    return {r.vec_id: tuple(r)[1:] for r in found}


def test_equals_plain_arithmetic(spark):
    draw = np.random.default_rng(5)
    middles = draw.normal(0, 0.2, (7, 64))
    vectors = (middles[draw.integers(0, 7, 400)] + draw.normal(0, 0.05, (400, 64))).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(500 + k, vectors[k // 4].tolist()) for k in range(40)]  # copies
    rows += [(600 + k, (draw.integers(-1, 2, 64) / 64).tolist()) for k in range(60)]  # many ties
    rows += [(700, None), (701, []), (702, [0.5] * 63), (703, [None] * 64), (704, [float("nan")] * 64), (705, [float("inf")] + [0.0] * 63)]
    rows += [(706, [0.0] * 64), (707, [-900.0] * 64)]
    assert clustered(spark, rows) == plain_clusters(rows)


def test_few_equal_and_no_vectors(spark):
    rows = [(k, [0.25] * 64) for k in range(5)]
    assert clustered(spark, rows) == plain_clusters(rows)
    assert clustered(spark, []) == {}
    twice = spark.createDataFrame([(1, [0.5] * 64, "x", 1)] * 3 + [(None, [0.1] * 64, "x", 1)], SCHEMA)
    assert cluster_vectors(integer_vectors(twice)).count() == 4


def test_search_drops_no_nearest_centroid():
    draw = random.Random(9)
    vectors = np.array([[draw.randint(-3, 3) for _ in range(64)] for _ in range(300)])
    centroids = vectors[:20]
    places = coarse_to_fine()
    nearest, distance = nearest_centroids(walsh_hadamard(vectors)[:, places], walsh_hadamard(centroids)[:, places])
    plain = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (nearest == plain.argmin(axis=1)).all() and (distance == 64 * plain.min(axis=1)).all()
    assert sorted(places) == list(range(64)) and (walsh_hadamard(walsh_hadamard(vectors)) == 64 * vectors).all()
