"""Vector search against the exact inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from labelfold.llm.nearest_vectors import encode_vectors, search
from labelfold.settings import saved

SCHEMA = "vec_id long, embedding array<float>, size int, code string"


def nearest(spark, vectors, k=10, **options):
    index = saved(encode_vectors(spark.createDataFrame(vectors, SCHEMA)), "test-vectors")
    found = {}
    for r in search(index, F.col("id") % 20 == 0, k=k, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_recall_and_scores(spark):
    draw = np.random.default_rng(4)
    values = (draw.standard_normal((3000, 32)) * draw.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    found = nearest(spark, [(k, v.tolist(), 1, "x") for k, v in enumerate(values)], block_vectors=500, block_queries=60)
    exact, hits = values.astype(float) @ values.astype(float).T, 0
    for query in range(0, 3000, 20):
        exact[query, query] = -np.inf
        hits += len({i for i, _ in found[query]} & set(np.argsort(-exact[query])[:10].tolist()))
        assert np.allclose([s for _, s in found[query]], [exact[query, i] for i, _ in found[query]])
    assert hits >= 0.97 * 1500


def test_ties_and_odd_vectors(spark):
    vectors = [(k, [1.0, 2.0], 1, "x") for k in range(40)] + [
        (100, None, 1, "x"), (101, [0.0, 0.0], 1, "x"), (102, [float("nan"), 1.0], 1, "x"), (103, [None, 1.0], 1, "x"),
        (104, [float("inf"), 1.0], 1, "x"), (105, [], 1, "x"), (120, [1.0, 1.0, 1.0], 1, "x"), (121, [2.0, 0.0, 0.0], 1, "x"),
    ]
    found = nearest(spark, vectors, k=5)
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and [i for i, _ in found[20]] == [0, 1, 2, 3, 4]
    assert found[120] == [(121, 2.0)] and set(found) == {0, 20, 120}
    assert nearest(spark, []) == {}
