from __future__ import annotations

import numpy as np
import pytest

from labelfold.llm.source_mixing import mix, mixed_documents, permuted, shard_draws, sized_streams, targets, words_taken
from tests.llm.rows import documents, no_documents, odd_documents, text


def test_targets_stop_at_the_cap():
    assert targets([100, 100, 100], [5, 2, 1], 300) == [187.5, 75.0, 37.5]
    assert targets([10, 100, 100], [5, 2, 1], 210) == [30.0, 120.0, 60.0]
    assert targets([0, 10], [5, 2], 10) == [0.0, 10.0] and targets([], [], 0) == []


def test_draws_and_permutations_are_complete():
    assert shard_draws([50, 7, 0], 4, seed=1).sum(axis=0).tolist() == [50, 7, 0]
    for count in (1, 2, 5, 64, 1000):
        places = permuted(np.arange(count), np.full(count, count), np.full(count, 3))
        assert sorted(places.tolist()) == list(range(count))


@pytest.mark.parametrize("block_words", [16, 1024])
def test_every_source_meets_its_target(spark, block_words):
    docs = documents(spark, [text(k, k % 70) for k in range(300)], source=lambda k: "big" if k % 4 else f"small{k % 3}")
    streams, plan = sized_streams(docs)
    rows = words_taken(streams, mix(streams, plan, block_words), plan).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    assert all(r.taken <= 3 * r["size"] and r["size"] == r.doc_id % 70 for r in rows)
    for p in plan:
        taken = sum(r.taken for r in rows if r.target == p.target and r.source_size == p.size)
        assert taken % p.words == 0  # sources of one size and weight may share a target
    again = words_taken(streams, mix(streams, plan, block_words), plan).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark, [text(k, 1 + k % 70) for k in range(200)], source=lambda k: f"s{k % 5 % 3}")
    streams, plan = sized_streams(docs)
    wanted = {r.doc_id: r.taken for r in words_taken(streams, mix(streams, plan), plan).collect()}
    result = mixed_documents(docs)
    assert result.columns == docs.columns
    found = dict.fromkeys(wanted, 0)
    for r in result.collect():
        assert r.n_chars == len(r.text) and set(r.text.split()) <= set(text(r.doc_id, 1 + r.doc_id % 70).split())
        found[r.doc_id] += len(r.text.split())
    assert found == wanted


def test_odd_rows(spark):
    streams, plan = sized_streams(odd_documents(spark))
    rows = words_taken(streams, mix(streams, plan), plan).collect()
    assert len(rows) == 11 and [p.source for p in plan] == ["a", "b", "c", None]
    assert mixed_documents(odd_documents(spark)).count() > 3
    streams, plan = sized_streams(no_documents(spark))
    assert words_taken(streams, mix(streams, plan), plan).count() == 0
