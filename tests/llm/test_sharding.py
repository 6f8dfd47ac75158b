from __future__ import annotations

from labelfold.llm.sharding import assign_shards, least_loaded
from tests.llm.rows import documents, no_documents, odd_documents, text


def test_largest_first_to_the_least_loaded():
    assert least_loaded({1: 7, 2: 6, 3: 5, 4: 4, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


def test_equal_texts_share_a_shard_and_sizes_are_even(spark):
    texts = [text(k % 700, 3 + k % 50) for k in range(1400)]
    rows = assign_shards(documents(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    shard_of, loads, slots = {}, {}, {}
    for r in rows:
        assert shard_of.setdefault(texts[r.doc_id], r.shard) == r.shard
        assert r["size"] == len(texts[r.doc_id].encode()) + 8
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(loads.values()) - min(loads.values()) < 700
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = assign_shards(odd_documents(spark), 3).collect()
    assert len(rows) == 11 and len({(r.shard, r.slot) for r in rows}) == 11
    assert {r["size"] for r in rows if r.doc_id in (2, 3)} == {8}
    assert assign_shards(no_documents(spark), 3).count() == 0
