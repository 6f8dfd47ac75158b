"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from labelfold.llm import jaccard_join, storage
from labelfold.llm.jaccard_join import near_duplicate_groups, one_of_each_group
from tests.llm.rows import documents, no_documents, odd_documents, text, words


def shingles(value: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (value or "").lower())
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def expected_groups(texts) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and 100 * len(x & y) >= 75 * len(x | y):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def edited(base: list[str], edits: int, seed: int) -> str:
    draw, out = random.Random(seed), list(base)
    for k in range(edits):
        out[draw.randrange(len(out))] = f"new{seed}x{k}"
    return " ".join(out)


def test_groups_equal_all_pairs(spark):
    base, passage = words(1, 150), text(2, 60)
    texts = [edited(base, k % 16, k) for k in range(150)]  # from nearly equal to far apart
    texts += [f"{text(1000 + k, 60)} {passage} {text(2000 + k, 50)}" for k in range(60)]  # only share a passage
    texts += [text(5, 90)] * 5 + [text(5, 90).upper(), "a b c", "A B  c", "a b", "", None]
    found = near_duplicate_groups(documents(spark, texts)).collect()
    expected = expected_groups(texts)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(shingles(t)) for k, t in enumerate(texts)}
    assert len(set(expected[:150])) > 3  # the near copies really fall into several groups


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [text(1, 50), text(1, 50) + " more", text(2, 50), None, ""])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]


def test_repeated_and_missing_ids_lose_no_text(spark):
    near = text(1, 50)
    rows = [(1, near), (2, near + " more"), (2, text(2, 50)), (3, text(3, 50)), (3, text(3, 50)),
            (None, text(4, 50)), (None, text(4, 50) + " more"), (None, near), (4, ""), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in one_of_each_group(docs).collect()]
    assert sorted(k for k in kept if k[0]) == [(1, near), (2, text(2, 50)), (3, text(3, 50)), (4, ""), (4, "")]
    assert len(kept) == 6 and [k for k in kept if k[0] is None][0][1] in (text(4, 50), text(4, 50) + " more")


def test_odd_rows(spark):
    found = near_duplicate_groups(odd_documents(spark)).collect()
    assert len(found) == 11
    groups = {(r.doc_id, r.component_id) for r in found}
    assert {(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7), (None, None), (8, 8)} == groups


def test_no_documents(spark):
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_split_keys_lose_no_link(spark, monkeypatch):
    """Documents that share a long passage, some with a near copy, when every key common to regions is split."""
    passage = words(3, 60)
    texts = [" ".join(passage + words(100 + k, 90)) for k in range(120)]
    texts += [edited(t.split(), 2, k) for k, t in enumerate(texts[:30])]
    monkeypatch.setattr(jaccard_join, "MOST_MEETINGS", 0)
    found = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected_groups(texts)))


def test_large_tables_give_the_same(spark, monkeypatch):
    """With more rows than are broadcast, joins shuffle both sides."""
    base = words(1, 80)
    docs = documents(spark, [*[edited(base, k % 6, k) for k in range(20)], text(7, 40), text(7, 40)])
    small = sorted(near_duplicate_groups(docs).collect())
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 0)
    assert sorted(near_duplicate_groups(docs).collect()) == small
