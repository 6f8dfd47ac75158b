"""Repeated passages are cut out once they are long enough; everything else stays as it is."""

from __future__ import annotations

import random

from labelfold.llm import storage
from labelfold.llm.substring_dedup import PASSAGE_BYTES, SHORTEST_CHUNK, chunks, dedupe_substrings
from labelfold.llm.text_arrays import TextSlice
from tests.llm.rows import documents, no_documents, odd_documents, text

import numpy as np


def chunk_texts(value: str) -> list[str]:
    data = np.frombuffer(value.encode(), dtype=np.uint8)
    begins, lengths = chunks(TextSlice(0, data, np.array([0, len(data)])))
    return [value[a : a + n] for a, n in zip(begins.tolist(), lengths.tolist())]


def test_an_insertion_changes_only_nearby_chunks():
    base = text(1, 2000)
    whole = chunk_texts(base)
    assert len("".join(whole)) > len(base) - 2 * SHORTEST_CHUNK and 40 < np.mean([len(c) for c in whole]) < 80
    for at in (0, 3000, 6007):
        changed = chunk_texts(base[:at] + "inserted words" + base[at:])
        assert len(set(whole) - set(changed)) <= 4
    assert 100 < len(chunk_texts("a" * 20_000)) < 1000


def test_a_passage_goes_from_its_first_word_to_its_last(spark):
    passages = [text(k, 60) for k in range(40)]
    texts = [*[f"{text(100 + k, 9)} {p} {text(200 + k, 9)}" for k, p in enumerate(passages)],
             *[f"{text(300 + k, 9)} {p} {text(400 + k, 9)}" for k, p in enumerate(passages)]]
    found = {r.doc_id: r.text for r in dedupe_substrings(documents(spark, texts)).collect()}
    assert [found[k] for k in range(40)] == texts[:40]
    assert [found[40 + k] for k in range(40)] == [f"{text(300 + k, 9)} {text(400 + k, 9)}" for k in range(40)]


def test_copies_within_one_text_and_other_scripts(spark):
    line, chinese = text(1, 40), "".join(chr(0x4E00 + ord(c) * 7 % 5000 + k) for k, c in enumerate(text(2, 30)))
    texts = [f"{line}\n{line}\n{line}", "-" * 150, f"前{chinese}后", f"中{chinese}文"]
    found = {r.doc_id: r.text for r in dedupe_substrings(documents(spark, texts)).collect()}
    assert found == {0: f"{line}\n", 1: texts[1], 2: texts[2], 3: "中文"}


def test_passages_of_fifty_words_and_copies_go(spark):
    passages = [text(k, 55) for k in range(30)]
    texts = [f"{text(100 + k, 40)} {passages[k % 30]} {text(200 + k, 40)}" for k in range(90)]
    texts += [text(500, 120), text(500, 120), text(600, 12) + " common short phrase", text(601, 12) + " common short phrase"]
    docs = documents(spark, texts)
    result = dedupe_substrings(docs)
    assert result.columns == docs.columns
    found = {r.doc_id: r.text for r in result.collect()}
    assert len(found) == len(texts)
    for k in range(90):
        own = f"{text(100 + k, 40)} ", f" {text(200 + k, 40)}"
        assert found[k].startswith(own[0][:-1]) and found[k].endswith(own[1][1:])
        assert (passages[k % 30] in found[k]) == (k < 30)
        if k >= 30:
            assert len(found[k]) < len(texts[k]) - 0.9 * len(passages[k % 30])
    assert found[90] == texts[90] and found[91] == "" and found[92] == texts[92] and found[93] == texts[93]


def test_none_of_many_passages_stays(spark):
    passages = [text(1000 + k, 51) for k in range(400)]
    texts = [*passages, *[f"{text(2000 + k, 20)} {p} {text(3000 + k, 20)}" for k, p in enumerate(passages)]]
    found = {r.doc_id: r.text for r in dedupe_substrings(documents(spark, texts)).collect()}
    assert [k for k, p in enumerate(passages) if len(found[400 + k]) >= len(texts[400 + k]) - 0.9 * len(p)] == []


def test_only_the_first_of_each_passage_stays(spark):
    """Against putting the texts together again, leaving out every passage that came before."""
    draw = random.Random(6)
    shared = [text(k, 50 + 5 * (k % 8)) for k in range(12)]
    parts = [[draw.choice(shared) if draw.random() < 0.4 else text(1000 + 10 * d + k, 30) for k in range(6)] for d in range(60)]
    found = {r.doc_id: r.text for r in dedupe_substrings(documents(spark, [" ".join(p) for p in parts])).collect()}
    seen = set()
    for k, own in enumerate(parts):
        expected = []
        for part in own:
            expected += [] if part in seen else [part]
            seen.add(part)
        # Next to a removed passage up to a word may stay, since its edges move to whole words.
        missing = set(" ".join(expected).split()) - set(found[k].split())
        assert not missing and len(found[k]) <= len(" ".join(expected)) + 10 * len(own)


def test_odd_rows(spark):
    rows = dedupe_substrings(odd_documents(spark)).collect()
    assert len(rows) == 11
    found = {r.doc_id: r.text for r in rows}
    assert found[2] is None and found[3] == "" and found[4] == " \n\t " and len(found[6]) < 100 < len(found[5])
    assert {r.text for r in rows if r.doc_id == 1} == {text(2, 60), text(3, 60)}
    assert dedupe_substrings(no_documents(spark)).count() == 0


def test_large_tables_give_the_same(spark, monkeypatch):
    """With more rows than are broadcast, joins shuffle both sides."""
    docs = documents(spark, [f"{text(k, 30)} {text(900 + k % 4, 60)}" for k in range(12)])
    small = sorted(dedupe_substrings(docs).collect())
    monkeypatch.setattr(storage, "BROADCAST_ROWS", 0)
    assert sorted(dedupe_substrings(docs).collect()) == small
