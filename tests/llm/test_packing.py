"""Packing keeps every id once, fits the sequences and wastes little."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np

from labelfold.llm import packing
from labelfold.llm.packing import cutting_stock, pack_documents, packing_plan
from tests.llm.rows import documents, no_documents, odd_documents, text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_patterns_place_every_piece_near_the_bound():
    draw = random.Random(3)
    demand = {size: draw.randint(0, 400) for size in range(1, 90)}
    used = cutting_stock(demand, 256)
    placed = {size: 0 for size in demand}
    for pattern, times in used.items():
        assert sum(size * count for size, count in pattern) <= 256
        for size, count in pattern:
            placed[size] += times * count
    assert placed == demand
    assert sum(used.values()) <= 1.01 * sum(s * n for s, n in demand.items()) / 256 + 2
    assert cutting_stock({}, 256) == {}


def placed_pieces(plan, capacity):
    placed = Counter()
    for pattern, times in plan.items():
        assert sum(size * count for size, count in pattern) <= capacity
        for size, count in pattern:
            placed[size] += times * count
    return placed


def test_short_pieces_fill_the_sequences():
    for lengths in ({1: 4096}, {50: 4000}, {size: 300 for size in range(1, 101)}, {50: 3000, 1500: 300, 2048: 7}):
        exact, _, plan = packing_plan(lengths, 2048)
        placed = placed_pieces(plan, 2048)
        assert sum(placed.values()) == sum(lengths.values())
        assert all(placed[size] == count for size, count in lengths.items() if size < exact)
        full = sum(size * count for size, count in lengths.items()) / 2048
        assert sum(plan.values()) <= 1.025 * full + 1  # 40 pieces of 50 ids leave 48 of 2048
    assert packing_plan({}, 2048)[2] == {}


def test_sequences_come_from_the_linear_program(monkeypatch):
    """With many pieces of many lengths, most sequences use its patterns, and the plan is within 1% of the bound."""
    amounts = []

    def spied(*arguments):
        columns, used = fractional_patterns(*arguments)
        amounts.append(np.floor(used + 1e-9).sum())
        return columns, used

    fractional_patterns = packing._fractional_patterns
    monkeypatch.setattr(packing, "_fractional_patterns", spied)
    draw = random.Random(4)
    lengths = Counter(min(int(draw.lognormvariate(5.5, 1.1)) + 1, 2048) for _ in range(40_000)) + Counter({2048: 3000})
    for capacity in (2048, 2200):
        amounts.clear()
        exact, step, plan = packing_plan(lengths, capacity)
        placed = placed_pieces(plan, capacity)
        expected = Counter()
        for size, count in lengths.items():
            expected[size if size < exact else -(-size // step) * step] += count
        assert placed == expected
        assert sum(plan.values()) <= 1.01 * sum(size * count for size, count in lengths.items()) / capacity
        assert min(amounts) >= 0.7 * sum(plan.values())


def check_packed(rows, capacity):
    sequences, docs = {}, {}
    for r in rows:
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append(r)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences, docs


def test_whole_documents_come_back(spark):
    from tokenizers import Tokenizer

    texts = [text(k, 5 + 13 * k % 400) for k in range(120)]
    rows = pack_documents(documents(spark, texts), VOCABULARY, end_id=1, capacity=256).collect()
    _, docs = check_packed(rows, 256)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for k, t in enumerate(texts):
        ids = [i for r in sorted(docs[k], key=lambda r: r.start) for i in r.ids]
        assert ids == [*tokenizer.encode(t, add_special_tokens=False).ids, 1]


def test_odd_rows(spark):
    rows = pack_documents(odd_documents(spark), VOCABULARY, end_id=1).collect()
    _, docs = check_packed(rows, 2048)
    assert [r.ids for r in docs[2]] == [[1]] and len(docs[1]) == 3 and len(docs[5]) > 20 and None in docs
    assert pack_documents(no_documents(spark), VOCABULARY, end_id=1).count() == 0
