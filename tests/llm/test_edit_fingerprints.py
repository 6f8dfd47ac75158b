"""Edit-distance fingerprints against a plain version with lists and dictionaries, one text at a time."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa

from labelfold.llm import edit_fingerprints as ef
from labelfold.llm.text_arrays import TextSlice, mixed, span_hashes
from tests.llm.rows import documents, no_documents, odd_documents, text


def plain_codes(value: str) -> list[int]:
    """Slot by slot: the smallest numbered stretches, in text order, hashed as a tuple."""
    seen, slots = Counter(), {}
    stretches = [value[k : k + ef.STRETCH] for k in range(max(len(value) - ef.STRETCH + 1, 1))] if value else []
    for place, stretch in enumerate(stretches):
        data = np.frombuffer(stretch.encode(), dtype=np.uint8)
        code = int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])
        number = int(mixed(np.array([(code + seen[stretch] * int(ef._NEXT_OCCURRENCE)) % 2**64], dtype=np.uint64))[0])
        seen[stretch] += 1
        slots.setdefault(number >> (64 - ef.SLOT_BITS), []).append((number, place, code))
    out = [0] * ef.SLOTS
    for slot, members in slots.items():
        chosen = sorted(sorted(members)[: ef.TUPLE], key=lambda m: m[1])
        total = sum(code * int(weight) for (_, _, code), weight in zip(chosen, ef._PLACES)) % 2**64
        out[slot] = int(mixed(np.array([total], dtype=np.uint64))[0]) % 65535 + 1
    return out


def plain_likeness(a: list[int], b: list[int]) -> float:
    used = [(x, y) for x, y in zip(a, b) if x or y]
    return sum(x == y for x, y in used) / len(used) if used else 1.0


def compared(docs) -> list[tuple]:
    rows = ef.compare_with_edits(docs).collect()
    return sorted((tuple(r) for r in rows), key=str)


def plainly_compared(rows) -> list[tuple]:
    """``rows`` of (id, text), in the order in which they follow each other."""
    out = []
    for k, (doc_id, value) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        cut = len(value) // 3
        edited = value[: len(value) - cut] + following[:cut]
        own, other, after = plain_codes(value), plain_codes(edited), plain_codes(following)
        digests = ["".join(f"{code:04x}" for code in codes) for codes in (own, other)]
        near = plain_likeness(own, other), plain_likeness(own, after)
        out.append((doc_id, len(value), hashlib.sha256(edited.encode()).hexdigest(), *digests, *near))
    return sorted(out, key=str)


def test_equals_a_plain_version(spark):
    texts = [text(k, 5 + 7 * k) for k in range(40)] + ["", None, "ab", "a" * 500, "é中" * 30, " ".join(["same words"] * 900)]
    texts += [texts[5], texts[5]]
    rows = [(k, t or "") for k, t in enumerate(texts)][::-1]
    assert compared(documents(spark, texts)) == plainly_compared(rows)
    assert compared(documents(spark, ["only one text here"])) == plainly_compared([(0, "only one text here")])


def test_odd_rows(spark):
    odd = odd_documents(spark)
    rows = ef.compare_with_edits(odd).collect()
    expected = sorted(((r.doc_id, len(r.text or "")) for r in odd.collect()), key=str)
    assert sorted(((r.doc_id, r.n_chars) for r in rows), key=str) == expected
    assert ef.compare_with_edits(no_documents(spark)).count() == 0
    prints = ef.document_fingerprints(odd).where("doc_id = 1").select("fingerprint").collect()
    assert len(prints) == 3 and len(set(prints)) == 2
    assert ef.document_fingerprints(no_documents(spark)).count() == 0


def test_likeness_falls_with_edits_and_with_order():
    def codes(*texts: str) -> np.ndarray:
        return ef._codes(pa.array(texts))[0]

    words = text(8, 3000).split()
    few = [w if k % 100 else "changed" for k, w in enumerate(words)]
    many = [w if k % 20 else "changed" for k, w in enumerate(words)]
    blocks = [words[k : k + 30] for k in range(0, 3000, 30)]
    moved = [word for block in blocks[::-1] for word in block]
    own, *others = codes(*(" ".join(w) for w in (words, words, few, many, moved, text(9, 3000).split())))
    same, a_few, a_lot, turned, unlike = (float(ef.likeness(own[None], other[None])[0]) for other in others)
    assert same == 1 and a_few > a_lot > unlike == 0
    assert turned < 0.75 < a_few  # the same stretches nearly, in another order


def test_long_texts_keep_full_slots():
    data = np.frombuffer(text(3, 20_000).encode(), dtype=np.uint8)
    codes, n_chars = ef.order_minhash(TextSlice(0, data, np.array([0, len(data)])))
    assert (codes > 0).all() and n_chars.tolist() == [len(data)]
