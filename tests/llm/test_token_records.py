"""Record files give back what was written, and notice damage."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest

from labelfold.llm.token_records import (
    CorruptRecord,
    framed,
    read_record,
    read_records_at,
    read_token_records,
    token_record_digests,
    write_token_records,
)
from tests.llm.rows import documents, no_documents, odd_documents, text

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_frames():
    for doc_id, ids in ((5, [1, 2, 70_000]), (None, []), (-3, [65_535])):
        record = framed(doc_id, np.array(ids, dtype="<u4"))
        found = read_record(io.BytesIO(record))
        assert found[0] == doc_id and found[1].tolist() == ids
    for damaged in (record[:-1], record[:5], record[:14] + b"\x07" + record[15:], b"\x01" + record[1:]):
        with pytest.raises(CorruptRecord):
            read_record(io.BytesIO(damaged))
    assert read_record(io.BytesIO(b"")) is None


def test_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [text(k, k % 90) for k in range(200)]
    manifest = write_token_records(documents(spark, texts), f"file://{tmp_path}/records", VOCABULARY, end_id=0, files=4)
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for row in sorted(read_token_records(manifest).collect(), key=lambda r: r.doc_id):
        assert row.ids == [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert row.start == start
        start += len(row.ids)
    file = manifest.orderBy("position").first()
    ids = [doc_id for doc_id, _ in read_records_at(file.file, range(file.n_records - 1, -1, -1))]
    assert ids == sorted(ids, reverse=True) and len(ids) == file.n_records > 1


def test_odd_rows(spark, tmp_path):
    manifest = write_token_records(odd_documents(spark), f"file://{tmp_path}/odd", VOCABULARY, end_id=0)
    rows = token_record_digests(manifest).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[4].n_tokens == rows[5].n_tokens == 1
    empty = write_token_records(no_documents(spark), f"file://{tmp_path}/none", VOCABULARY, end_id=0)
    assert token_record_digests(empty).count() == 0
