"""The whole pipeline on odd rows: nulls, repeated rows and ids, empty and very long texts."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.llm.rows import no_documents, odd_documents, text


def packed(spark, folder, docs) -> list:
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(1, 1, 0), (5, 1, None), (7, 0, 1), (99, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_odd_rows_reach_the_sequences(spark, tmp_path):
    from tokenizers import Tokenizer

    rows = packed(spark, tmp_path, odd_documents(spark))
    room = {}
    for r in rows:
        assert len(r.ids) == r.length and r.offset + r.length <= 2048
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert rows and max(room.values()) <= 2048
    # Of the two long texts, which are near copies, one comes through. The mix takes most of its words.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = len(tokenizer.encode(text(1, 30_000), add_special_tokens=False).ids)
    long = [r for r in rows if r.doc_tokens > 0.9 * whole]
    assert sum(r.length for r in long) > 0.9 * whole and len({r.doc_id for r in long}) == 1


def test_no_documents(spark, tmp_path):
    assert packed(spark, tmp_path, no_documents(spark)) == []
