"""The word-wise encoder gives the tokenizer's own ids."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labelfold.llm.text_arrays import text_slices
from labelfold.llm.tokens import text_encoder

PIECES = ["a", "B", "é", "×", "ª", " ", "  ", "\n", ".", ",", "'s", " ", " ", "́", "“", "1", "\x85", "д", "Σ", "İ", "\t",
          "<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=8))
def test_same_ids_as_whole_texts(name, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    found = []
    for part in text_slices(pa.array([*texts, None]), slice_bytes=20):
        ids, begins = text_encoder(path).encode(part, end_id=9)
        found += [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])]
    assert found == [[*tokenizer.encode(t, add_special_tokens=False).ids, 9] for t in [*texts, ""]]
