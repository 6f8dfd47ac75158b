"""Fast exact encoding of whole texts with a ``tokenizers`` vocabulary file.

The supported vocabularies (byte-level BPE and BPE with word ends) never merge across the start of
a word with the one space before it, across a single line feed, or between a letter and a full stop
or comma. Texts are cut there, on their bytes, and the ids of a text are the ids of its chunks in
order. Corpora repeat their words: only the distinct chunks of a slice of texts are looked up, and
each worker keeps the ids of those it has met, so that only new ones go through the tokenizer.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa

from labelfold.llm.text_arrays import IS_SPACE, TextSlice

# A worker remembers this many new chunks besides as many earlier ones, which bounds its memory.
MAX_REMEMBERED_CHUNKS = 600_000

# Larger slices repeat more of their chunks, which makes encoding cheaper.
ENCODING_SLICE_BYTES = 2 << 20

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[65:91] = _IS_LETTER[97:123] = True
# First bytes of characters that may be white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000 and up, U+3000.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def chunk_starts(part: TextSlice) -> np.ndarray:
    """Byte offsets in a slice at which a chunk begins, the starts of its non-empty texts included."""
    data = np.concatenate([np.full(3, 10, np.uint8), part.data, np.full(1, 10, np.uint8)])
    here, before, after = data[3:-1], data[2:-2], data[4:]
    space = IS_SPACE[data]
    # A single space character between two characters that are certainly none.
    alone = (
        space[3:-1] & ~space[2:-2] & ~space[4:] & ~_MAYBE_SPACE[after] & (data[1:-3] != 0xC2) & ~_MAYBE_SPACE[data[:-4]]
    )
    accented = (data[1:-3] == 0xC3) & (before != 0x97) & (before != 0xB7)  # letters from U+00C0 to U+00FF
    stop = ((here == 44) | (here == 46)) & (_IS_LETTER[before] | accented)
    starts = alone | stop
    starts[1:] |= (alone & (here != 32))[:-1]
    inner = part.ends[:-1]
    starts[inner[inner < len(starts)]] = True
    return np.flatnonzero(starts)


class TextEncoder:
    """Encodes texts with the vocabulary file at ``path``; null encodes like an empty text."""

    def __init__(self, path: str, remembered: int = MAX_REMEMBERED_CHUNKS):
        # Spark runs a task per core already; more threads cost a third more CPU time, and memory each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._remembered = remembered
        self._ids: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}
        normalizer, letters = self._tokenizer.normalizer, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self._ignores_case = normalizer is not None and normalizer.normalize_str(letters) == letters.lower()

    def _encoded(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of each distinct chunk as little-endian 32-bit integers."""
        known, earlier = self._ids, self._earlier
        if len(known) > self._remembered:
            self._earlier, self._ids = earlier, known = known, {}
        new = []
        for chunk in chunks:
            if chunk not in known:
                ids = earlier.get(chunk)
                if ids is None:
                    new.append(chunk)
                else:
                    known[chunk] = ids
        texts = [chunk.decode() for chunk in new]
        for chunk, encoding in zip(new, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            known[chunk] = array("I", encoding.ids).tobytes()
        return [known[chunk] for chunk in chunks]

    def encode(self, part: TextSlice, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice (unsigned 32-bit), and where each text's begin (rows + 1).

        ``end_id`` is appended to each text when given.
        """
        starts, data = chunk_starts(part), part.data
        if self._ignores_case and len(data):
            # Not before a combining mark (U+0300 and up), which may join one case of a letter only.
            marked = np.append((data[1:] == 0xCC) | (data[1:] == 0xCD), False)
            data = np.where((data >= 65) & (data <= 90) & ~marked, data + np.uint8(32), data)
        offsets = np.append(starts, len(part.data)).astype(np.int32)
        column = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
        ).dictionary_encode()
        encoded = self._encoded(column.dictionary.to_pylist())
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded)) // 4
        ids, firsts = np.frombuffer(b"".join(encoded), dtype="<u4"), np.cumsum(lengths) - lengths
        which = column.indices.to_numpy()
        counts = lengths[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        flat = ids[np.arange(before[-1]) + np.repeat(firsts[which] - before[:-1], counts)]
        bounds = before[np.searchsorted(starts, part.ends)]
        if end_id is None:
            return flat, bounds
        return np.insert(flat, bounds[1:], end_id), bounds + np.arange(len(bounds))


@functools.lru_cache(maxsize=4)
def text_encoder(path: str, remembered: int = MAX_REMEMBERED_CHUNKS) -> TextEncoder:
    """The encoder of this worker process for ``path``, loaded once."""
    return TextEncoder(path, remembered)
