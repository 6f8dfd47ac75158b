"""Words, shingles and lines of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Words, shingles and lines are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds the arrays' memory.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]
_PLACE_CODE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and remainders of them behave randomly."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + rows`` of a batch; ``ends`` bounds each text in ``data``."""

    first: int
    data: np.ndarray
    ends: np.ndarray  # rows + 1 offsets

    @property
    def rows(self) -> int:
        return len(self.ends) - 1


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column (null: empty) into slices of whole texts."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown to the longest slice met."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= count:
            self.up, self.down = _powers(_BASE, count), _powers(_BASE_INVERSE, count)
        return self.up, self.down


_TABLE = _PowerTable()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes of each span; ``fold_case`` takes A-Z as a-z."""
    up, down = _TABLE.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODE if fold_case else _BYTE_CODE)[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``part.data``, and the first word of each text (rows + 1)."""
    solid = np.zeros(len(part.data) + 2, dtype=bool)
    solid[1:-1] = ~IS_SPACE[part.data]
    breaks = solid[1:] & ~solid[:-1]
    stops = ~solid[1:] & solid[:-1]
    inner = part.ends[1:-1]
    inner = inner[(inner > 0) & (inner < len(part.data))]
    inner = np.unique(inner[solid[inner] & solid[inner + 1]])  # texts that meet without a space
    breaks[inner] = True
    stops[inner] = True
    starts, ends = np.flatnonzero(breaks), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, part.ends)


def word_hashes(part: TextSlice, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the first word of each text (rows + 1)."""
    starts, ends, firsts = word_spans(part)
    return span_hashes(part.data, starts, ends, fold_case), firsts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position on (also across texts; callers mask those)."""
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        total += words[k : k + count] * _PLACE_CODE[k]
    return mixed(total)


def shingle_sets(part: TextSlice, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``width``-word shingles of each text, and where each text's begin (rows + 1).

    A-Z counts as a-z. A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, firsts = word_hashes(part, fold_case=True)
    counts = np.diff(firsts)
    windows = np.maximum(counts - width + 1, 0)
    owner = np.repeat(np.arange(part.rows), windows)
    begins = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begins[-1]) - begins[owner] + firsts[owner]
    hashes = window_hashes(words, width)[at] if begins[-1] else np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            whole[has] += words[firsts[short[has]] + k] * _PLACE_CODE[k]
        hashes = np.concatenate([hashes, mixed(whole ^ mixed(counts[short]))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(part.rows + 1))
