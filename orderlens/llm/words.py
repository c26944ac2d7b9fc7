"""Vectorised word and word-shingle hashes of Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  All words of a
batch are hashed together: a word's hash is a polynomial over its bytes in
64-bit arithmetic, read off a running sum, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20  # texts are hashed in blocks of about this size

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible mapping)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, start offset of every row and the end) of a text column; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """(first row, row after the last) of consecutive blocks holding about `block_bytes` each."""
    _, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words before each row and in all)."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cut = offsets[:-1][offsets[:-1] < n]
    starts[cut] = inside[cut]
    ends = np.zeros(n + 1, dtype=bool)
    ends[1:] = inside
    ends[1:-1] &= ~inside[1:] | starts[1:]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, n), out=running[1:])
    hashes = (running[end] - running[start]) * powers(_BASE_INVERSE, n)[start]
    return mix(hashes), np.searchsorted(start, offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    for first, last in text_blocks(column):
        words, at = word_hashes(*text_bytes(column.slice(first, last - first)))
        factors = powers(0xD6E8FEB86659FD93, width + 1)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * factors[k + 1]
        runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * factors[1 : b - a + 1]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
