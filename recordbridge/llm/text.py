"""Whole texts as byte blocks in numpy: word boundaries, word hashes and shingles.

Words are maximal runs of bytes other than the ASCII white space ``0x20`` and
``0x09``-``0x0D``. Spark hands the texts over as Arrow columns; everything here
works on a block of texts at once, so no word becomes a Python object.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. A longer single text forms a block of its own.
BLOCK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; a bijection (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte value, and the same with A-Z read as a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
FOLDED = EXACT.copy()
FOLDED[65:91] = EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, BLOCK_BYTES)
_DOWN = _powers(_BASE_INVERSE, BLOCK_BYTES)


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark reuses its Python workers, whatever they hold."""
    pa.default_memory_pool().release_unused()
    if _trim:  # only the GNU library has it
        _trim(0)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a binary column without nulls into ``(first row, end row, bytes, offsets)``."""
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    give_back_memory()


def word_bounds(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more entry than texts).

    ``space`` marks the byte values that separate words.
    """
    word = ~space[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    start[edges] |= word[edges]
    end[edges - 1] |= word[edges - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each word, from prefix sums over the bytes; ``values`` is EXACT or FOLDED."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + BLOCK_BYTES, "right")))
        hi = ends[j - 1]
        up, down = (_UP, _DOWN) if hi - lo <= BLOCK_BYTES else (_powers(_BASE, hi - lo), _powers(_BASE_INVERSE, hi - lo))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[: hi - lo], out=sums[1:])
        a, b = starts[i:j] - lo, ends[i:j] - lo
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words, also of runs that cross from one text into the next."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += words[k : len(words) - n + 1 + k]
    return mix(out)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``n``-word shingles as sorted non-negative int64 hashes.

    Case of A-Z is ignored. A text of fewer than ``n`` words has its whole
    sequence as its only shingle; a text without words has none.
    """
    for _, _, data, offsets in text_blocks(column):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, FOLDED)
        runs = (sequence_hashes(words, n) >> np.uint64(1)).view(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                yield np.unique(runs[a : b - n + 1])
            elif b > a:
                yield (sequence_hashes(words[a:b], b - a) >> np.uint64(1)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)
