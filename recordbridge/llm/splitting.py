"""Cut texts into the pieces that byte-level BPE encodes one by one.

``PATTERN`` is cut by the kinds of neighbouring characters, for a whole block of
texts at once; any other pattern is searched for in each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from recordbridge.llm.text import text_blocks

_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: A contraction's ending, letters, numbers or marks after at most one space, or white space. Its pieces leave nothing out.
PATTERN = "|".join(f"'{e}" for e in _ENDINGS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_BLANK = 3


@cache
def _kinds() -> np.ndarray:
    """For each code point: 1 letter, 2 number, 3 white space, 0 anything else."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.zeros(len(every), np.uint8)
    for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def piece_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the matches of ``PATTERN`` start in the code points ``chars``; ``texts`` has the first index of each text, and the end."""
    n = len(chars)
    first = np.zeros(n + 1, bool)
    first[texts] = True
    kind = _kinds()[chars]
    start = first.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last blank before other text is a piece of its own, or a space that belongs to what follows.
    blank = kind == _BLANK
    last = np.flatnonzero(blank[:-1] & ~blank[1:] & ~first[1:n])
    start[last] = True
    start[last + 1] = chars[last] != ord(" ")
    quotes = np.flatnonzero(start[:n] & (chars == ord("'")))
    for ending in _ENDINGS:
        at = quotes[quotes + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            at = at[(chars[at + k] == ord(letter)) & ~first[at + k]]
        start[at + 1] = False
        start[at + len(ending) + 1] = True
    return np.flatnonzero(start[:n])


def _by_kind(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(len(offsets) - 1, np.int64)
    if data.max() < 128:
        starts = piece_starts(data, offsets)
    else:
        at = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        starts = at[piece_starts(chars, np.searchsorted(at, offsets))]
    bounds = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.diff(np.searchsorted(starts, offsets))


def _by_search(find: Callable[[str], list[str]], data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    found = [find(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.array([piece.encode() for pieces in found for piece in pieces], pa.binary()), np.array([len(pieces) for pieces in found])


def pieces_of(column: pa.Array, pattern: str, max_bytes: int) -> Iterator[tuple[int, int, pa.Array, np.ndarray]]:
    """Split a binary column without nulls into ``(first row, end row, all matches of pattern in order, matches of each row)``."""
    find = regex.compile(pattern).findall
    for row, end, data, offsets in text_blocks(column, max_bytes):
        yield row, end, *(_by_kind(data, offsets) if pattern == PATTERN else _by_search(find, data, offsets))
