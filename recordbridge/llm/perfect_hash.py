"""Minimal perfect hashing of document keys: n keys get the slots 0 to n - 1 without storing the keys.

Keys are hashed to a bit array twice as long as their number. A key that is alone at its place sets its bit; the others
try again on the next, shorter array with another hash. A key's slot is the number of set bits before its own. A
fingerprint in each slot tells keys that were never added. Everything works on whole arrays of keys.
"""

from __future__ import annotations

import numpy as np

from recordbridge.llm.text import mix

#: Places for each key that is still without a slot.
SPACE_PER_KEY = 2
_FINGERPRINT = np.uint64(1 << 40)


def key_words(ids: np.ndarray, missing: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key as two 64-bit words: the document's id, and which of the documents with that id it is. ``missing`` marks absent ids."""
    return ids.astype(np.int64).view(np.uint64), copies.astype(np.uint64) | missing.astype(np.uint64) << np.uint64(63)


def _hashed(key: tuple[np.ndarray, np.ndarray], turn: np.uint64) -> np.ndarray:
    return mix(key[0] ^ mix(key[1] + (turn << np.uint64(32))))


def fingerprints(key: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return (_hashed(key, _FINGERPRINT) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """``words`` holds the bit arrays of all levels one after the other; ``sizes`` their lengths in words of 64 bits."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.starts = np.cumsum(sizes) - sizes
        self.before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)

    @classmethod
    def build(cls, key: tuple[np.ndarray, np.ndarray]) -> PerfectHash:
        """For distinct keys."""
        left, sizes, levels = np.arange(len(key[0])), [], []
        while len(left):
            size = -(-len(left) * SPACE_PER_KEY // 64)
            place = _hashed((key[0][left], key[1][left]), np.uint64(len(sizes))) % np.uint64(64 * size)
            uses = np.bincount(place.astype(np.int64), minlength=64 * size)
            levels.append(np.packbits(uses == 1, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[uses[place.astype(np.int64)] > 1]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def slots(self, key: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The slot of each key; -1, or any slot, for a key that was never added."""
        found = np.full(len(key[0]), -1)
        left = np.arange(len(found))
        for turn, (size, start) in enumerate(zip(self.sizes, self.starts)):
            place = _hashed((key[0][left], key[1][left]), np.uint64(turn)) % np.uint64(64 * size)
            word, bit = start + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found
