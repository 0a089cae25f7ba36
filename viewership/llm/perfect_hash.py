"""A minimal perfect hash over 64-bit keys."""

from __future__ import annotations

import numpy as np

from viewership.llm.words import mix

LEVELS = 40


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1 in about three bits a key.

    Level by level, the keys that are left choose a bit each in a bitmap of twice
    their number. Keys alone on their bit are settled; the others go on. A key's
    number is the rank of its bit. A key that was not given gets some number or -1,
    so callers compare a fingerprint.
    """

    def __init__(self, keys: np.ndarray):
        self.bitmaps, self.ranks = [], []
        total = 0
        for level in range(LEVELS):
            if not len(keys):
                break
            size = 2 * len(keys) + 1
            at = self._at(keys, level, size)
            alone = np.bincount(at, minlength=size) == 1
            self.bitmaps.append(alone)
            self.ranks.append(np.cumsum(alone, dtype=np.int64) - 1 + total)
            total += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bitmaps, self.ranks)):
            at = self._at(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return out
