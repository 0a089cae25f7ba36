"""Words of whole texts as numpy arrays: positions and 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. Texts are read straight from Arrow's buffers,
so no Python object is made per word. Hashes of words, and of sequences of
words, are polynomials modulo 2**64 taken from one running sum and then mixed.
Such polynomials can coincide for long words of few different letters, so words
over LONG_WORD bytes are hashed one by one with BLAKE2.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
LONG_WORD = 64
WORD_BASE = 0x9E3779B97F4A7C15
SEQUENCE_BASE = 0xD6E8FEB86659FD93

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits; one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least n of each."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            tables.append(np.multiply.accumulate(p))
        have = _powers[base] = (tables[0], tables[1])
    return have


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for each pair of bounds."""
    power, inverse = _power_tables(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


@dataclass
class Words:
    """Words of consecutive texts; those of text i are bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of so many consecutive words that begin at each
        word, and whether the run lies within one text."""
        n = len(self.hashes)
        start = np.arange(n)
        end = np.minimum(start + length, n)
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return range_hashes(self.hashes, start, end, SEQUENCE_BASE), start + length <= last


def text_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string or binary column; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def word_chunks(column: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """Words of rows first:last, in chunks of about CHUNK_BYTES of text. A longer
    text is a chunk of its own. `lower` reads A-Z as a-z."""
    if not len(column):
        return
    data, offsets = text_column(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, _words(data[offsets[first]:offsets[last]],
                                  offsets[first:last + 1] - offsets[first], lower)
        first = last


def _words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    solid = ~_SPACE[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = _LOWER[data] if lower else data
    hashes = range_hashes(text.astype(np.uint64) + np.uint64(1), start, end, WORD_BASE)
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(text[start[i]:end[i]], digest_size=8).digest(), "little")
    return Words(hashes, np.searchsorted(start, offsets))
