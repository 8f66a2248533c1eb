"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of characters other than the six ASCII white-space characters.
Texts are handled in slices of about a megabyte, so memory stays bounded
whatever the size of an Arrow batch; only a single longer text gets a longer
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_ORDER = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out)


_POWERS = _powers(_BASE, SLICE_BYTES)
_INVERSES = _powers(_INVERSE, SLICE_BYTES)


@dataclass
class Slice:
    """Some consecutive texts: their bytes and the words in them.

    Text ``i`` holds ``data[offsets[i]:offsets[i + 1]]`` and the words
    ``first[i]`` to ``first[i + 1] - 1``; word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    rows: range
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` reads A-Z as a-z."""
        n = len(self.data)
        powers, inverses = (_POWERS, _INVERSES) if n <= SLICE_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[self.data] * powers[:n], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * inverses[self.starts])


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data, offsets


def slices(column: pa.Array, in_word: np.ndarray = _IN_WORD) -> Iterator[Slice]:
    """The texts of a string column (null: empty), cut into slices of whole texts.

    ``in_word`` tells for each of the 256 bytes whether words consist of it.
    """
    if not len(column):
        return
    data, offsets = _buffers(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        part, cuts = data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = in_word[part]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = cuts[(cuts > 0) & (cuts < len(part))]
        starts[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield Slice(range(at, to), part, cuts, starts, ends, np.searchsorted(starts, cuts))
        at = to


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; the whole sequence as one if it is shorter; empty without words."""
    n = len(words)
    width = min(n, SHINGLE_WORDS)
    if not n:
        return words
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out += words[k:n - width + 1 + k] * _ORDER[k]
    return mix(out)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of every text, A-Z read as a-z, as sorted hashes."""
    for part in slices(column):
        words = part.hashes(lower=True)
        for a, b in zip(part.first[:-1], part.first[1:]):
            yield np.unique(shingles(words[a:b]))
