"""Word and shingle hashes of many texts at once, as 64-bit numbers.

A text's words are hashed straight from its UTF-8 bytes with a rolling
polynomial, for a whole slice of an Arrow batch in a few array operations.
Equal words have equal hashes in every process; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Words(NamedTuple):
    """Hashed words of some texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``first + i``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """``x`` with its bits spread evenly, without collisions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, ``2**bits`` of each."""
    factors = np.full((2, 1 << bits), [[_FACTOR], [pow(_FACTOR, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def _hash_slice(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts that lie one after another in ``data``; text i is ``data[ends[i]:ends[i + 1]]``."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64)
    word = _IS_WORD[data]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-1] = word, word
    before[ends] = False  # no word runs from one text into the next
    after[ends] = False
    starts = np.flatnonzero(word & ~before[:-1])
    stops = np.flatnonzero(word & ~after[1:]) + 1
    powers, inverses = _powers(max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, ends)


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """Hashed words of all ``texts``, some megabytes of text at a time; a null text has none."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        ends = offsets[first : last + 1]
        yield Words(first, *_hash_slice(data[ends[0] : ends[-1]], ends - ends[0]))
        first = last


def shingles(words: Words, width: int) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; fewer than ``width`` words are one shingle."""
    lengths = np.diff(words.bounds)
    stop = np.repeat(words.bounds[1:], lengths)
    place = np.arange(len(stop))
    total = np.zeros(len(stop), np.uint64)
    for i in range(width):
        inside = place + i < stop
        total[inside] += mix(words.hashes[place[inside] + i] + np.uint64(i + 1))
    total = mix(total)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - width + 1, 1))
    return [np.unique(total[start : start + n]) for start, n in zip(words.bounds, counts)]
