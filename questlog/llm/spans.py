"""Where the words of many texts lie, with a 64-bit hash of each, in a few array operations per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from questlog.llm.hashing import mix

SLICE_BYTES = 2 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

_FACTOR = np.uint64(0x9FB21C651E98DF25)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


class Spans(NamedTuple):
    """Words of some texts: word ``j`` is ``data[starts[j]:stops[j]]``; text ``first + i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def _spans(first: int, data: np.ndarray, ends: np.ndarray, is_word: np.ndarray, values: np.ndarray) -> Spans:
    word = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    before[ends] = False  # no word runs from one text into the next
    starts = np.flatnonzero(word & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    after[ends] = False
    stops = np.flatnonzero(word & ~after[1:]) + 1
    if not len(starts):
        return Spans(first, data, starts, stops, np.empty(0, np.uint64), np.zeros(len(ends), np.int64))
    lengths = stops - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(offsets[-1] + lengths[-1]) - np.repeat(offsets, lengths)
    powers = np.cumprod(np.full(lengths.max(), _FACTOR), dtype=np.uint64)
    hashes = mix(np.add.reduceat(values[data[word]] * powers[place], offsets))
    return Spans(first, data, starts, stops, hashes, np.searchsorted(starts, ends))


def word_spans(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Iterator[Spans]:
    """Words of all ``texts``, some megabytes of text at a time; a null text has none.

    ``separators`` are ASCII characters.  With ``fold_case``, A-Z hash as a-z.
    """
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        ends = offsets[first : last + 1]
        yield _spans(first, data[ends[0] : ends[-1]], ends - ends[0], is_word, _FOLDED if fold_case else _BYTES)
        first = last


def shifted(values: np.ndarray, places: int, fill: int = 0) -> np.ndarray:
    """``values`` moved ``places`` to the front, with ``fill`` behind them."""
    moved = np.full(len(values), fill, values.dtype)
    moved[: max(0, len(values) - places)] = values[places:]
    return moved


def grams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; those that reach past the end mean nothing."""
    total, covered, part, size = np.zeros(len(hashes), np.uint64), 0, hashes, 1
    while size <= width:
        if width & size:
            total = mix(total * _FACTOR + shifted(part, covered))
            covered += size
        part = mix(part * _FACTOR + shifted(part, size))
        size *= 2
    return total
