"""Find and remove passages that stand in the corpus before, by seed and extend.

A repeat is a stretch of at least ``width`` words that also starts earlier: in a
document with a smaller id, or further up in the same one.

1. **Seeds.**  Of the ten-word anchors in each window of ``width`` words, the one
   with the smallest hash is the window's seed.  The choice depends on the words
   alone, so two equal windows have equal seeds, and a seed that occurs in one
   place only rules out all windows around it.
2. **Extend.**  Around each shared seed, the anchor is extended to the left and
   right to every window that chose it, and equal windows meet.  The one in the
   first document stays.
3. **Maximal repeats.**  Windows that overlap or touch grow together.

Documents are dealt into blocks of some megabytes.  A block names each of its seeds
and windows once, however often they occur in it, so a passage that a third of all
documents share weighs no more than one row for each block.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.spans import grams, shifted, word_spans

WIDTH = 20
ANCHOR = 10
BLOCK_BYTES = 8 << 20
LAST = 2**63 - 1  # rows without an id come after all others

FOUND = "doc_id long, n_words long, n_repeated long, repeats array<struct<start: long, length: long>>, kept string"
FOUND_KINDS = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    size, most = 1, np.iinfo(np.uint64).max
    while 2 * size <= width:
        values = np.minimum(values, shifted(values, size, most))
        size *= 2
    return np.minimum(values, shifted(values, width - size, most))


class _Windows:
    """All windows of a block's texts: their hashes and seeds, and the text and word where each starts."""

    def __init__(self, block: pa.Table, width: int):
        parts = [(x.hashes, np.diff(x.bounds)) for x in word_spans(block["text"].combine_chunks())]
        words, self.lengths = (np.concatenate(x) for x in zip(*parts))
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.starts = np.flatnonzero(np.arange(len(words)) + width <= np.cumsum(self.lengths)[text])
        self.texts = text[self.starts]
        self.hashes = grams(words, width)[self.starts].view(np.int64)
        anchor = min(ANCHOR, width)
        self.seeds = _smallest(grams(words, anchor), width - anchor + 1)[self.starts].view(np.int64)


def _seeds(width: int):
    def seeds(block: pa.Table) -> pa.Table:
        found = np.unique(_Windows(block, width).seeds)
        return pa.table({"seed": found, "block": np.full(len(found), block["block"][0].as_py(), np.int32)})

    return seeds


def _firsts(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the smallest value of each."""
    order = np.lexsort((values, keys))
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[first], values[order][first]


def _extend(width: int):
    def extend(block: pa.Table, shared: pa.Table) -> pa.Table:
        found = _Windows(block, width)
        near = np.isin(found.seeds, shared["seed"].to_numpy())
        windows, docs = _firsts(found.hashes[near], block["place"].to_numpy()[found.texts[near]])
        return pa.table({"window": windows, "place": docs, "block": np.full(len(windows), block["block"][0].as_py(), np.int32)})

    return extend


def _remove(width: int):
    def remove(block: pa.Table, earlier: pa.Table) -> pa.Table:
        found = _Windows(block, width)
        windows, first_docs = _firsts(found.hashes, docs := block["place"].to_numpy()[found.texts])
        which = np.searchsorted(windows, found.hashes)
        repeated = np.isin(found.hashes, earlier["window"].to_numpy()) | (first_docs[which] < docs)
        # Further up in the same text.
        _, first = np.unique(which * np.int64(len(block)) + found.texts, return_index=True)
        again = np.ones(len(which), bool)
        again[first] = False
        repeated |= again

        covers = np.zeros(found.lengths.sum() + 1, np.int64)
        covers[found.starts[repeated]] += 1
        covers[found.starts[repeated] + width] -= 1
        covered = np.cumsum(covers)[:-1] > 0
        rows = []
        for doc_id, text, own in zip(block["doc_id"].to_pylist(), block["text"], np.split(covered, np.cumsum(found.lengths)[:-1])):
            words = (text.as_py() or "").encode().split()  # at ASCII white space
            edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            repeats = [{"start": start, "length": stop - start} for start, stop in zip(edges[::2], edges[1::2])]
            kept = b" ".join(compress(words, ~own) if repeats else words)
            rows.append((doc_id, len(words), int(own.sum()), repeats, kept.decode()))
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.list_(FOUND_KINDS), pa.string()
        names = ["doc_id", "n_words", "n_repeated", "repeats", "kept"]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds], names=names)

    return remove


def without_repeats(docs: DataFrame, width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each text without the passages of ``width`` words or more that stand earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``n_words``, ``n_repeated`` (words removed), ``repeats`` (first word
    and length of each maximal repeat) and ``kept`` (the other words, joined by
    one space).  Repeats are judged on the texts as given, not on what is left of
    them.  A null text has no words.  Rows that share a ``doc_id`` are no repeats
    of each other, so a repeated row gets the same result each time.  Rows without
    ``doc_id`` come after all others.  An empty table gives an empty result.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / block_bytes)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"),
        F.col("text"),
    )
    by_block = texts.groupBy("block")
    seeds = by_block.applyInArrow(_seeds(width), "seed long, block int")
    shared = seeds.withColumn("n", F.count("*").over(Window.partitionBy("seed"))).where("n > 1").select("seed", "block")
    windows = by_block.cogroup(shared.groupBy("block")).applyInArrow(_extend(width), "window long, place long, block int")
    first = F.min("place").over(Window.partitionBy("window"))
    earlier = windows.withColumn("first", first).where("first < place").select("window", "block")
    return by_block.cogroup(earlier.groupBy("block")).applyInArrow(_remove(width), FOUND)
