"""Language identification by rank-order profiles of character n-grams.

A language's profile is the order of its most frequent n-grams.  A document gets
the language whose profile its own comes closest to: the distance sums how far
out of place each of its n-grams is, and counts a missing one as farthest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
LONGEST = 3
UNKNOWN = "und"
SLICE_CHARS = 1 << 20
_BITS = np.uint64(21)  # enough for any code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    lower = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower[code] = ord(chr(code).lower()[0])
    return lower


def grams(text: str) -> np.ndarray:
    """All n-grams of 1 to ``LONGEST`` letters, as numbers; a run of other characters is one space."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    codes = codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]
    found, packed = [codes[codes > 0]], codes
    for n in range(1, LONGEST):
        packed = (packed[:-1] << _BITS) | codes[n:]
        found.append(packed)
    return np.concatenate(found)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts per language, for each slice of the input."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            gram, n = np.unique(grams(" ".join(texts.pop(lang))), return_counts=True)
            sizes.pop(lang)
            columns = [pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

        for text, lang in zip(batch.column(0), batch.column(1)):
            lang, text = lang.as_py(), text.as_py()
            texts.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > SLICE_CHARS:
                yield counted(lang)
        for lang in list(texts):
            yield counted(lang)


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang``, in order, counted over all ``text``.

    Rows without text or language are left out.  Only the finished profiles
    reach the driver.
    """
    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    return {row.lang: [gram for _, gram in row.grams] for row in profiles.orderBy("lang").collect()}


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from column ``text`` alone.

    ``score`` is 1 for a document in the very order of the profile and 0 for one
    that shares no n-gram with it.  A document without any letter, or with null
    text, is ``und`` with score 0, as is every document when there are no
    profiles.  Ties go to the first language by name.  An input column named
    like an added one is replaced.
    """
    langs = list(profiles)
    known = np.unique(np.array([gram for order in profiles.values() for gram in order], np.int64).view(np.uint64))
    places = np.full((len(known) + 1, len(langs)), np.inf)  # the last row is for n-grams in no profile
    for i, order in enumerate(profiles.values()):
        places[np.searchsorted(known, np.array(order, np.int64).view(np.uint64)), i] = np.arange(len(order))

    def guess(text: str | None) -> tuple[str, float]:
        found, counts = np.unique(grams(text or ""), return_counts=True)
        if not langs or not (found > 0).any() or not len(known):
            return UNKNOWN, 0.0
        top = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        apart = np.minimum(np.abs(places[at] - np.arange(len(top))[:, None]), size).sum(axis=0)
        best = int(np.argmin(apart))
        return langs[best], 1 - float(apart[best]) / (size * len(top))

    kept = [name for name in docs.columns if name.lower() not in ("lang_pred", "score")]
    text_at = kept.index("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [guess(text.as_py()) for text in batch.column(text_at)]
            predicted = pa.array([x[0] for x in labels], pa.string()), pa.array([x[1] for x in labels], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *predicted], names=[*batch.schema.names, "lang_pred", "score"])

    rows = docs.select(*(f"`{name}`" for name in kept))
    return rows.mapInArrow(label, rows.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)
