"""Find the phrases whose words stand together far more often than chance would have it.

Phrases grow word by word.  A phrase can only be frequent if the phrase before its
last word is, so each round looks at the extensions of frequent phrases alone:

1. The phrases that may be frequent form double-array tries, which every task gets.
2. All positions of a text walk through the trie at once, word after word.  Each task
   counts how often every phrase was reached, and the tasks' counts are summed.
3. Where a phrase ends, the word after it makes a longer one.  Extensions that reach
   the least count are the phrases of the next round.

A trie holds at most ``TRIE_PHRASES`` phrases; more phrases are read in several turns.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.hashing import mix
from questlog.llm.spans import word_spans
from questlog.llm.tries import build_trie
from questlog.sources.workspace import materialise

PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
SEPARATORS = PIECE_ENDS + b" \t"
TRIE_PHRASES = 2_000_000
UNKNOWN_LANG = "und"

# Decimals keep the products whole: they may pass 64 bits.
SCORE = """(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)))
           div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))"""


def _read(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of ``lang`` and ``text``: spans, a key of each word with its language, and whether the next word is in the same piece."""
    langs = batch.column(0).to_pylist()
    of_lang = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    seeds = np.array([of_lang[lang] for lang in langs], np.uint64)
    ends = np.zeros(256, np.int32)
    ends[list(PIECE_ENDS)] = 1
    for spans in word_spans(batch.column(1), SEPARATORS, fold_case=True):
        text = np.repeat(np.arange(len(spans.bounds) - 1), np.diff(spans.bounds))
        piece = np.cumsum(ends[spans.data], dtype=np.int32)[spans.starts] if len(text) else text
        joined = np.zeros(len(text), bool)
        joined[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        yield spans, text + spans.first, mix(spans.hashes ^ seeds[spans.first + text]).view(np.int64), joined


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column(0)
        for spans, text, keys, _ in _read(batch):
            distinct, first, counts = np.unique(keys, return_index=True, return_counts=True)
            data = spans.data.tobytes().lower()  # A-Z only
            words = [data[a:b] for a, b in zip(spans.starts[first].tolist(), spans.stops[first].tolist())]
            columns = [langs.take(pa.array(text[first])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(distinct), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])


def _distinct_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    first = np.flatnonzero(new)
    return a[first], b[first], np.diff(first, append=len(a))


def _reader(shared, extend: bool):
    """Counts of the trie's phrases in all batches, and of their extensions by the ``next`` word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, trie = ["phrase", "next", "n"], shared.value
        reached = np.zeros(len(trie.phrases), np.int64)
        for batch in batches:
            for _, _, keys, joined in _read(batch):
                at, phrase = trie.states(keys, joined)
                reached += np.bincount(phrase, minlength=len(reached))
                if extend:
                    longer = joined[at + trie.size - 1]
                    phrase, following, n = _distinct_pairs(phrase[longer], keys[at[longer] + trie.size])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (trie.phrases[phrase], following, n)], names=names)
        seen = np.flatnonzero(reached)
        columns = [pa.array(trie.phrases[seen]), pa.nulls(len(seen), pa.int64()), pa.array(reached[seen])]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    return read


def frequent_phrases(texts: DataFrame, words: DataFrame, longest: int, least_count: int, trie_phrases: int) -> DataFrame:
    """``keys`` (of the words) and ``n`` of all phrases of up to ``longest`` words that occur ``least_count`` times."""
    spark = texts.sparkSession
    candidates = words.where(F.col("n") >= least_count).select(F.array("key").alias("keys"))
    found = None
    for size in range(1, longest + 1):
        candidates = materialise(spark, candidates.withColumn("phrase", F.xxhash64("keys")), "phrase-candidates")
        turns = math.ceil(candidates.count() / trie_phrases)
        longer = []
        for turn in range(turns):
            # At most a trie's worth of phrases, whatever the corpus.
            own = candidates.where(F.pmod("phrase", F.lit(turns)) == turn).toArrow().combine_chunks()
            if not len(own):
                continue
            keys = own["keys"].combine_chunks().flatten().to_numpy().reshape(-1, size)
            trie = spark.sparkContext.broadcast(build_trie(keys, own["phrase"].to_numpy()))
            read = texts.mapInArrow(_reader(trie, size < longest), "phrase long, next long, n long")
            sums = read.groupBy("phrase", "next").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
            sums = materialise(spark, sums.join(candidates, "phrase"), "phrase-counts")
            counted = sums.where("next is null").select("keys", "n")
            found = counted if found is None else found.union(counted)
            longer.append(sums.where("next is not null").select(F.concat("keys", F.array("next")).alias("keys")))
        if not longer:
            break
        candidates = longer[0]
        for more in longer[1:]:
            candidates = candidates.union(more)
    return found if found is not None else candidates.select("keys", F.lit(0).cast("long").alias("n"))


def collocations(
    docs: DataFrame, longest: int = 3, least_count: int = 10, top: int = 2000, inside: int = 50, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how much more often they occur than their parts.

    ``docs`` has ``lang`` and ``text``; other columns are not read.  A-Z count as a-z,
    phrases do not cross punctuation or line ends, and a null ``lang`` is ``und``.
    Cutting a phrase that occurs ``a`` times into parts that occur ``l`` and ``r``
    times gives the score ``1000000 * a * a / (l * r)``, rounded down; the cut with
    the lowest score counts.  Phrases that occur fewer than ``least_count`` times are
    left out, and so are those inside a longer one that occurs at least ``inside``
    percent as often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (words of the language) and ``score``; equal scores are ranked by ``a``, then
    by the phrase.  Null and empty texts have no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), "text").where("text is not null")
    counted = texts.mapInArrow(_words, "lang string, word string, key long, n long")
    words = materialise(spark, counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = materialise(spark, frequent_phrases(texts, words, longest, least_count, trie_phrases), "frequent-phrases")

    phrases = frequent.where(F.size("keys") > 1).withColumnRenamed("n", "a")
    size = F.size("keys")
    cuts = phrases.select("keys", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", F.slice("keys", F.lit(1), F.col("cut")).alias("first"), F.slice("keys", F.col("cut") + 1, size).alias("rest")
    )
    part = lambda keys, n: frequent.select(F.col("keys").alias(keys), F.col("n").alias(n))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    scored = cuts.groupBy("keys", "a").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("lowest"))

    longer = phrases.where(size > 2)
    lengths = F.sequence(F.lit(2), size - 1)
    within = F.flatten(
        F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("keys", i, n)))
    )
    covered = longer.select("a", F.explode(within).alias("keys")).groupBy("keys").agg(F.max("a").alias("longer"))
    apart = scored.join(covered, "keys", "left").where(100 * F.coalesce("longer", F.lit(0)) < inside * F.col("a"))

    lang_of = words.where(F.col("n") >= least_count).select(F.col("key").alias("head"), "lang", "word")
    apart = apart.withColumn("head", F.get("keys", F.lit(0))).join(lang_of.drop("word"), "head")
    order = [F.col("lowest.score").desc(), F.col("a").desc()]
    best = apart.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    spelled = best.select("keys", F.posexplode("keys").alias("place", "head")).join(lang_of.drop("lang"), "head")
    spelled = spelled.groupBy("keys").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = best.join(spelled, "keys").withColumn("phrase", F.array_join("words.word", " "))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    return (
        ranked.where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )
