"""Mix document sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times.  Documents lie on a line, each as long as its expected copies; a comb
with teeth one apart and a random offset is laid over it, and a document is
taken once for every tooth that falls on it.  Documents lie in order of size,
so that each source takes about its target of words, not only of documents.

The position on the line is a prefix sum over the whole source.  It is split
into many small groups (size class and a salt), whose totals are summed first,
so that a source holding most of the corpus is never sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.frames import WORD_PATTERN, as_row, with_added

SALTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source, from rows of ``key``, ``source`` and ``source_size``.

    Sources by code point, null last, take ``weights`` in turn and divide
    ``share`` times the total size among them.  No target exceeds ``most`` times
    its source's size; the excess goes to the others by weight until none does.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = ranked.select(
        "*",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(most)).alias("ceiling"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"),
    )
    # In order of ceiling per weight, the sources at their ceiling come first;
    # the level is what each unit of weight of the others gets.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), "place")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    levelled = weighted.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("ceiling") / F.col("weight"), F.col("level"))
    share_of = F.coalesce(F.max(fits).over(everything) * F.col("weight"), F.col("ceiling"))
    return levelled.select("key", "source_size", F.least("ceiling", share_of).alias("target"))


def word_count(text: str) -> Column:
    """Number of words in column ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (see ``word_count``), and
    any other columns.  ``copies`` is how often the mix takes the document: 0 or
    more, and at most ``most`` rounded up.  A null size counts as 0, a null
    source is a source of its own, repeated rows are documents of their own, and
    an empty table gives an empty result.  An input column of the same name as
    an added one is replaced.  The same rows and seed give the same mix, however
    they are partitioned.
    """
    names = docs.columns
    sized = as_row(docs).withColumn("size", F.coalesce("row.size", F.lit(0))).select(
        "row",
        "size",
        F.col("row.source").alias("source"),
        F.coalesce(F.concat(F.lit("="), "row.source"), F.lit("")).alias("key"),
        F.floor(F.log2(F.col("size") + 1) * 8).cast("int").alias("size_class"),
        F.pmod(F.xxhash64("row.doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
        F.xxhash64("row").alias("tie"),
    )
    group = ["key", "size_class", "salt"]
    groups = sized.groupBy(*group).agg(
        F.first("source").alias("source"), F.count("*").alias("documents"), F.sum("size").alias("words")
    )
    sources = groups.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("key").orderBy("size_class", "salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select(*group, F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("before")).join(
        source_targets(sources, weights, share, most), "key"
    )
    within = Window.partitionBy(*group).orderBy("size", "tie")
    placed = sized.join(offsets, group).withColumn("place", F.col("before") + F.row_number().over(within))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    copies = F.floor(rate * F.col("place") + offset) - F.floor(rate * (F.col("place") - 1) + offset)
    return with_added(
        placed,
        names,
        {"source_size": F.col("source_size"), "target": F.col("target"), "copies": copies},
    )


def repeated(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each document as often as ``copies`` says, with ``columns`` only."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return mixed.select(*columns, times.alias("taken_once")).select(*columns)
