"""Group documents whose sets of word shingles are similar, by an exact Jaccard join.

Two steps find every pair of similar texts:

1. **Deal texts into blocks.**  A text's shingle hashes are sorted, and each two
   neighbours among the smallest 80 form a key.  In the sorted union of two
   sets with a Jaccard similarity of 0.75, three of four elements belong to
   both, so shared ones often follow each other.  Texts of up to 60 shingles have
   half their keys in common with any similar text, longer ones at least 9; the
   chance of fewer is below 1e-10 for a pair just at the threshold.
   ``key_shingles=None`` makes keys of all neighbours.  Then no pair is missed, since
   too few elements are left to part the shared ones, but every shingle of the corpus
   becomes a row.  Where two texts have m keys in common, the rarest of these
   is not among the m - 1 most frequent keys of either, so each text leaves those
   out.  They are the keys of lines that many otherwise different texts share, whose
   blocks would grow with the corpus.  All texts with a common key left go to the
   block of the smallest of them.
2. **Join each block exactly.**  Shingles are hashed into groups, and a text
   becomes the point of its counts per group.  Two texts share at most the sum
   of the smaller counts.  A tree of bounding boxes over the points skips whole
   branches on that bound; pairs that pass are compared shingle by shingle.
   Texts already connected need no comparison.

Equal sets are merged first.  A block over ``BLOCK_SHINGLES`` is split: every
part also gets the block's first text, and texts that no part connects to it are
then compared with all parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.components import connected_components
from questlog.llm.hashing import hashed_words, mix, shingles
from questlog.operators.joins import bounded_broadcast
from questlog.sources.workspace import materialise

KEY_SHINGLES = 80
BLOCK_SHINGLES = 1_000_000
FANOUT = 16

SKETCH = "doc_id long, n_shingles long, set_id long, keys array<long>"
MEMBERS = "leader long, part int, set_id long, root long"


def set_id(elements: np.ndarray) -> int:
    """A 64-bit id of a set of hashes; equal sets have equal ids."""
    return int(mix(np.array([mix(elements).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _sketches(width: int, key_shingles: int | None):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in hashed_words(batch.column(1)):
                sets = shingles(words, width)
                lowest = [x[:key_shingles] for x in sets]
                keys = [mix(x[:-1] ^ mix(x[1:])).view(np.int64) for x in lowest]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))
                columns = [ids.slice(words.first, len(sets)), pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "keys"])

    return sketch


class CountTree:
    """Sets as points of their counts per hash group, under a tree of bounding boxes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(x) for x in sets])
        groups = 1 << max(6, int(self.sizes.max()).bit_length() - 3)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        # The low bits order nothing, so they are free to deal the groups.
        cells = owners * groups + (np.concatenate(sets) & np.uint64(groups - 1)).astype(np.int64)
        self.points = np.bincount(cells, minlength=len(sets) * groups).reshape(-1, groups).astype(np.int32)
        self.order = np.lexsort((self.points[:, 0], self.sizes))
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            most, least_size = self.levels[-1]
            starts = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least_size, starts)))

    def candidates(self, i: int, percent: int) -> np.ndarray:
        """Sets that may overlap set ``i`` enough, by the sum of the smaller counts."""
        found = np.arange(len(self.levels[-1][0]))
        for depth, (most, sizes) in enumerate(reversed(self.levels)):
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(most)]
            shared = np.minimum(most[found], self.points[i]).sum(axis=1)
            found = found[(100 + percent) * shared >= percent * (sizes[found] + self.sizes[i])]
        return self.order[found]


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its component; similar sets are connected.

    Similar sets are of like size, so each size class is joined with itself and
    the next one up only.
    """
    root, sizes = np.arange(len(sets)), np.array([len(x) for x in sets])
    # Shingles numbered within the block, so that one lookup compares a set with many others.
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    held = np.zeros(numbers.max() + 1, bool)
    size_class = np.floor(np.log(sizes) / np.log(1.34)).astype(int)
    for lowest in np.unique(size_class):
        members = np.flatnonzero((size_class == lowest) | (size_class == lowest + 1))
        if len(members) < 2:
            continue
        tree = CountTree([sets[i] for i in members])
        pivot = int(tree.order[len(members) // 2])
        for k in [pivot, *range(len(members))]:
            i = members[k]
            # Whatever lies outside the pivot's component looks for its own links into it.
            if k != pivot and root[i] == root[members[pivot]]:
                continue
            near = members[tree.candidates(k, percent)]
            near = near[root[near] != root[i]]
            if not len(near):
                continue
            held[numbered[i]] = True
            found = held[np.concatenate([numbered[j] for j in near])]
            held[numbered[i]] = False
            shared = np.add.reduceat(found, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            for j in near[(100 + percent) * shared >= percent * (sizes[near] + sizes[i])]:
                if root[i] != root[j]:
                    low, high = sorted((root[i], root[j]))
                    root[root == high] = low
    return root


def _join_blocks(width: int, percent: int):
    def join(block: pa.Table) -> pa.Table:
        block = block.sort_by([("first", "descending"), ("set_id", "ascending")])
        wanted, sets, ids = block["set_id"].to_pylist(), [], []
        for words in hashed_words(block["text"].combine_chunks()):
            for i, found in zip(wanted[words.first :], shingles(words, width)):
                # A repeated doc_id may bring in another text, and a repeated row the same one.
                if set_id(found) == i and (not ids or ids[-1] != i):
                    ids.append(i)
                    sets.append(found)
        leader, part = block["leader"][0].as_py(), block["part"][0].as_py()
        columns = [leader] * len(ids), [part] * len(ids), ids, [ids[r] for r in connect(sets, percent)]
        kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64()
        return pa.table([pa.array(*x) for x in zip(columns, kinds)], names=["leader", "part", "set_id", "root"])

    return join


def _parts(shingle_total: Column, limit: int) -> Column:
    return F.ceil(shingle_total / F.lit(limit)).cast("int")


def _common_keys(key_shingles: int | None) -> Column:
    """How many keys a text of ``n_shingles`` has in common with any similar text, at least."""
    half = F.greatest(F.ceil(F.col("n_shingles") / 2) - 1, F.lit(1))
    if key_shingles is None:
        return half
    # Any text similar to one of three quarters of the key shingles has all its own keys too.
    return F.when(4 * F.col("n_shingles") <= 3 * key_shingles, half).otherwise(max(1, (key_shingles - 44) // 4))


def block_routes(sketches: DataFrame, key_shingles: int | None = KEY_SHINGLES) -> DataFrame:
    """``leader``, ``set_id`` and ``n_shingles``: the blocks that each set is dealt to, named after their smallest set."""
    keyed = sketches.select("set_id", "n_shingles", F.explode("keys").alias("key"))
    bounds = F.min("set_id").alias("leader"), F.max("set_id").alias("last")
    holders = keyed.groupBy("key").agg(*bounds, F.count("*").alias("holders")).where("leader < last")
    shared = keyed.join(holders, "key").select("set_id", "n_shingles", "key", "holders").distinct()
    most_frequent = Window.partitionBy("set_id").orderBy(F.desc("holders"), "key")
    rare = shared.withColumn("nth", F.row_number().over(most_frequent)).where(F.col("nth") >= _common_keys(key_shingles))
    rare = materialise(sketches.sparkSession, rare.select("set_id", "n_shingles", "key"), "rare-keys")
    leaders = rare.groupBy("key").agg(*bounds).where("leader < last")
    return rare.join(leaders, "key").select("leader", "set_id", "n_shingles").distinct()


def component_members(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_shingles: int = BLOCK_SHINGLES,
    key_shingles: int | None = KEY_SHINGLES,
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their shingles' Jaccard similarity is at least
    ``percent`` (75 to 100) hundredths; ``component_id`` is the smallest
    ``doc_id`` that links lead to, its own included.  A text of fewer than
    ``width`` words is one shingle; a null or wordless text has none and is
    linked with nothing.  Repeated rows are documents of their own.  A row
    without ``doc_id`` takes no part in links and has no component.
    """
    if not 75 <= percent <= 100:
        raise ValueError("the keys hold for similarities of 75 to 100 percent")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialise(spark, docs.mapInArrow(_sketches(width, key_shingles), SKETCH), "shingle-sketches")
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    nodes = linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    routes = materialise(spark, block_routes(linkable, key_shingles), "block-routes")

    def joined(dealt: DataFrame) -> DataFrame:
        """Members of each part of each block, with the first text they are connected to."""
        held = dealt.join(nodes, "set_id").join(docs, "doc_id")
        first = F.col("set_id") == F.col("leader")
        rows = held.select("leader", "part", "set_id", first.alias("first"), "text")
        return materialise(spark, rows.groupBy("leader", "part").applyInArrow(_join_blocks(width, percent), MEMBERS), "block-members")

    totals = routes.groupBy("leader").agg(_parts(F.sum("n_shingles"), block_shingles).alias("parts"))
    # The few blocks to split are sent to their rows, so that no task gets all rows of a large one.
    split = bounded_broadcast(materialise(spark, totals.where("parts > 1"), "split-blocks"))
    sized = routes.join(split, "leader", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own_part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    every_part = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(F.when(F.col("set_id") == F.col("leader"), every_part).otherwise(F.array(own_part)))
    members = joined(sized.select("leader", "set_id", part.alias("part")))
    links = members.select("set_id", "root")

    # Texts of split blocks that their part left apart from the block's first text.
    apart = members.where("root != leader").select("leader", "set_id").join(sized.where("parts > 1"), ["leader", "set_id"])
    if not apart.isEmpty():
        loose = apart.groupBy("leader").agg(_parts(F.sum("n_shingles"), block_shingles).alias("loose_parts"))
        grid = lambda i, j: (i * F.col("parts") + j).alias("part")
        loose_part = F.pmod(F.xxhash64("set_id"), F.col("loose_parts")).cast("int")
        every_loose = F.sequence(F.lit(0), F.col("loose_parts") - 1)
        down = apart.join(loose, "leader").select("leader", "set_id", "parts", loose_part.alias("i"), F.explode(every_part).alias("j"))
        across = sized.join(loose, "leader").select("leader", "set_id", "parts", F.explode(every_loose).alias("i"), own_part.alias("j"))
        again = down.union(across).select("leader", "set_id", grid(F.col("i"), F.col("j"))).distinct()
        links = links.union(joined(again).select("set_id", "root"))

    stars = connected_components(spark, links)
    labels = nodes.join(stars, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root")
    )
    smallest = labels.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = labels.join(smallest, "root").select("set_id", "component_id")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(by_set, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
