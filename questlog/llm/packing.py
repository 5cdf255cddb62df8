"""Pack token pieces of documents into as few fixed-length sequences as possible.

The plan is made from counts of pieces per length, of which there are at most
``capacity``, so it costs the same for a thousand documents and for a trillion:

* Large pieces, over a third of the capacity, fit at most twice in a sequence.
  The longest is matched with the longest partner that still fits.
* The others go, from long to short, into the tightest gap that holds them.

Equal pieces are interchangeable.  A step of the plan therefore places a whole
run of them, and a piece finds its sequence and place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.tokens import encode as encode_text
from questlog.llm.tokens import tokenizer_file

CAPACITY = 2048
SALTS = 64
BATCH_TOKENS = 500_000
PIECES = "doc_id long, piece int, start long, length int, ids binary"


class Run(NamedTuple):
    """Pieces of one length, ranks ``first_rank`` to ``last_rank``, ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Runs that place ``counts[length]`` pieces of each length; lengths are 1 to ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, sequences)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, n: int, first: int, per: int, offset: int) -> None:
        runs.append(Run(length, placed[length], placed[length] + n - 1, first, per, offset))
        placed[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), None)
            if partner is None:
                n, used = left[length], length
                place(length, n, sequences, 1, 0)
            elif partner == length:
                n, used = left[length] // 2, 2 * length
                place(length, 2 * n, sequences, 2, 0)
            else:
                n, used = min(left[length], left[partner]), length + partner
                place(length, n, sequences, 1, 0)
                place(partner, n, sequences, 1, length)
            gaps[capacity - used].append((sequences, n))
            sequences += n

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for gap in range(length, capacity + 1):
            while left[length] and (gaps[gap] or gap == capacity):
                per = gap // length
                if gaps[gap]:
                    first, n = gaps[gap].pop()
                else:  # no gap is left: new sequences
                    first, n = sequences, -(-left[length] // per)
                    sequences += n
                full = min(n, left[length] // per)
                if full:
                    place(length, full * per, first, per, capacity - gap)
                    gaps[gap - per * length].append((first, full))
                if full < n and (rest := left[length]):
                    place(length, rest, first + full, rest, capacity - gap)
                    gaps[gap - rest * length].append((first + full, 1))
                    full += 1
                if full < n:
                    gaps[gap].append((first + full, n - full))
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    may carry any other columns.  It is read twice, so pass a written table, not
    the tokenizer's output.  The pieces of a sequence follow each other from
    offset 0 without gaps.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    by_length = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in by_length):
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    runs = spark.createDataFrame(
        plan_runs(by_length, capacity),
        "run_length int, first_rank long, last_rank long, first_sequence long, per_sequence int, first_offset int",
    )
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = salted.join(before, ["length", "salt"]).withColumn(
        "rank",
        F.col("before") + F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1,
    )
    # The plan has a few rows for each length, whatever the input: it is always small enough to broadcast.
    placed = ranked.join(
        F.broadcast(runs), (F.col("length") == F.col("run_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    )
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def cut_texts(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of the texts in ``batches``, passed on whenever they hold ``BATCH_TOKENS`` ids, to save memory."""
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], names=NAMES)
    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encode_text(text.as_py() or "", path)
            ids.append(end_id)
            start = 0
            stop = len(ids) % capacity or min(capacity, len(ids))
            piece = 0
            while start < len(ids):
                part = ids[start:stop]
                rows.append((doc_id, piece, start, len(part), struct.pack(f"<{len(part)}I", *part)))
                start, stop, piece = stop, stop + capacity, piece + 1
            held += len(ids)
            if held >= BATCH_TOKENS:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, end_id: int = 0) -> DataFrame:
    """Token ids of each document, in pieces of at most ``capacity``: one row per piece.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty.  ``ids`` holds
    little-endian unsigned 32-bit ids, with ``end_id`` after the last token.
    Documents of up to ``capacity`` ids stay whole.  Longer ones are cut so that
    all pieces but the first are full.  ``vocabulary`` is a rank file that every
    executor can read.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    encode = partial(cut_texts, path=path, capacity=capacity, end_id=end_id)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


NAMES = ["doc_id", "piece", "start", "length", "ids"]
KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and the joined ``ids`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
