"""Exact top-k search by inner product, by branch and bound over vertical blocks.

Candidates lie in blocks, each dimension stored as one contiguous column.  For a
query, scores grow a block of dimensions at a time.  What the dimensions still
to come can add is bounded by the lengths of the two remainders; candidates that
cannot reach the k best any more are compacted away before the next dimensions
are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_ROWS = 256
CANDIDATE_ROWS = 4_096
DIMENSIONS = 16
SAFE = 2.0**52  # whole numbers below are exact as doubles


def top_of_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may be among the ``k`` best of a block, ties included, and their exact scores.

    ``columns`` is dimensions by rows; ``rest[i]`` has the rows' lengths from
    dimension ``i * DIMENSIONS`` on.
    """
    alive = np.arange(columns.shape[1])
    scores = np.zeros(len(alive))
    for i, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = columns[start : start + DIMENSIONS]
        scores = scores + query[start : start + DIMENSIONS] @ (part if len(alive) == columns.shape[1] else part[:, alive])
        if len(alive) > k:
            # A little slack covers the rounding of the square roots.
            reach = rest[i + 1][alive] * np.linalg.norm(query[start + DIMENSIONS :]) * (1 + 1e-9)
            least = np.partition(scores - reach, len(alive) - k)[len(alive) - k]
            keep = scores + reach >= least
            if not keep.all():
                alive, scores = alive[keep], scores[keep]
    return alive, scores


def _matrix(blob: bytes, width: int) -> np.ndarray:
    return np.frombuffer(blob, "<i8").reshape(-1, width)


def search_blocks(k: int):
    """A mapper over rows that pair a block of queries with a block of candidates."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q_blob, c_ids, c_blob, width = (column[i].as_py() for column in batch.columns)
                q_ids, c_ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(c_ids, "<i8")
                queries, rows = _matrix(q_blob, width), _matrix(c_blob, width)
                exact = np.abs(queries).max(initial=0) * float(np.abs(rows).max(initial=0)) * width < SAFE
                columns = np.ascontiguousarray(rows.T, dtype=float if exact else object)
                if exact:
                    tail = np.cumsum(columns[::-1] ** 2, axis=0)[::-1]
                    ends = [*tail[::DIMENSIONS], np.zeros(len(c_ids))]
                    rest = [np.sqrt(x) for x in ends]
                found = []
                for query_id, query in zip(q_ids, queries):
                    if exact:
                        # Rows with the query's own id are left out below and must not take the place of others.
                        own = int(np.count_nonzero(c_ids == query_id))
                        alive, scores = top_of_block(query.astype(float), columns, rest, k + own)
                    else:
                        alive, scores = np.arange(len(c_ids)), query.astype(object) @ columns
                    other = c_ids[alive] != query_id
                    alive, scores = alive[other], scores[other]
                    best = np.lexsort((c_ids[alive], -scores))[:k]
                    found += [(int(query_id), int(c_ids[alive[j]]), int(scores[j])) for j in best]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, pa.int64()) for x in zip(*found)], names=["query_id", "vec_id", "score"]
                    )

    return search


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors packed into blocks of about ``rows``: one row per block, with ids and values as bytes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        values: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            arrays = [[np.concatenate(ids).tobytes()], [np.concatenate(values).tobytes()]]
            ids.clear(), values.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in arrays], names=["ids", "vectors"])

        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                if sum(map(len, ids)) + part.num_rows > rows and ids:
                    yield block()
                ids.append(part.column(0).to_numpy().astype("<i8"))
                values.append(part.column(1).flatten().to_numpy().astype("<i8"))
        if ids:
            yield block()

    blocks = vectors.mapInArrow(packed, "ids binary, vectors binary")
    return blocks.select(*(F.col(name).alias(f"{prefix}_{name}") for name in blocks.columns))


def quantised(vectors: DataFrame, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``values``: components times ``scale``, rounded down to whole numbers.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.col(vector_column).cast("array<double>")
    return vectors.where(F.forall(values, finite) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("values"),
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ties to the smaller id.

    Both inputs have ``vec_id`` and ``values``, whole numbers.  A shorter vector
    counts as if zeros followed; a query is never its own candidate; with fewer
    than ``k`` candidates all are returned.  Repeated rows are candidates of
    their own, but a repeated query is searched once.  An empty input gives an empty result.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``.

    Every block of queries meets every block of candidates, because the search is
    exact.  The blocks meet in a grid: queries are dealt to its rows and
    candidates to its columns, so that each side is copied only about as often
    as the square root of the number of tasks.  Each query gets back ``k`` rows
    from a block.
    """
    spark = candidates.sparkSession
    side = math.isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1) + 1
    width = candidates.agg(F.max(F.size("values"))).first()[0] or 0
    width = max(width, queries.agg(F.max(F.size("values"))).first()[0] or 0, 1)
    padded = lambda df: df.select(
        "vec_id", F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("values"))).alias("values")
    )
    asked = _blocks(padded(queries).distinct(), QUERY_ROWS, "query")
    stored = _blocks(padded(candidates), CANDIDATE_ROWS, "candidate")
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    dealt = lambda name: F.pmod(F.xxhash64(name), F.lit(side)).cast("int")
    meeting = asked.select("*", dealt("query_ids").alias("grid_row"), every.alias("grid_column")).join(
        stored.select("*", every.alias("grid_row"), dealt("candidate_ids").alias("grid_column")), ["grid_row", "grid_column"]
    ).select(
        "query_ids", "query_vectors", "candidate_ids", "candidate_vectors", F.lit(width).alias("width")
    )
    found = meeting.mapInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
