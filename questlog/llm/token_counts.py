"""Count the documents in flat token files, and their tokens, without an index.

A token file is one long run of 16-bit ids with an end-of-document id after each
document.  It is stored in blocks that know nothing of documents.  Each block is
searched for the end id by itself; running sums over the blocks of a file then
join what a boundary cut apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def document_lengths(blocks: DataFrame, end_id: int) -> DataFrame:
    """``file``, ``document`` (from 0), ``start``, ``n_tokens`` and ``complete`` for each document.

    ``blocks`` has ``file``, ``block`` (its order in the file) and ``tokens``,
    little-endian unsigned 16-bit ids.  ``n_tokens`` leaves out the end id, so an
    empty document has none.  Tokens after a file's last end id are one more
    document that is not ``complete``.  A null or empty block adds nothing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(x.as_py() or b"", "<u2") for x in batch.column(2)]
            ends = pa.array([np.flatnonzero(x == end_id) for x in tokens], pa.list_(pa.int64()))
            columns = [batch.column(0), batch.column(1), pa.array(map(len, tokens), pa.int64()), ends]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "length", "ends"])

    cast = blocks.select(F.col("file").cast("long"), F.col("block").cast("long"), "tokens")
    found = cast.mapInArrow(search, "file long, block long, length long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    placed = found.select(
        "file",
        "block",
        F.transform("ends", lambda x: x + offset).alias("ends"),
        (offset + F.col("length")).alias("stop"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("document"),
        F.lead("block").over(order).isNull().alias("last"),
    )
    joined = placed.withColumn("open", F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)))
    starts = F.concat(F.array("open"), F.transform("ends", lambda x: x + 1))
    rest = F.when(F.col("last") & (F.element_at(starts, -1) < F.col("stop")), F.array("stop")).otherwise(F.array().cast("array<long>"))
    return joined.select(
        "file", "document", starts.alias("starts"), F.size("ends").alias("whole"), F.posexplode(F.concat("ends", rest)).alias("i", "end")
    ).select(
        "file",
        (F.col("document") + F.col("i")).alias("document"),
        F.get("starts", F.col("i")).alias("start"),
        (F.col("end") - F.get("starts", F.col("i"))).alias("n_tokens"),
        (F.col("i") < F.col("whole")).alias("complete"),
    )
