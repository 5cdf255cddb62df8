"""Follow an event log by event time, with rules for late records that do not depend on how the log was cut into batches.

A record is late if an earlier offset of its topic partition carries a time more than
a given span newer.  This needs only the newest time of each partition so far, which
every micro-batch hands to the next.  The oldest of these times, less the span, is the
*safe time*: no record in time can lie before it any more, so state older than that can
be written out and forgotten.  As long as a partition has sent nothing, nothing is safe.

Unlike a watermark, which follows the newest record of all partitions, this drops nothing
when one partition lags behind the others.

What a job keeps lies in a folder for each output and batch::

    <root>/<output>/batch=<id>/    rows that the batch is sure of
    <root>/reached/batch=<id>/     newest time per stream and partition; written last

A batch reads the state of the one before it and replaces its own folders, so a batch
that is played again after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from questlog.streaming.landing import trigger_options

MICROS = 1_000_000
OFFSETS_PER_CHUNK = 1 << 20
REACHED = "stream string, partition int, reached long"


class Follower(NamedTuple):
    """A job that follows a log by event time.

    ``step`` takes a batch's records, the state it kept, and the safe time of
    each stream in microseconds (None if not known yet); it returns the rows of
    every output in ``schemas``.  Outputs in ``kept`` are its state: each
    batch's rows replace those of the batch before.
    """

    late_after_seconds: int
    schemas: dict[str, str]
    kept: tuple[str, ...]
    step: Callable[[DataFrame, dict[str, DataFrame], dict[str, int | None]], dict[str, DataFrame]]


def mark_late(records: DataFrame, reached: DataFrame, late_after_seconds: int, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """``records`` (``stream``, ``partition``, ``offset``, ``t``, ...) with ``late``.

    ``reached`` holds the newest time before these records.  Offsets are followed
    in chunks; the newest time before a chunk comes from a row for each chunk.
    """
    source = ["stream", "partition"]
    records = records.withColumn("chunk", F.floor(F.col("offset") / chunk))
    before = (Window.unboundedPreceding, -1)
    chunks = records.groupBy(*source, "chunk").agg(F.max("t").alias("newest"))
    earlier = F.max("newest").over(Window.partitionBy(*source).orderBy("chunk").rowsBetween(*before))
    chunks = chunks.select(*source, "chunk", earlier.alias("in_chunks")).join(reached, source, "left")
    within = F.max("t").over(Window.partitionBy(*source, "chunk").orderBy("offset").rowsBetween(*before))
    marked = records.withColumn("in_chunk", within).join(chunks, [*source, "chunk"])
    newest = F.greatest("in_chunk", "in_chunks", "reached")
    late = F.coalesce(newest - F.col("t") > late_after_seconds * MICROS, F.lit(False))
    return marked.withColumn("late", late).drop("chunk", "in_chunk", "in_chunks", "reached")


def finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches whose outputs are all written, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/reached/batch=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def read_output(spark: SparkSession, root: str, follower: Follower, name: str, before: int | None = None) -> DataFrame:
    """Rows of an output: those of the last finished batch for state, of all finished batches otherwise.

    With ``before``, only batches earlier than that count.
    """
    batches = [i for i in finished_batches(spark, root) if before is None or i < before]
    batches = batches[-1:] if name in follower.kept else batches
    schema = follower.schemas[name]
    if not batches:
        return spark.createDataFrame([], schema)
    if name in follower.kept:
        return spark.read.schema(schema).parquet(f"{root}/{name}/batch={batches[0]}")
    rows = spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(f"{root}/{name}/batch=*")
    # Folders of a batch that was broken off lie behind the last finished one.
    written_in = F.regexp_extract(F.col("_metadata.file_path"), r"batch=(\d+)/[^/]*$", 1).cast("long")
    return rows.where(written_in <= batches[-1]).select(*StructType.fromDDL(schema).fieldNames())


def follow(
    records: DataFrame, follower: Follower, partitions: int, root: str, checkpoint: str, available_now: bool = True, interval: str = "3 seconds"
) -> StreamingQuery:
    """Run ``follower`` over streaming ``records``: ``stream``, ``partition``, ``offset``, ``t`` (microseconds) and what it needs.

    ``records`` holds every record of the log, those the job has no use for as
    well, since they tell how far a partition has come.  Each of its streams has
    ``partitions`` topic partitions, whose offsets arrive in order.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [i for i in finished_batches(spark, root) if i < batch_id]
        reached = spark.createDataFrame([], REACHED)
        if earlier:
            reached = spark.read.schema(REACHED).parquet(f"{root}/reached/batch={earlier[-1]}")
        state = {name: read_output(spark, root, follower, name, before=batch_id) for name in follower.kept}
        batch = batch.persist()
        newest = batch.groupBy("stream", "partition").agg(F.max("t").alias("reached")).union(reached)
        # A row for each partition of a topic.
        now = newest.groupBy("stream", "partition").agg(F.max("reached").alias("reached")).collect()
        safe: dict[str, int | None] = {}
        for stream in {row.stream for row in now}:
            times = [row.reached for row in now if row.stream == stream]
            safe[stream] = min(times) - follower.late_after_seconds * MICROS if len(times) >= partitions else None
        outputs = follower.step(mark_late(batch, reached, follower.late_after_seconds), state, safe)
        for name, schema in follower.schemas.items():
            outputs[name].select(*StructType.fromDDL(schema).fieldNames()).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        spark.createDataFrame(now, REACHED).coalesce(1).write.mode("overwrite").parquet(f"{root}/reached/batch={batch_id}")
        batch.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger_options(available_now, interval)).start()
