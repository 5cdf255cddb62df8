"""Landing: the event log into four typed Parquet tables and a rejected output.

Layout under a landing root::

    <root>/default/            typed tables, one folder each
    <root>/purchase_a_sword/
    <root>/purchase_health/
    <root>/join_guild/
    <root>/rejected/           records that reach no typed table, with a reason

The batch backfill parses the log once into a flat projection, stages it
once partitioned by target, writes each output from its own partition, and
replaces each output.
The streaming form lives in ``questlog.streaming.landing`` and writes the same
layout append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType, LongType

from questlog.functions.records import EVENT_TYPES, REJECTED, TARGETS
from questlog.functions.times import utc_text
from questlog.operators import records as R
from questlog.sources.workspace import run_folder

_SQL_TYPES = {"int": IntegerType(), "string": StringType(), "boolean": BooleanType()}

REJECTED_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("reason", StringType()),
        StructField("raw_event", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)


def landed_schema(event_type: str) -> StructType:
    """The declared schema of one landed table."""
    head = [StructField(name, StringType()) for name in R.LANDED_HEAD]
    typed = [StructField(name, _SQL_TYPES[t]) for name, t in R.TYPED_FIELDS[event_type]]
    return StructType(head + typed)


def target_schema(target: str) -> StructType:
    return REJECTED_SCHEMA if target == REJECTED else landed_schema(target)


def target_path(root: str, target: str) -> str:
    return f"{root.rstrip('/')}/{target}"


def target_rows(classified: DataFrame, target: str) -> DataFrame:
    """The rows one output holds, from a classified log."""
    if target == REJECTED:
        return R.rejected_rows(classified)
    return R.landed_rows(classified, target)


def read_landed(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read one landed output through its committed files only.

    A folder written by a streaming file sink is read through the sink's commit
    log, so files of an unfinished micro-batch are never seen.
    """
    return spark.read.schema(target_schema(target)).parquet(target_path(root, target))


def landing_rows(log: DataFrame) -> DataFrame:
    """Every record with its target and the columns of every output, parsed once.

    One flat projection (no variants) that the five outputs select from.
    """
    classified = R.classify_records(log)
    typed_names = sorted({name for fields in R.TYPED_FIELDS.values() for name, _ in fields})
    sql_type = {name: t for fields in R.TYPED_FIELDS.values() for name, t in fields}
    return classified.select(
        "target",
        "partition",
        "offset",
        "reason",
        "raw_event",
        F.col("timestamp").alias("record_time"),
        utc_text(F.col("timestamp")).alias("timestamp"),
        R.typed_column("Accept", "string").alias("Accept"),
        R.typed_column("Host", "string").alias("Host"),
        R.typed_column("User-Agent", "string").alias("User-Agent"),
        "event_type",
        *[R.typed_column(name, sql_type[name]).alias(name) for name in typed_names],
    )


def output_rows(rows: DataFrame, target: str) -> DataFrame:
    """One output's rows from ``landing_rows``."""
    mine = rows.where(F.col("target") == target)
    if target == REJECTED:
        return mine.select("partition", "offset", "reason", "raw_event", F.col("record_time").alias("timestamp"))
    return mine.select(*landed_schema(target).fieldNames())


def backfill(log: DataFrame, root: str, targets=TARGETS) -> None:
    """Rebuild outputs from the whole log, replacing what they held.

    The log is parsed once into the flat projection, written once to a staging
    folder under the session's checkpoint folder, partitioned by target.  Each
    output then reads only its own partition, so the outputs together read the
    staged rows once, and a lost executor costs a re-read of staged files, not
    a re-parse of the log.
    """
    spark = log.sparkSession
    rows = landing_rows(log)  # unfiltered: a filter on the target would parse each record again
    staging = run_folder(spark, "landing-staging")
    rows.write.partitionBy("target").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    for target in targets:
        output_rows(staged, target).write.mode("overwrite").parquet(target_path(root, target))


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(target, rows)`` for the five outputs under ``root``."""
    frames = [
        read_landed(spark, root, t).select(F.lit(t).alias("target")) for t in TARGETS
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counted = union.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(t,) for t in TARGETS], "target string")
    return names.join(counted, "target", "left").select(
        "target", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def reconcile(log: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """``(target, expected, landed, matches)``: records the log implies against rows landed."""
    expected = R.classify_records(log).groupBy("target").agg(F.count(F.lit(1)).alias("expected"))
    landed = landed_counts(spark, root).withColumnRenamed("rows", "landed")
    return (
        landed.join(expected, "target", "left")
        .select(
            "target",
            F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
            "landed",
        )
        .withColumn("matches", F.col("expected") == F.col("landed"))
    )


__all__ = [
    "EVENT_TYPES",
    "TARGETS",
    "backfill",
    "landed_counts",
    "landed_schema",
    "read_landed",
    "reconcile",
    "target_path",
    "target_rows",
]
