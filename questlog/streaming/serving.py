"""Keep serving tables current as events land, adding files instead of rewriting.

Each event type's landed folder is read as a file stream (only files the
landing sink committed).  Every micro-batch:

1. profiles the keys of its raw events and adds that profile to the one that the
   batch before it recorded, giving the column plan for everything seen so far (the same rules as
   ``questlog.plans.publish``);
2. writes its rows to a folder of its own below the table's;
3. registers the table anew when its columns changed.

When a key seen earlier changes its column's name or type, the batch instead
writes all rows consumed so far to a new folder and moves the table there.

Every step replaces what an earlier try of the same batch left, and looks only at
what batches before it recorded.  A batch that is replayed after a stop, wherever
it stopped, therefore leaves the table as if it had run once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from questlog.plans import publish as P
from questlog.plans.landing import landed_schema, target_path
from questlog.sources.workspace import path_exists
from questlog.streaming.landing import trigger_options

PROFILE_SCHEMA = "json_key string, ints bigint, booleans bigint, others bigint"
FILES_SCHEMA = "path string, folder string"


def _last_record(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What the last batch before ``batch_id`` recorded in ``folder``: one small folder, however many there are."""
    if path_exists(spark, f"{folder}/batch={batch_id - 1}/_SUCCESS"):
        return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id - 1}")
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    earlier = [i for status in found if (i := int(status.getPath().getParent().getName().split("=")[1])) < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={max(earlier)}")


def _record(rows: DataFrame, folder: str, batch_id: int) -> None:
    rows.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _consumed_rows(spark: SparkSession, event_type: str, files_dir: str, batch_id: int, own: DataFrame) -> DataFrame:
    """Landed rows of all batches up to this one.

    They are found by joining the landed folders' rows with the recorded paths,
    so the paths, of which every batch adds some, stay in tables.
    """
    recorded = spark.read.schema(f"{FILES_SCHEMA}, batch bigint").parquet(files_dir).where(F.col("batch") < batch_id)
    paths = recorded.select("path").union(own).distinct()
    folders = [row[0] for row in paths.select(F.regexp_replace("path", "/[^/]*$", "")).distinct().collect()]
    landed = [spark.read.schema(landed_schema(event_type)).parquet(folder) for folder in folders]
    rows = reduce(DataFrame.union, [df.withColumn("path", F.input_file_name()) for df in landed])
    return rows.join(paths, "path", "left_semi").drop("path")


def _add(a: dict, b: dict) -> dict:
    return {k: tuple(x + y for x, y in zip(a.get(k, (0, 0, 0)), b.get(k, (0, 0, 0)))) for k in {**a, **b}}


def refresh_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, event_type: str, database: str, location: str, state_dir: str
) -> None:
    """Add one micro-batch of landed rows to the serving table of ``event_type``."""
    profile_dir, files_dir = f"{state_dir}/profile", f"{state_dir}/files"
    before = {key: tuple(counts) for key, *counts in _last_record(spark, profile_dir, PROFILE_SCHEMA, batch_id).collect()}
    profile = _add(before, P.key_profiles({event_type: batch})[event_type])
    plan = P.column_plan(event_type, profile)
    columns = {(c.json_key, c.is_record_time): (c.column_name, c.data_type) for c in plan}
    moved = any(columns[c.json_key, c.is_record_time] != (c.column_name, c.data_type) for c in P.column_plan(event_type, before))

    files = batch.select(F.input_file_name().alias("path")).distinct()
    last = _last_record(spark, files_dir, FILES_SCHEMA, batch_id).select("folder").first()
    folder = last[0] if last and not moved else f"{location}/from-{batch_id}"
    rows = _consumed_rows(spark, event_type, files_dir, batch_id, files) if last and moved else batch
    serving = P.serving_frame(rows, plan)
    serving.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id}")

    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    wanted = [(f.name, f.dataType) for f in serving.schema.fields]
    name = P.qualified(database, event_type)
    current = P.table_exists(spark, database, event_type) and [(f.name, f.dataType) for f in spark.table(name).schema.fields]
    if current != wanted or P.table_location(spark, database, event_type).rstrip("/").split("/")[-1] != folder.split("/")[-1]:
        P.register_table(spark, database, event_type, serving.schema, folder)
    else:
        spark.catalog.refreshTable(name)
    _record(spark.createDataFrame([(key, *counts) for key, counts in profile.items()], PROFILE_SCHEMA), profile_dir, batch_id)
    _record(files.withColumn("folder", F.lit(folder)), files_dir, batch_id)


def start_serving_refresh(
    spark: SparkSession,
    landed_root: str,
    event_type: str,
    database: str,
    location_root: str,
    state_root: str,
    available_now: bool = True,
    interval: str = "3 seconds",
) -> StreamingQuery:
    """Stream one landed table into its serving table."""
    source = spark.readStream.schema(landed_schema(event_type)).parquet(target_path(landed_root, event_type))
    location = f"{location_root.rstrip('/')}/{event_type}"
    state_dir = f"{state_root.rstrip('/')}/{event_type}"

    def process(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, event_type, database, location, state_dir)

    return (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
