"""Jobs that write: enrichment into an event log, landing, reconciliation.

Output goes under a fresh folder in the session's checkpoint directory; each
job returns a DataFrame over what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators.envelope import from_records, to_records
from questlog.operators.requests import catalogue_items, enrich
from questlog.plans import landing as L
from questlog.sources.tables import EVENT_LOG_SCHEMA, catalogues, event_log, request_log
from questlog.sources.workspace import run_folder
from questlog.streaming.landing import land_arrived, land_stream


def write_event_records(events: DataFrame, log_dir: str) -> None:
    """Append event records to a Parquet event log."""
    to_records(events).write.mode("append").parquet(log_dir)


def enrich_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the request log into event records, append them to an event log, read them back."""
    log_dir = f"{run_folder(spark, 'enrich')}/events"
    items = catalogue_items(*catalogues(spark, data_dir))
    write_event_records(enrich(request_log(spark, data_dir), items), log_dir)
    return from_records(spark.read.parquet(log_dir))


def backfill_landed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the landed tables and the rejected output from the whole log; row count per target."""
    root = f"{run_folder(spark, 'backfill')}/landed"
    L.backfill(event_log(spark, data_dir), root)
    return L.landed_counts(spark, root)


def land_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event log read as a stream, a micro-batch every 3 seconds; row count per target.

    When everything that has arrived is landed, one sink is stopped, which ends the job.
    """
    run = run_folder(spark, "land")
    land_arrived(
        land_stream(spark, data_dir, f"{run}/landed", f"{run}/checkpoints", glob="event_log.parquet", available_now=False)
    )
    return L.landed_counts(spark, f"{run}/landed")


def reconcile_log_to_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log as a stream, then compare per-target counts with what the log implies."""
    run = run_folder(spark, "reconcile")
    land_stream(spark, data_dir, f"{run}/landed", f"{run}/checkpoints", glob="event_log.parquet")
    return L.reconcile(event_log(spark, data_dir), spark, f"{run}/landed")


def guild_counts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests to answer: build guild events, write them as records, land them, count ids per guild."""
    run = run_folder(spark, "guild-e2e")
    items = catalogue_items(*catalogues(spark, data_dir))
    events = enrich(request_log(spark, data_dir), items).where(F.col("event_type") == "join_guild")
    write_event_records(events, f"{run}/events")
    L.backfill(spark.read.schema(EVENT_LOG_SCHEMA).parquet(f"{run}/events"), f"{run}/landed")
    landed = L.read_landed(spark, f"{run}/landed", "join_guild")
    return landed.groupBy("guild_name").agg(F.count("id").alias("num_ids"))
