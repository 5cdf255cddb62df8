"""Aggregates over typed events and over the whole event log.

Inputs are the outputs of ``questlog.operators.records``: ``typed_events`` for
questions about game events, ``classify_records`` for questions about every
record.  Grouped aggregates are two-phase (partial aggregation before the
shuffle), so a hot group costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.records import ITEM_TYPES, PURCHASE_TYPES
from questlog.functions.times import seconds_between, truncate_instant, utc_date
from questlog.operators.joins import bounded_broadcast

# A record is late when it arrives this many seconds after a later-stamped one.
LATE_AFTER_SECONDS = 60.0
# Offsets per chunk when scanning a partition in offset order.
OFFSET_CHUNK = 1 << 20


def count_ids(typed: DataFrame, event_type: str) -> DataFrame:
    """``num_ids``: records of one type whose ``id`` is a JSON integer; 0 without records."""
    return typed.where(F.col("event_type") == event_type).agg(F.count("id").alias("num_ids"))


def ids_per_guild(typed: DataFrame) -> DataFrame:
    """``(guild_name, num_ids)`` over join_guild records; failures form their own groups."""
    return (
        typed.where(F.col("event_type") == "join_guild")
        .groupBy("guild_name")
        .agg(F.count("id").alias("num_ids"))
    )


def avg_speed_by_price(typed: DataFrame) -> DataFrame:
    """``(price, avg_speed)`` over sword purchase records, prices as recorded."""
    return (
        typed.where(F.col("event_type") == "purchase_a_sword")
        .groupBy("price")
        .agg(F.avg("speed").alias("avg_speed"))
    )


def avg_health_by_id(typed: DataFrame) -> DataFrame:
    """``(id, avg_health)`` over health purchase records."""
    return (
        typed.where(F.col("event_type") == "purchase_health")
        .groupBy("id")
        .agg(F.avg("health").alias("avg_health"))
    )


def hourly_event_volume(classified: DataFrame) -> DataFrame:
    """``(hour, target, records)`` per UTC hour of record time, rejected records included."""
    return (
        classified.select(truncate_instant(F.col("timestamp"), 3600).alias("hour"), "target")
        .groupBy("hour", "target")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def successful_purchases(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("event_type").isin(*PURCHASE_TYPES) & F.col("succeeded"))


def daily_revenue(typed: DataFrame) -> DataFrame:
    """``(day, event_type, purchases, spend)`` per UTC day over successful purchases."""
    return (
        successful_purchases(typed)
        .select(utc_date(F.col("timestamp")).alias("day"), "event_type", "price")
        .groupBy("day", "event_type")
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"))
    )


def spend_by_item(typed: DataFrame) -> DataFrame:
    """``(event_type, id, label, purchases, spend)`` over successful purchases."""
    return (
        successful_purchases(typed)
        .groupBy("event_type", "id", "label")
        .agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"))
    )


def price_mismatch_events(typed: DataFrame, items: DataFrame) -> DataFrame:
    """Successful purchases of a catalogue item whose recorded price differs from the catalogue's."""
    lookup = bounded_broadcast(
        items.where(F.col("event_type").isin(*PURCHASE_TYPES)).select(
            F.col("event_type").alias("_t"), F.col("id").alias("_id"), F.col("Price").alias("catalogue_price")
        )
    )
    bought = successful_purchases(typed).where(F.col("id").isNotNull())
    joined = bought.join(lookup, (F.col("event_type") == F.col("_t")) & (F.col("id") == F.col("_id")), "inner")
    return joined.where(
        F.col("price").isNull() | (F.col("price") != F.col("catalogue_price").cast("bigint"))
    ).select("partition", "offset", "event_type", "id", F.col("price").alias("event_price"), "catalogue_price")


def header_key_inventory(typed: DataFrame) -> DataFrame:
    """``(event_type, json_key, records, first_seen, last_seen)`` over typed records."""
    keys = typed.select(
        "event_type", "timestamp", F.explode(F.array_distinct(F.json_object_keys("raw_event"))).alias("json_key")
    )
    return keys.groupBy("event_type", "json_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def outcome_counts_by_type(typed: DataFrame) -> DataFrame:
    """``(event_type, outcome, records)`` for item events as recorded."""
    outcome = (
        F.when(F.col("succeeded"), F.lit("ok"))
        .when(F.col("label") == "NOT FOUND", F.lit("not_found"))
        .when(F.col("label") == "NULL", F.lit("no_id"))
        .otherwise(F.lit("other"))
    )
    return (
        typed.where(F.col("event_type").isin(*ITEM_TYPES))
        .select("event_type", outcome.alias("outcome"))
        .groupBy("event_type", "outcome")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def hourly_item_failures(typed: DataFrame) -> DataFrame:
    """``(hour, event_type, attempts, failures, failure_rate)`` per UTC hour of record time.

    Item events only; a failure is one whose ``success`` is not JSON true.  A
    jump in the rate points at a catalogue change or a broken client release.
    """
    items = typed.where(F.col("event_type").isin(*ITEM_TYPES))
    return (
        items.select(truncate_instant(F.col("timestamp"), 3600).alias("hour"), "event_type", "succeeded")
        .groupBy("hour", "event_type")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(~F.col("succeeded"), 1)).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def unknown_item_ids_per_day(typed: DataFrame) -> DataFrame:
    """``(day, event_type, id, requests, hosts, first_seen, last_seen)`` for ids the catalogue lacked.

    Item events recorded as not found (label ``NOT FOUND``) with an integer id,
    per UTC day of record time.  Ids that keep coming back point at clients
    still offering retired items.
    """
    missing = typed.where(
        F.col("event_type").isin(*ITEM_TYPES) & (F.col("label") == "NOT FOUND") & F.col("id").isNotNull()
    )
    return (
        missing.select(utc_date(F.col("timestamp")).alias("day"), "event_type", "id", "host", "timestamp")
        .groupBy("day", "event_type", "id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("host").alias("hosts"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def header_value_drift(values: DataFrame) -> DataFrame:
    """``(day, header, value, records, hosts, first_seen, last_seen)`` per UTC day.

    ``values`` comes from ``records.header_values``.  Tracking ``User-Agent``
    day by day shows how fast a client release rolls out and when the old one
    disappears.
    """
    return (
        values.select(utc_date(F.col("timestamp")).alias("day"), "header", "value", "host", "timestamp")
        .groupBy("day", "header", "value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("host").alias("hosts"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def failure_rate_by_client(outcomes: DataFrame) -> DataFrame:
    """``(user_agent, event_type, attempts, failures, failure_rate)`` per client and item event type.

    ``outcomes`` comes from ``records.item_outcomes_by_header`` over
    ``User-Agent``; events without that header form the null client.  A client
    release whose rate stands out from the others is a likely broken build.
    """
    return (
        outcomes.groupBy(F.col("value").alias("user_agent"), "event_type")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(~F.col("succeeded"), 1)).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def late_record_report(log: DataFrame, late_after: float = LATE_AFTER_SECONDS, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """``(partition, records, late_records, max_lateness_seconds)`` per topic partition.

    A record's lateness is the largest timestamp among earlier offsets of its
    partition minus its own timestamp (0 when none is later).  A partition is
    cut into offset chunks: each chunk is ordered on its own, and the running
    maximum entering a chunk comes from a small per-chunk table, so no task
    ever holds a whole partition.
    """
    rec = log.select("partition", "offset", "timestamp", F.floor(F.col("offset") / chunk).alias("chunk"))
    within = Window.partitionBy("partition", "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rec = rec.withColumn("max_before_in_chunk", F.max("timestamp").over(within))
    chunks = rec.groupBy("partition", "chunk").agg(F.max("timestamp").alias("chunk_max"))
    across = Window.partitionBy("partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("max_before_chunk", F.max("chunk_max").over(across)).drop("chunk_max")
    joined = rec.join(chunks, ["partition", "chunk"], "left")
    running = F.greatest(F.col("max_before_in_chunk"), F.col("max_before_chunk"))
    lateness = F.greatest(F.coalesce(seconds_between(running, F.col("timestamp")), F.lit(0.0)), F.lit(0.0))
    return (
        joined.select("partition", lateness.alias("lateness"))
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("lateness") > late_after, 1)).alias("late_records"),
            F.coalesce(F.max("lateness"), F.lit(0.0)).alias("max_lateness_seconds"),
        )
    )


# ``late_record_report`` stated in plain SQL (DuckDB dialect), one ordered pass
# per partition; the tests compare the chunked Spark job with it.
LATE_RECORD_REPORT_SQL = """
WITH w AS (
  SELECT partition, timestamp,
         max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM event_log),
l AS (
  SELECT partition,
         greatest(coalesce(epoch_us(prev_max) - epoch_us(timestamp), 0), 0) / 1000000.0 AS lateness
  FROM w)
SELECT partition, count(*) AS records, count(*) FILTER (WHERE lateness > 60) AS late_records,
       coalesce(max(lateness), 0.0) AS max_lateness_seconds
FROM l GROUP BY partition
"""
