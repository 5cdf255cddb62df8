"""Streaming enrichment: request log in, event records out.

Requests arrive as a stream; the catalogues are static and broadcast into a
stream-static join.  A ``request_id`` seen in an earlier micro-batch is dropped
(streaming deduplication keeps the ids in the state store), so a copy of a log
line that arrives late still yields no second event.  Events go to an
append-only Parquet event log with an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from questlog.operators.envelope import TOPIC, to_kafka_rows, to_records
from questlog.operators.requests import enrich
from questlog.streaming.landing import trigger_options


def enriched_records(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Event records for a (streaming or batch) request log."""
    return to_records(enrich(requests, items))


def start_enrichment(
    requests: DataFrame,
    items: DataFrame,
    log_dir: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "3 seconds",
) -> StreamingQuery:
    """Append one event record per newly served request to the event log in ``log_dir``."""
    return (
        enriched_records(requests, items)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now, interval))
        .start(log_dir)
    )


def start_enrichment_to_kafka(
    requests: DataFrame,
    items: DataFrame,
    servers: str,
    checkpoint: str,
    topic: str = TOPIC,
    available_now: bool = False,
    interval: str = "3 seconds",
) -> StreamingQuery:
    """Append one unkeyed event record per newly served request to a message topic.

    Needs Spark's Kafka connector on the cluster; the broker assigns partition
    and offset.
    """
    return (
        to_kafka_rows(enrich(requests, items))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )
