"""Event records in the message-queue record layout.

The service appends each event as one unkeyed UTF-8 JSON record to the
``events`` topic.  When the log is a Parquet folder instead of a broker, the
writer fills the broker's fields itself: ``partition`` is the writing task and
``offset`` is the server-assigned request id, which is unique and increases
with time.  The request id also travels as a record header, the way a
producer tags a record, so consumers can trace an event to its request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from questlog.sources.tables import EVENT_LOG_SCHEMA

TOPIC = "events"
RECORD_SCHEMA = StructType(
    [*EVENT_LOG_SCHEMA, StructField("headers", ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())])))]
)
CREATE_TIME = 0


def to_records(events: DataFrame, topic: str = TOPIC) -> DataFrame:
    """``(request_id, ts, event)`` to ``(key, value, topic, partition, offset, timestamp, timestampType, headers)``."""
    header = F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("event"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.col("request_id").alias("offset"),
        F.col("ts").alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
        F.array(header).alias("headers"),
    )


def to_kafka_rows(events: DataFrame) -> DataFrame:
    """``(value, headers)`` for Spark's Kafka sink; the broker assigns partition and offset."""
    header = F.struct(F.lit("request_id").alias("key"), F.col("request_id").cast("string").cast("binary").alias("value"))
    return events.select(F.encode(F.col("event"), "UTF-8").alias("value"), F.array(header).alias("headers"))


def from_records(records: DataFrame) -> DataFrame:
    """``(request_id, ts, event_type, event)`` back from records this module wrote."""
    rid = F.get(F.filter(F.col("headers"), lambda h: h["key"] == "request_id"), 0)["value"]
    text = F.col("value").cast("string")
    return records.select(
        rid.cast("string").cast("bigint").alias("request_id"),
        F.col("timestamp").alias("ts"),
        F.get_json_object(text, "$.event_type").alias("event_type"),
        text.alias("event"),
    )
