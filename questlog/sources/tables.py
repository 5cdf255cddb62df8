"""Batch readers for the input tables, with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Reading with the declared schema keeps the plans stable and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REQUEST_LOG_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("method", StringType()),
        StructField("url", StringType()),
        StructField(
            "headers",
            ArrayType(StructType([StructField("name", StringType()), StructField("value", StringType())])),
        ),
    ]
)

# The record layout of a message-queue topic read by Spark.
EVENT_LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

SWORD_CATALOGUE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("style", StringType()),
        StructField("Damage", IntegerType()),
        StructField("Speed", IntegerType()),
        StructField("Price", IntegerType()),
    ]
)
HEART_CATALOGUE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("size", StringType()),
        StructField("health", IntegerType()),
        StructField("Price", IntegerType()),
    ]
)
GUILD_CATALOGUE_SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType())])

SCHEMAS = {
    "request_log": REQUEST_LOG_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
    "sword_catalogue": SWORD_CATALOGUE_SCHEMA,
    "heart_catalogue": HEART_CATALOGUE_SCHEMA,
    "guild_catalogue": GUILD_CATALOGUE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key, at any depth; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, data_dir, "event_log")


def catalogues(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sword, heart and guild catalogues."""
    return (
        read_table(spark, data_dir, "sword_catalogue"),
        read_table(spark, data_dir, "heart_catalogue"),
        read_table(spark, data_dir, "guild_catalogue"),
    )
