"""Guild membership kept by merging the event log in increments.

The membership table holds one row per host: the guild of the host's latest
successful join, with the record's time, partition and offset as the order.
Merging an increment unions the table with the increment's candidate joins and
keeps the latest row per host -- ``max`` over ``(time, partition, offset)`` is
associative, commutative and idempotent, so any split of the log gives the same
table and re-merging an increment changes nothing.

Each merge writes a new version folder; the previous one is left in place, so
a failed merge never damages the table and the new version's lineage starts at
a file scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from questlog.operators.players import latest_membership, membership_candidates

MEMBERSHIP_SCHEMA = StructType(
    [
        StructField("host", StringType()),
        StructField("guild_id", LongType()),
        StructField("guild_name", StringType()),
        StructField("joined_at", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(MEMBERSHIP_SCHEMA).parquet(version_path(root, version))


def merge_increment(spark: SparkSession, root: str, version: int, increment_typed: DataFrame) -> int:
    """Merge typed events into membership version ``version`` (0 = empty); returns the new version."""
    candidates = membership_candidates(increment_typed).withColumnRenamed("timestamp", "joined_at")
    candidates = candidates.select(*MEMBERSHIP_SCHEMA.fieldNames())
    if version > 0:
        candidates = read_version(spark, root, version).unionByName(candidates)
    merged = latest_membership(candidates).select(*MEMBERSHIP_SCHEMA.fieldNames())
    merged.write.mode("overwrite").parquet(version_path(root, version + 1))
    return version + 1


def membership(spark: SparkSession, root: str, version: int) -> DataFrame:
    """``(host, guild_id, guild_name, joined_at)`` of a membership version."""
    if version == 0:
        return spark.createDataFrame([], MEMBERSHIP_SCHEMA).select("host", "guild_id", "guild_name", "joined_at")
    return read_version(spark, root, version).select("host", "guild_id", "guild_name", "joined_at")
