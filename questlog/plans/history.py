"""Every player's records, stored so that one player's days are found without reading the others.

The history has a folder for each UTC day and, within it, for each of a few groups of
players.  Files are sorted by player and time.  A lookup names its folders from the
player and the days alone, and skips what the files' statistics rule out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.records import ascii_lower
from questlog.functions.times import utc_date

# Groups of players a day.  A history is read with the number it was stored with.
GROUPS = 16
SCHEMA = "host string, partition int, offset long, timestamp timestamp, event_type string, raw_event string, day date, player_group int"


def _group(host: Column) -> Column:
    return F.pmod(F.xxhash64(host), F.lit(GROUPS)).cast("int")


def store_history(typed: DataFrame, folder: str) -> None:
    """Add the records of ``typed`` to the history in ``folder``; those without a host belong to no player.

    Files hold even shares of the rows, so a player who sends a third of all records
    fills several.  Finding the shares takes a pass over the records of its own.
    A record that is added twice is found twice.
    """
    rows = typed.where(F.col("host").isNotNull()).select(
        "host", "partition", "offset", "timestamp", "event_type", "raw_event",
        utc_date(F.col("timestamp")).alias("day"), _group(F.col("host")).alias("player_group"),
    )
    order = "day", "player_group", "host", "timestamp", "partition", "offset"
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_rows.write.mode("append").partitionBy("day", "player_group").parquet(folder)


def player_history(spark: SparkSession, folder: str, player: str, first: date, last: date) -> DataFrame:
    """``(partition, offset, timestamp, event_type, raw_event)`` of what ``player`` did from day ``first`` to ``last``.

    Both days are included, in UTC; the player's ASCII case does not matter.
    """
    host = ascii_lower(F.lit(player))
    own = (F.col("host") == host) & (F.col("player_group") == _group(host)) & F.col("day").between(F.lit(first), F.lit(last))
    return spark.read.schema(SCHEMA).parquet(folder).where(own).select("partition", "offset", "timestamp", "event_type", "raw_event")
