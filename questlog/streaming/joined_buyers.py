"""Purchases shortly after a guild join, from a stream of joins and a stream of purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.functions.records import PURCHASE_TYPES, ascii_lower, json_bigint, json_string, json_true, may_be_typed_as
from questlog.operators import records as R
from questlog.streaming.event_time import MICROS, Follower, read_output

WITHIN_SECONDS = 3600
LATE_AFTER_SECONDS = 48 * 3600
JOINS, PURCHASES = "joins", "purchases"

COLUMNS = ("host", "t", "partition", "offset", "event_type", "guild_id")
RECORD = "host string, t long, partition int, offset long, event_type string, guild_id long"
MATCH = "partition int, offset long, host string, event_type string, purchased_at timestamp, guild_id long, joined_at timestamp"


def successful_records(log: DataFrame, stream: str) -> DataFrame:
    """Every record's place and time; ``host``, ``event_type`` and ``guild_id`` only for successful joins or purchases."""
    types = PURCHASE_TYPES if stream == PURCHASES else ("join_guild",)
    # Other records only tell the time, so their text is not parsed.
    log = log.withColumn("value", F.when(may_be_typed_as(F.col("value"), types), F.col("value")))
    guild_id = json_bigint(R.payload_field("id")) if stream == JOINS else F.lit(None).cast("long")
    wanted = F.col("reason").isNull() & F.col("event_type").isin(*types) & json_true(R.payload_field("success"))
    if stream == JOINS:
        wanted = wanted & guild_id.isNotNull()
    host = F.when(wanted, ascii_lower(json_string(R.payload_field("Host"))))
    place = F.lit(stream).alias("stream"), F.col("partition"), F.col("offset"), F.unix_micros("timestamp").alias("t")
    fields = host.alias("host"), F.col("event_type"), guild_id.alias("guild_id")
    return R.select_where(R.classify_records(log), F.lit(True), *fields, carry=place)


def purchases_after_join(purchases: DataFrame, joins: DataFrame, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """Each purchase with its host's latest join at most ``within_seconds`` before it; purchases without one are left out.

    The latest join is looked for in the purchase's own second, then among the
    host's earlier seconds.  A host thus has one row per second to follow in
    order, however many records it sends.
    """
    join = F.struct("t", "partition", "offset", "guild_id")
    rows = joins.withColumn("join", join).unionByName(purchases, allowMissingColumns=True)
    rows = rows.withColumn("second", F.floor(F.col("t") / MICROS))
    seconds = rows.groupBy("host", "second").agg(F.max("join").alias("latest"))
    earlier = Window.partitionBy("host").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select("host", "second", F.max("latest").over(earlier).alias("earlier"))
    # Joins at the same instant come first, whatever their partition.
    so_far = Window.partitionBy("host", "second").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("here", F.max("join").over(so_far)).where("join is null").join(seconds, ["host", "second"])
    found = found.withColumn("last", F.coalesce("here", "earlier")).where(F.col("t") - F.col("last.t") <= within_seconds * MICROS)
    return found.select(
        "partition",
        "offset",
        "host",
        "event_type",
        F.timestamp_micros("t").alias("purchased_at"),
        "last.guild_id",
        F.timestamp_micros("last.t").alias("joined_at"),
    )


def buyer_follower(within_seconds: int = WITHIN_SECONDS, late_after_seconds: int = LATE_AFTER_SECONDS) -> Follower:
    """Purchases go to ``matches`` once no earlier join can arrive; ``joins`` and ``waiting`` keep what may still find a partner."""

    def step(records: DataFrame, state: dict[str, DataFrame], safe: dict[str, int | None]) -> dict[str, DataFrame]:
        new = records.where("host is not null and not late")
        of_stream = lambda name: new.where(F.col("stream") == name).select(*COLUMNS)
        joins, purchases = state["joins"].union(of_stream(JOINS)), state["waiting"].union(of_stream(PURCHASES))
        times = [safe.get(JOINS), safe.get(PURCHASES)]
        settled = F.lit(False) if times[0] is None else F.col("t") < times[0]
        needed = F.lit(True) if None in times else F.col("t") >= min(times) - within_seconds * MICROS
        return {
            "matches": purchases_after_join(purchases.where(settled), joins, within_seconds),
            "waiting": purchases.where(~settled),
            "joins": joins.where(needed),
        }

    return Follower(late_after_seconds, {"matches": MATCH, "waiting": RECORD, "joins": RECORD}, ("waiting", "joins"), step)


def both_streams(joins_log: DataFrame, purchases_log: DataFrame) -> DataFrame:
    """A stream of joins and one of purchases, each read from the event log on its own."""
    return successful_records(joins_log, JOINS).union(successful_records(purchases_log, PURCHASES))


def matches_so_far(spark: SparkSession, root: str, follower: Follower, within_seconds: int = WITHIN_SECONDS) -> DataFrame:
    """All purchases after a join: those written, and those that still wait, matched with the joins known by now."""
    read = lambda name: read_output(spark, root, follower, name)
    return read("matches").union(purchases_after_join(read("waiting"), read("joins"), within_seconds))
