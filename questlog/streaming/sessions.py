"""Play sessions written as soon as they are over, while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.functions.records import ascii_lower, json_string
from questlog.operators import records as R
from questlog.operators.players import SESSION_GAP_SECONDS
from questlog.streaming.event_time import MICROS, Follower, read_output

STREAM = "log"
LATE_AFTER_SECONDS = 2 * 3600

SESSION = "host string, start long, end long, events long"
LATE = "host string, partition int, offset long, t long"


def host_records(log: DataFrame) -> DataFrame:
    """Every record's place and time, and its ``host`` if it is typed and names one."""
    classified = R.classify_records(log)
    host = F.when(F.col("reason").isNull(), ascii_lower(json_string(R.payload_field("Host"))))
    place = F.lit(STREAM).alias("stream"), F.col("partition"), F.col("offset"), F.unix_micros("timestamp").alias("t")
    return R.select_where(classified, F.lit(True), host.alias("host"), carry=place)


def merged_sessions(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Pieces of sessions (``host``, ``start``, ``end``, ``events``) put together wherever at most the gap lies between them."""
    in_time = Window.partitionBy("host").orderBy("start", "end")
    last = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - last > gap_seconds * MICROS, F.lit(True)).cast("int")
    numbered = pieces.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    sums = F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events")
    return numbered.groupBy("host", "session").agg(*sums).drop("session")


def session_follower(gap_seconds: int = SESSION_GAP_SECONDS, late_after_seconds: int = LATE_AFTER_SECONDS) -> Follower:
    """Sessions that are over go to ``sessions``, late records to ``late``; ``open`` keeps the sessions that may go on."""

    def step(records: DataFrame, state: dict[str, DataFrame], safe: dict[str, int | None]) -> dict[str, DataFrame]:
        played = records.where("host is not null")
        # Records of one stretch are always in the same session, so a host has few pieces however busy it is.
        stretch = F.floor(F.col("t") / (gap_seconds * MICROS)).alias("stretch")
        new = played.where("not late").groupBy("host", stretch)
        new = new.agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count("*").alias("events")).drop("stretch")
        sessions = merged_sessions(state["open"].union(new), gap_seconds)
        time = safe.get(STREAM)
        over = F.lit(False) if time is None else F.lit(time) - F.col("end") > gap_seconds * MICROS
        return {"sessions": sessions.where(over), "open": sessions.where(~over), "late": played.where("late")}

    return Follower(late_after_seconds, {"sessions": SESSION, "open": SESSION, "late": LATE}, ("open",), step)


def sessions_so_far(spark: SparkSession, root: str, follower: Follower) -> DataFrame:
    """``(host, session_start, session_end, events)`` of all sessions, open ones too, and a row without times per host with late records."""
    read = lambda name: read_output(spark, root, follower, name)
    late = read("late").groupBy("host").agg(F.count("*").alias("events"))
    none = F.lit(None).cast("timestamp")
    return (
        read("sessions")
        .union(read("open"))
        .select("host", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "events")
        .union(late.select("host", none, none, "events"))
    )
