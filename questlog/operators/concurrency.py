"""How many players are in the game at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
MINUTE = 60_000_000
BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def _playing_hours(sessions: DataFrame) -> DataFrame:
    """``hour`` (since the epoch) and ``players``: distinct hosts, for every hour in which one plays.

    A session counts from its first hour to its last, but for a first hour in
    which the host's previous session ended.
    """
    hour = lambda t: F.floor(F.col(t) / HOUR)
    sessions = sessions.withColumn("ended", F.lag(hour("end")).over(Window.partitionBy("host").orderBy("start")))
    first = hour("start") + F.coalesce((F.col("ended") == hour("start")).cast("int"), F.lit(0))
    steps = F.array(F.struct(first.alias("hour"), F.lit(1).alias("step")), F.struct((hour("end") + 1).alias("hour"), F.lit(-1).alias("step")))
    changes = sessions.select(F.inline(steps)).groupBy("hour").agg(F.sum("step").alias("step"))
    # One row per hour of the log from here on.
    in_time = Window.partitionBy().orderBy("hour")
    players = changes.select("hour", F.lead("hour").over(in_time).alias("next"), F.sum("step").over(in_time.rowsBetween(*SO_FAR)).alias("players"))
    return players.where("players > 0").select(F.explode(F.sequence("hour", F.col("next") - 1)).alias("hour"), "players")


def peak_concurrent_players(sessions: DataFrame) -> DataFrame:
    """``(hour, players, peak_players, peak_at)`` for every UTC hour in which someone plays.

    ``sessions`` has ``host``, ``session_start`` and ``session_end``, both of which
    belong to the session; a host's sessions do not overlap.  A start adds a player
    and the instant after an end takes one away, so the players at any instant are a
    running sum.  It is taken within each minute, over the minutes of an hour and
    over the hours, so that no task follows the whole log and no two sessions are
    ever compared.
    """
    sessions = sessions.select("host", F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    hours = _playing_hours(sessions)
    steps = F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("step")), F.struct((F.col("end") + 1).alias("t"), F.lit(-1).alias("step")))
    # Every hour's first instant counts as well.
    instants = sessions.select(F.inline(steps)).union(hours.select(F.col("hour") * HOUR, F.lit(0)))
    instants = instants.groupBy("t").agg(F.sum("step").alias("step")).withColumn("minute", F.floor(F.col("t") / MINUTE))
    minutes = instants.groupBy("minute").agg(F.sum("step").alias("step")).withColumn("hour", F.floor(F.col("minute") / 60))
    by_hour = minutes.groupBy("hour").agg(F.sum("step").alias("step"))
    by_hour = by_hour.select("hour", F.sum("step").over(Window.partitionBy().orderBy("hour").rowsBetween(*BEFORE)).alias("before_hour"))
    in_hour = F.sum("step").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(*BEFORE))
    minutes = minutes.withColumn("in_hour", in_hour).join(by_hour, "hour")
    before = F.coalesce("before_hour", F.lit(0)) + F.coalesce("in_hour", F.lit(0))
    running = instants.withColumn("here", F.sum("step").over(Window.partitionBy("minute").orderBy("t").rowsBetween(*SO_FAR)))
    counted = running.join(minutes.select("minute", "hour", before.alias("before")), "minute")
    most = F.max(F.struct((F.col("before") + F.col("here")).alias("players"), (-F.col("t")).alias("t"))).alias("peak")
    return (
        counted.groupBy("hour")
        .agg(most)
        .join(hours, "hour")
        .select(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour"),
            "players",
            F.col("peak.players").alias("peak_players"),
            F.timestamp_micros(-F.col("peak.t")).alias("peak_at"),
        )
    )
