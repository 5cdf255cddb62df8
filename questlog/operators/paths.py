"""The sequences of actions that many play sessions have in common.

A session is stored as slices of a minute, each with its actions as a text of one
character per action.  From every action on, the next few actions are read, across
slices where needed; their beginnings are the paths.  Paths are searched up to a
length of 8, then 16 and so on.  A longer path can only be frequent if its first
half is, so each search follows only what the one before it left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.records import EVENT_TYPES
from questlog.operators.players import SESSION_GAP_SECONDS
from questlog.sources.workspace import materialise

MINUTE = 60_000_000  # microseconds
FIRST_LENGTH = 8


def _code() -> Column:
    """One digit for each event type: its place among them."""
    return (F.array_position(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_type")) - 1).cast("string")


def _names(path: Column) -> Column:
    types = F.array(*map(F.lit, EVENT_TYPES))
    digits = F.sequence(F.lit(1), F.length(path))
    return F.array_join(F.transform(digits, lambda i: F.get(types, F.substring(path, i, F.lit(1)).cast("int"))), " > ")


def _slices(typed: DataFrame, gap_seconds: int) -> DataFrame:
    """``(host, session, minute, actions)``: what each player did in each minute, in order."""
    spark, t = typed.sparkSession, F.unix_micros("timestamp")
    action = F.struct(t.alias("t"), "partition", "offset", _code().alias("code"))
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(action)), lambda a: a["code"]), "")
    minutes = typed.where(F.col("host").isNotNull()).groupBy("host", F.floor(t / F.lit(MINUTE)).alias("minute"))
    slices = materialise(spark, minutes.agg(F.min(t).alias("start"), F.max(t).alias("end"), in_order.alias("actions")), "minutes")
    # Only times are followed along a player's minutes; the actions are joined to the result.
    in_time = Window.partitionBy("host").orderBy("minute")
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_time) > gap_seconds * 1_000_000, F.lit(True))
    times = slices.select("host", "minute", "start", "end").withColumn("opens", opens.cast("int"))
    sessions = times.select("host", "minute", F.sum("opens").over(in_time).alias("session"))
    return materialise(spark, slices.select("host", "minute", "actions").join(sessions, ["host", "minute"]), "session-minutes")


def _stretches(slices: DataFrame, length: int) -> DataFrame:
    """``(host, session, ahead)``: the next ``length`` actions from each action on, fewer at a session's end."""
    later = Window.partitionBy("host", "session").orderBy("minute").rowsBetween(1, length - 1)
    heads = slices.select("host", "session", "minute", F.left("actions", F.lit(length - 1)).alias("head"))
    after = heads.select("host", "minute", F.left(F.array_join(F.collect_list("head").over(later), ""), F.lit(length - 1)).alias("after"))
    # Bytes are cut at any place in the same time, characters are not.
    text = F.concat("actions", "after").cast("binary").alias("text")
    whole = slices.join(after, ["host", "minute"]).select("host", "session", F.length("actions").alias("own"), text)
    ahead = F.transform(F.sequence(F.lit(1), "own"), lambda i: F.substring("text", i, F.lit(length)).cast("string"))
    return whole.select("host", "session", F.explode(F.array_distinct(ahead)).alias("ahead")).distinct()


def frequent_action_paths(typed: DataFrame, one_in: int = 1000, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(path, actions, sessions, share)`` for each path that at least one in ``one_in`` play sessions holds.

    A path is a run of actions, of any length, that follow each other directly.  A
    session counts once for a path, however often it holds it.  ``typed`` has
    ``host``, ``timestamp``, ``partition``, ``offset`` and ``event_type``; records
    without a host belong to no session.
    """
    spark = typed.sparkSession
    slices = _slices(typed, gap_seconds)
    total = slices.select("host", "session").distinct().count()
    found, shorter, length = [], 0, FIRST_LENGTH
    while True:
        stretches = _stretches(slices, length).where(F.length("ahead") > shorter)
        if found:
            frequent = found[-1].where(F.length("path") == shorter).select("path")
            stretches = stretches.join(frequent, F.left("ahead", F.lit(shorter)) == F.col("path"), "left_semi")
        lengths = F.sequence(F.lit(shorter + 1), F.length("ahead"))
        paths = stretches.select("host", "session", F.explode(F.transform(lengths, lambda n: F.left("ahead", n))).alias("path"))
        counted = paths.distinct().groupBy("path").agg(F.count("*").alias("sessions"))
        found.append(materialise(spark, counted.where(F.col("sessions") * one_in >= total), "frequent-paths"))
        if found[-1].where(F.length("path") == length).isEmpty():
            break
        shorter, length = length, 2 * length
    every = reduce(DataFrame.union, found)
    share = F.col("sessions") / F.lit(total)
    return every.select(_names(F.col("path")).alias("path"), F.length("path").alias("actions"), "sessions", share.alias("share"))
