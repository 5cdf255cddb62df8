"""Hours in which far more or fewer events arrive than the time of the week explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questlog.sources.workspace import materialise

HOUR = 3_600_000_000  # microseconds
# An hour is unusual when it is this many times further from its usual count than hours normally are.
FACTOR = 8.0


def unusual_hours(typed: DataFrame, factor: float = FACTOR) -> DataFrame:
    """``(event_type, hour, events, expected, spread, unusual)`` for each type found and every UTC hour of the log.

    ``typed`` has ``event_type`` and ``timestamp``.  ``expected`` is the median
    count at the same hour of the week and ``spread`` the median distance from it at
    the same hour of the day, so a few outages or attacks do not shift what counts
    as normal.  A spread below one event counts as one.  Hours without events
    count 0; an empty log has no hours.
    """
    hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR))
    counted = typed.groupBy("event_type", hour.alias("hour")).agg(F.count("*").alias("events"))
    # One row per hour and type from here on.
    counted = materialise(typed.sparkSession, counted, "events-per-hour")
    span = counted.agg(F.collect_set("event_type").alias("types"), F.sequence(F.min("hour"), F.max("hour")).alias("hours"))
    every = span.select(F.explode("types").alias("event_type"), "hours").select("event_type", F.explode("hours").alias("hour"))
    hours = every.join(counted, ["event_type", "hour"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
    same_time = lambda period: Window.partitionBy("event_type", F.pmod("hour", F.lit(period)))
    expected = hours.withColumn("expected", F.median("events").over(same_time(7 * 24)))
    distance = F.abs(F.col("events") - F.col("expected"))
    spread = expected.withColumn("distance", distance).withColumn("spread", F.median("distance").over(same_time(24)))
    return spread.select(
        "event_type",
        F.timestamp_micros(F.col("hour") * HOUR).alias("hour"),
        "events",
        "expected",
        "spread",
        (F.col("distance") > factor * F.greatest("spread", F.lit(1.0))).alias("unusual"),
    )
