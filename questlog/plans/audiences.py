"""How many players two periods share, from a small summary of each day.

A day's players are kept as a sketch: the smallest hashes among them, a few hundred
kilobytes at most however many play.  Sketches can be united, intersected and taken
from each other, so any two periods are compared without reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.times import utc_date

# Up to 2**15 hashes a sketch: estimates are off by about half a percent of all players of both periods.
LOG_HASHES = 15
SCHEMA = "players binary, day date"


def record_days(typed: DataFrame, folder: str) -> None:
    """Write the sketch of every UTC day in ``typed`` (``timestamp``, ``host``) to ``folder``; other days' files stay as they are."""
    days = typed.where(F.col("host").isNotNull()).groupBy(utc_date(F.col("timestamp")).alias("day"))
    sketches = days.agg(F.theta_sketch_agg("host", LOG_HASHES).alias("players"))
    sketches.write.partitionBy("day").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)


def period_players(spark: SparkSession, folder: str, periods: DataFrame) -> DataFrame:
    """``period`` and its ``players`` sketch for ``periods`` (``period``, ``day``), without those in which nobody played."""
    days = spark.read.schema(SCHEMA).parquet(folder)
    return days.join(periods, "day").groupBy("period").agg(F.theta_union_agg("players", LOG_HASHES).alias("players"))


def overlap(first: str, second: str) -> list[F.Column]:
    """``in_both``, ``only_first`` and ``only_second``, estimated from two columns of sketches."""
    parts = {
        "in_both": F.theta_intersection(first, second),
        "only_first": F.theta_difference(first, second),
        "only_second": F.theta_difference(second, first),
    }
    return [F.theta_sketch_estimate(sketch).alias(name) for name, sketch in parts.items()]


def weekly_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """``(first_week, second_week, in_both, only_first, only_second)`` for every two weeks, Monday to Sunday, with players."""
    days = spark.read.schema(SCHEMA).parquet(folder).select("day").distinct()
    weeks = period_players(spark, folder, days.select(F.trunc("day", "week").alias("period"), "day"))
    first = weeks.select(F.col("period").alias("first_week"), F.col("players").alias("first"))
    second = weeks.select(F.col("period").alias("second_week"), F.col("players").alias("second"))
    # One row for each two weeks of the calendar, which is what is asked for.
    return first.join(second, F.col("first_week") < F.col("second_week")).select("first_week", "second_week", *overlap("first", "second"))
