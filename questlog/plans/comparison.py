"""Find the rows in which two landings of the same log differ, however large both are.

A landing is summed up as one digest per table and hour of record time: how many rows,
and the sum of their hashes.  Digests can be written once, when a landing is complete.
Hours with equal digests hold the same rows; only the others are read and compared row
by row, and the days they lie in tell the reader which files to skip.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.records import EVENT_TYPES
from questlog.plans.landing import read_landed
from questlog.sources.workspace import materialise

# Lengths of "2025-03-03" and "2025-03-03 00" at the start of a landed record time.
DAY, HOUR = 10, 13


def landing_digests(spark: SparkSession, root: str) -> DataFrame:
    """``(event_type, hour, rows, digest)`` of the typed tables under ``root``; equal hours have equal digests."""
    tables = []
    for event_type in EVENT_TYPES:
        rows = read_landed(spark, root, event_type)
        row_hash = F.xxhash64(*[F.col(f"`{name}`") for name in rows.columns], *[F.col(f"`{name}`").isNull() for name in rows.columns])
        digest = F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(20,0)")).alias("digest")
        tables.append(rows.groupBy(F.lit(event_type).alias("event_type"), F.substring("timestamp", 1, HOUR).alias("hour")).agg(*digest))
    union = tables[0]
    for table in tables[1:]:
        union = union.union(table)
    return union


def differing_hours(first: DataFrame, second: DataFrame) -> DataFrame:
    """``(event_type, hour)`` wherever two landings' digests differ, or only one has any."""
    keys = ["event_type", "hour"]
    other = second.select(*keys, F.col("rows").alias("other_rows"), F.col("digest").alias("other_digest"))
    same = F.col("rows").eqNullSafe(F.col("other_rows")) & F.col("digest").eqNullSafe(F.col("other_digest"))
    return first.join(other, keys, "full").where(~same).select(*keys)


def rows_of_hours(spark: SparkSession, root: str, event_type: str, hours: DataFrame) -> DataFrame:
    """Rows of one landed table in the given ``hours`` of its type; the reader skips files without their days."""
    own = hours.where(F.col("event_type") == event_type).select(F.col("hour").alias("differs"))
    # One row per calendar day of the log at most.
    days = sorted(date.fromisoformat(row.day) for row in own.select(F.substring("differs", 1, DAY).alias("day")).distinct().collect())
    rows = read_landed(spark, root, event_type)
    near = F.lit(False)
    for i, first in enumerate(days):
        if i == 0 or first - days[i - 1] > timedelta(days=1):
            last = next(day for day, after in zip(days[i:], [*days[i + 1 :], date.max]) if after - day > timedelta(days=1))
            near = near | ((F.col("timestamp") >= str(first)) & (F.col("timestamp") < str(last + timedelta(days=1))))
    return rows.where(near).join(own, F.substring("timestamp", 1, HOUR) == F.col("differs"), "left_semi")


def compare_landings(
    spark: SparkSession, first_root: str, second_root: str, first_digests: DataFrame | None = None, second_digests: DataFrame | None = None
) -> DataFrame:
    """``(event_type, raw_event, timestamp, first_rows, second_rows)`` for each distinct row that two landings hold unequally often.

    Rows are equal if all their columns are; their order means nothing.  Pass
    digests written earlier (see ``landing_digests``) to spare reading both
    landings as a whole.
    """
    hours = differing_hours(
        first_digests if first_digests is not None else landing_digests(spark, first_root),
        second_digests if second_digests is not None else landing_digests(spark, second_root),
    )
    hours = materialise(spark, hours, "differing-hours")
    found = None
    for event_type in EVENT_TYPES:
        sides = [
            rows_of_hours(spark, root, event_type, hours).withColumn("in_first", F.lit(first)).withColumn("in_second", F.lit(1 - first))
            for root, first in ((first_root, 1), (second_root, 0))
        ]
        both = sides[0].union(sides[1])
        columns = [F.col(f"`{name}`") for name in both.columns[:-2]]
        counted = both.groupBy(*columns).agg(F.sum("in_first").alias("first_rows"), F.sum("in_second").alias("second_rows"))
        unequal = counted.where("first_rows != second_rows").select("event_type", "raw_event", "timestamp", "first_rows", "second_rows")
        found = unequal if found is None else found.union(unequal)
    return found
