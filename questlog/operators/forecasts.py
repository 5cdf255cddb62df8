"""What players will spend next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions.times import utc_date
from questlog.operators.players import bought
from questlog.sources.workspace import materialise

WEEK = timedelta(days=7)


def predict_player_spend(typed: DataFrame) -> DataFrame:
    """``(host, actual_spend, predicted_spend)`` for the log's last seven UTC days.

    Spend is predicted from how many events a week a player has sent so far, by
    a line fitted to the week before: what players spent in it, against their
    weekly events until then.  How busy players are says more than their own few
    purchases do.  Nothing of the last seven days enters a prediction.  When
    the log is too short to fit a line, a player is expected to go on
    spending as before.  Every player seen before the last seven days has a row.
    """
    days = materialise(
        typed.sparkSession,
        typed.where(F.col("host").isNotNull())
        .groupBy("host", utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("events"), F.coalesce(F.sum(F.when(bought(), F.col("price"))), F.lit(0)).alias("spend")),
        "daily-spend",
    )
    first, last = days.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return days.select("host", F.lit(0).cast("bigint").alias("actual_spend"), F.lit(0.0).alias("predicted_spend"))
    cut = last + timedelta(days=1) - WEEK

    def before_and_after(start: date) -> DataFrame:
        """Each player's weekly events and spend before ``start``, and spend in the week from it."""
        earlier, weeks = F.col("day") < start, max((start - first).days, 1) / 7
        total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
        return (
            days.where(F.col("day") < start + WEEK)
            .groupBy("host")
            .agg(
                (total("events", earlier) / weeks).alias("events"),
                (total("spend", earlier) / weeks).alias("usual"),
                total("spend", ~earlier).alias("spend"),
            )
            .where("events > 0")
        )

    slope, start = before_and_after(cut - WEEK).agg(F.regr_slope("spend", "events"), F.regr_intercept("spend", "events")).first()
    expected: Column = F.col("usual") if slope is None or start is None else F.lit(start) + F.lit(slope) * F.col("events")
    return before_and_after(cut).select(
        "host", F.col("spend").alias("actual_spend"), F.greatest(expected, F.lit(0.0)).alias("predicted_spend")
    )
