"""Players that periods share, estimated from daily sketches, against exact sets."""

import glob
import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from questlog.plans import audiences


def test_estimates_are_near_and_new_days_leave_old_sketches(spark, scratch):
    folder = f"{scratch}/days"
    # Made-up players: 60,000 a day, a third of whom change from one day to the next.
    day = lambda n: F.timestamp_seconds(F.lit(1_741_000_000 + 86_400 * n))
    players = lambda n: spark.range(20_000 * n, 20_000 * n + 60_000).select(day(n).alias("timestamp"), F.concat(F.lit("p"), "id").alias("host"))
    audiences.record_days(players(0).union(players(1)).union(players(1)), folder)
    before = {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/day=*/*.parquet")}
    audiences.record_days(players(7).union(players(8).withColumn("host", F.lit(None).cast("string"))), folder)
    after = {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/day=*/*.parquet")}
    assert len(before) == 2 and len(after) == 3 and before.items() <= after.items()
    assert all(os.path.getsize(path) < 400_000 for path in after)

    first = date(2025, 3, 3)
    periods = [("a", first), ("b", first + timedelta(days=1)), ("b", first + timedelta(days=7))]
    sketches = audiences.period_players(spark, folder, spark.createDataFrame(periods, "period string, day date"))
    pair = sketches.where("period = 'a'").select(F.col("players").alias("a")).join(sketches.where("period = 'b'").select(F.col("players").alias("b")))
    exact = [set(range(60_000)), set(range(20_000, 80_000)) | set(range(140_000, 200_000))]
    wanted = [len(exact[0] & exact[1]), len(exact[0] - exact[1]), len(exact[1] - exact[0])]
    found = pair.select(*audiences.overlap("a", "b")).first()
    assert all(abs(x - y) <= 0.05 * len(exact[0] | exact[1]) for x, y in zip(found, wanted))
    weeks = audiences.weekly_overlap(spark, folder).collect()
    assert [(row.first_week, row.second_week) for row in weeks] == [(first, first + timedelta(days=7))]
