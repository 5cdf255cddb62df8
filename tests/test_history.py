"""One player's days, looked up in the stored history of all players."""

import glob
from datetime import date

import pytest
from pyspark.sql import functions as F

from questlog.functions.times import utc_date
from questlog.plans import history

FIELDS = "partition", "offset", "timestamp", "event_type", "raw_event"


def test_lookup_equals_a_scan_of_the_log(spark, world, scratch):
    _, _, typed, _, _ = world
    folder = f"{scratch}/history"
    history.store_history(typed.where("offset % 2 = 0"), folder)
    history.store_history(typed.where("offset % 2 = 1"), folder)
    hosts = [row[0] for row in typed.where("host is not null").groupBy("host").count().orderBy(F.desc("count"), "host").limit(2).collect()]
    for player in [*hosts, "nobody.example"]:
        for first, last in [(date(2025, 3, 17), date(2025, 3, 19)), (date(2025, 3, 5), date(2025, 3, 5)), (date(2024, 1, 1), date(2024, 1, 2))]:
            own = (F.col("host") == player) & utc_date(F.col("timestamp")).between(F.lit(first), F.lit(last))
            expected = sorted(map(tuple, typed.where(own).select(*FIELDS).collect()))
            assert sorted(map(tuple, history.player_history(spark, folder, player.upper(), first, last).collect())) == expected


def test_lookup_opens_no_file_of_other_days_or_groups(spark, scratch):
    rows = spark.range(4000).select(
        F.concat(F.lit("p"), F.col("id") % 50).alias("host"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.timestamp_seconds(F.lit(1_741_000_000) + F.col("id") * 600).alias("timestamp"), F.lit("default").alias("event_type"), F.lit("{}").alias("raw_event"),
    )
    folder, day = f"{scratch}/history", date(2025, 3, 10)
    history.store_history(rows, folder)
    found = history.player_history(spark, folder, "p7", day, day)
    expected = sorted(map(tuple, found.collect()))
    group = spark.range(1).select(history._group(F.lit("p7"))).first()[0]
    files = glob.glob(f"{folder}/day=*/player_group=*/*.parquet")
    own = [name for name in files if f"day={day}/player_group={group}/" in name]
    assert expected and 0 < len(own) < len(files) / 100
    for name in set(files) - set(own):
        with open(name, "wb") as file:
            file.write(b"unreadable")
    spark.catalog.clearCache()
    assert sorted(map(tuple, history.player_history(spark, folder, "p7", day, day).collect())) == expected
    with pytest.raises(Exception):
        history.player_history(spark, folder, "p7", date(2025, 3, 1), day).collect()
