"""Unusual hours against plain medians."""

import collections
import statistics

from pyspark.sql import functions as F

from questlog.operators.baselines import unusual_hours

HOUR = 3_600_000_000
FIRST = 483_000  # hours since 1970


def plain(events):
    counts = collections.Counter(events)
    hours = range(min(h for _, h in counts), max(h for _, h in counts) + 1) if counts else ()
    found = {}
    for kind in {k for k, _ in counts}:
        week, day = collections.defaultdict(list), collections.defaultdict(list)
        for h in hours:
            week[h % 168].append(counts[kind, h])
        for h in hours:
            day[h % 24].append(abs(counts[kind, h] - statistics.median(week[h % 168])))
        for h in hours:
            expected, spread = statistics.median(week[h % 168]), statistics.median(day[h % 24])
            far = abs(counts[kind, h] - expected) > 8 * max(spread, 1)
            found[kind, h] = counts[kind, h], expected, spread, far
    return found


def test_planted_spikes_and_outages_are_found_and_weekly_peaks_are_not(spark):
    busy = lambda h: 30 if h % 168 == 20 else 10 + h % 3 if h % 24 > 12 else 1
    events = [("default", FIRST + h) for h in range(28 * 24) for _ in range(busy(FIRST + h))]
    quiet = next(h for h in range(FIRST + 300, FIRST + 600) if h % 168 == 20)
    events = [e for e in events if e[1] != quiet] + [("default", FIRST + 200)] * 50 + [("join_guild", FIRST + 30)] * 9
    rows = spark.createDataFrame(events, "event_type string, hour long")
    typed = rows.select("event_type", F.timestamp_micros(F.col("hour") * HOUR + 5).alias("timestamp"))
    found = unusual_hours(typed).withColumn("hour", (F.unix_micros("hour") / HOUR).cast("long")).collect()
    found = {(row[0], row[1]): tuple(row)[2:] for row in found}
    assert found == plain(events)
    assert {key for key, row in found.items() if row[3]} == {("default", quiet), ("default", FIRST + 200), ("join_guild", FIRST + 30)}
    assert unusual_hours(typed.limit(0)).collect() == []


def test_every_hour_of_the_log_is_judged(spark, world):
    _, _, typed, _, _ = world
    found = unusual_hours(typed).collect()
    assert sum(row["events"] for row in found) == typed.count()
    assert len(found) == len({(row["event_type"], row["hour"]) for row in found})
