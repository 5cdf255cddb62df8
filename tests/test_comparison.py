"""Comparing landings, and players at the same moment, against plain versions."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from questlog.functions.records import EVENT_TYPES
from questlog.operators.concurrency import peak_concurrent_players
from questlog.plans import comparison
from questlog.plans import landing as L
from questlog.sources.tables import event_log

HOUR = 3_600_000_000


def plain_peaks(sessions):
    hours = collections.defaultdict(list)
    for host, start, end in sessions:
        for hour in range(start // HOUR, end // HOUR + 1):
            hours[hour].append((host, start, end))
    found = []
    for hour, own in sorted(hours.items()):
        instants = {hour * HOUR} | {start for _, start, _ in own if start >= hour * HOUR}
        most = max((sum(start <= t <= end for _, start, end in own), -t) for t in instants)
        found.append((hour * HOUR, len({host for host, *_ in own}), most[0], -most[1]))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_peaks_match_a_count_at_every_instant(spark, seed):
    r = random.Random(seed)
    sessions = [("long", HOUR // 2, 9 * HOUR), ("edge", 20 * HOUR, 20 * HOUR), ("edge", 21 * HOUR - 1, 21 * HOUR)]
    for i in range(60):
        at = r.randrange(12 * HOUR)
        for _ in range(r.randint(1, 5)):
            end = at + r.choice([0, 1, r.randrange(HOUR), HOUR - at % HOUR, r.randrange(3 * HOUR)])
            sessions.append((f"p{i}", at, end))
            at = end + 1 + r.choice([0, HOUR // 2, r.randrange(2 * HOUR)])
    rows = spark.createDataFrame(sessions, "host string, start long, end long")
    rows = rows.select("host", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"))
    found = peak_concurrent_players(rows)
    found = found.select(F.unix_micros("hour"), "players", "peak_players", F.unix_micros("peak_at")).collect()
    assert sorted(map(tuple, found)) == plain_peaks(sessions)
    assert peak_concurrent_players(rows.limit(0)).collect() == []


def plain_difference(spark, roots):
    counts = [collections.Counter(), collections.Counter()]
    for root, own in zip(roots, counts):
        for event_type in EVENT_TYPES:
            own.update(tuple(row) for row in L.read_landed(spark, root, event_type).collect())
    unequal = [row for row in counts[0] | counts[1] if counts[0][row] != counts[1][row]]
    return sorted((row[5], row[0], row[1], counts[0][row], counts[1][row]) for row in unequal)


def test_landings_differ_in_one_changed_one_missing_and_one_doubled_row(spark, odd, scratch):
    log, roots = event_log(spark, odd), [f"{scratch}/first", f"{scratch}/second"]
    L.backfill(log, roots[0], EVENT_TYPES)
    assert comparison.compare_landings(spark, roots[0], roots[0]).collect() == []
    typed = [(r.partition, r.offset) for r in L.R.typed_events(log, None, ()).where("timestamp > '2025-03-10'").orderBy("partition", "offset").limit(3).collect()]
    which = F.struct("partition", "offset")
    missing, doubled, changed = (which == F.struct(F.lit(p).cast("int"), F.lit(o).cast("long")) for p, o in typed)
    later = F.when(changed, F.timestamp_add("SECOND", F.lit(1), "timestamp")).otherwise(F.col("timestamp"))
    L.backfill(log.where(~missing).union(log.where(doubled)).withColumn("timestamp", later), roots[1], EVENT_TYPES)
    found = sorted(map(tuple, comparison.compare_landings(spark, *roots).collect()))
    assert found == plain_difference(spark, roots) and len(found) == 4
    assert sorted((*row[:3], row[4], row[3]) for row in found) == sorted(map(tuple, comparison.compare_landings(spark, *roots[::-1]).collect()))

    digests = [comparison.landing_digests(spark, root) for root in roots]
    hours = comparison.differing_hours(*digests).collect()
    assert {(r.event_type, r.hour) for r in hours} == {(row[0], row[2][:13]) for row in found}
    # With digests at hand, rows of equal hours are not read: the tables may as well hold nothing else.
    few = [f"{scratch}/few-{i}" for i in range(2)]
    for root, target in zip(roots, few):
        for event_type in EVENT_TYPES:
            wanted = [r.hour for r in hours if r.event_type == event_type]
            rows = L.read_landed(spark, root, event_type)
            rows.where(F.substring("timestamp", 1, 13).isin(wanted)).write.parquet(L.target_path(target, event_type))
    assert sorted(map(tuple, comparison.compare_landings(spark, *few, *digests).collect())) == found
