"""Frequent paths against an enumeration of every run of actions in every session."""

import collections
import datetime as dt
import random

import pytest

from questlog.operators.paths import frequent_action_paths

SCHEMA = "host string, timestamp timestamp, partition int, offset long, event_type string"


def plain(rows, one_in):
    by_host = collections.defaultdict(list)
    for host, *event in rows:
        if host is not None:
            by_host[host].append(event)
    sessions = []
    for events in by_host.values():
        last = None
        for at, _, _, kind in sorted(events):
            if last is None or at - last > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(kind)
            last = at
    counts = collections.Counter()
    for own in sessions:
        counts.update({tuple(own[i:j]) for i in range(len(own)) for j in range(i + 1, len(own) + 1)})
    return {(" > ".join(p), len(p), n, n / len(sessions)) for p, n in counts.items() if n * one_in >= len(sessions)}


@pytest.mark.parametrize("one_in", [3, 1000])
def test_paths_match_an_enumeration(spark, one_in):
    r = random.Random(one_in)
    start, rows = dt.datetime(2025, 3, 9, 8), []
    kinds = "default", "join_guild", "purchase_a_sword", "purchase_health"
    for player in range(12):
        at = start
        for _ in range(r.choice([1, 3, 40])):
            at += dt.timedelta(seconds=r.choice([0, 0, 1, 20, 60, 1800, 1801 if one_in > 3 else 5]))
            rows.append((f"p{player}" if player else None, at, r.randrange(2), len(rows), r.choice(kinds[: 1 + player % 4])))
    for player in range(6):
        rows += [(f"steady{player}", start + dt.timedelta(seconds=i // 5), player, i, "default") for i in range(35)]
    found = frequent_action_paths(spark.createDataFrame(rows, SCHEMA), one_in).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(rows, one_in)
    assert max(row["actions"] for row in found) > 16


def test_no_records_have_no_paths(spark):
    assert frequent_action_paths(spark.createDataFrame([], SCHEMA)).collect() == []
