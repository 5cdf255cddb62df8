"""Streams followed by event time against plain versions, however the log is cut and wherever it stops."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from questlog.operators import records as R
from questlog.sources.tables import event_log
from questlog.streaming import failure_streaks

HOUR = 3600 * 1_000_000


def plain_records(spark, folder, late_after_hours):
    """Typed records with a host, in the order of the log, and whether each came too late."""
    typed = R.typed_events(event_log(spark, folder), None, ("host", "id", "succeeded"))
    typed = {(r.partition, r.offset): r for r in typed.collect()}
    newest, rows = collections.defaultdict(int), []
    for r in event_log(spark, folder).select("partition", "offset", F.unix_micros("timestamp").alias("t")).orderBy("partition", "offset").collect():
        own = typed.get((r.partition, r.offset))
        if own is not None and own.host is not None:
            rows.append((own.host, r.t, r.partition, r.offset, own, newest[r.partition] - r.t > late_after_hours * HOUR))
        newest[r.partition] = max(newest[r.partition], r.t)
    return rows


def plain_sessions(rows):
    times, found = collections.defaultdict(list), []
    late = collections.Counter(host for host, *_, is_late in rows if is_late)
    for host, t, *_, is_late in rows:
        if not is_late:
            times[host].append(t)
    for host, own in times.items():
        own.sort()
        start = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i] - own[i - 1] > HOUR / 2:
                found.append((host, own[start], own[i - 1], i - start))
                start = i
    return sorted(found), dict(late)


def plain_matches(rows):
    known = [(host, t, p, o, r) for host, t, p, o, r, is_late in rows if not is_late and r.succeeded]
    joins = collections.defaultdict(list)
    for host, t, p, o, r in known:
        if r.event_type == "join_guild" and r.id is not None:
            joins[host].append((t, p, o, r.id))
    found = []
    for host, t, p, o, r in known:
        if r.event_type.startswith("purchase"):
            near = [join for join in joins[host] if 0 <= t - join[0] <= HOUR]
            if near:
                found.append((p, o, host, r.event_type, t, max(near)[3], max(near)[0]))
    return sorted(found)


def plain_alerts(rows):
    attempts, found = collections.defaultdict(list), []
    for host, t, p, o, r, is_late in rows:
        if not is_late and r.event_type != "default":
            attempts[host].append((t, p, o, not r.succeeded))
    for host, own in attempts.items():
        streak = []
        for t, p, o, failed in sorted(own):
            if not failed or (streak and t - streak[-1] > 24 * HOUR):
                streak = []
            if failed:
                streak.append(t)
                if len(streak) == 3:
                    found.append((p, o, host, streak[0], t))
    return sorted(found)


def cut_log(log, cuts):
    """The log in parts that arrive one after the other; partition 1 comes last, far behind the others."""
    others = log.where("partition != 1")
    bounds = [others.agg(F.max("offset")).first()[0] * i // cuts for i in range(cuts)] + [1 << 40]
    parts = [others.where((F.col("offset") >= low) & (F.col("offset") < high)) for low, high in zip(bounds, bounds[1:])]
    behind = log.where("partition = 1")
    return [*parts, behind.where("offset < 100"), behind.where("offset >= 100")]


def test_alerts_of_busy_players_match_one_walk(spark):
    r = random.Random(8)
    rows = []
    for host, spread, n in (("busy", 300, 800), ("slow", 400_000, 300), ("both", 4_000, 300)):
        times = [r.randrange(spread * n // 10 + 1) * 100_000 for _ in range(n)]
        rows += [(host, t, r.randrange(3), i, r.random() < 0.6) for i, t in enumerate(times)]
    rows.sort(key=lambda row: row[1:4])
    Attempt = collections.namedtuple("Attempt", "event_type succeeded")
    plain = plain_alerts([(host, t, p, o, Attempt("join_guild", not failed), False) for host, t, p, o, failed in rows])
    attempts = spark.createDataFrame(rows, failure_streaks.ATTEMPT)
    for cut in (0, rows[500][1]):  # the second time, the earlier attempts have been followed before
        before = failure_streaks.last_attempts(attempts.where(F.col("t") < cut), "host")
        found = failure_streaks.streak_alerts(before, attempts.where(F.col("t") >= cut))
        found = found.select("partition", "offset", "host", F.unix_micros("started_at"), F.unix_micros("alerted_at")).collect()
        assert sorted(map(tuple, found)) == [alert for alert in plain if alert[4] >= cut] and found
