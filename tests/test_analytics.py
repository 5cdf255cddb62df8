import collections
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from questlog.operators import analytics as A
from questlog.operators import players as P
from questlog.operators import records as R
from questlog.operators.requests import catalogue_items
from questlog.sources.tables import catalogues, table_path
from tests import model


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _approx(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_counts_and_means(world):
    _, _, typed, _, rows = world
    for et in ("join_guild", "purchase_a_sword", "purchase_health"):
        want = sum(1 for r in rows if r["event_type"] == et and r["id"] is not None)
        assert A.count_ids(typed, et).collect()[0]["num_ids"] == want
    guild = collections.Counter()
    for r in rows:
        if r["event_type"] == "join_guild":
            guild[r["guild_name"]] += 0
            if r["id"] is not None:
                guild[r["guild_name"]] += 1
    assert dict(A.ids_per_guild(typed).collect()) == dict(guild)
    speed = collections.defaultdict(list)
    for r in rows:
        if r["event_type"] == "purchase_a_sword":
            speed[r["price"]].append(r["speed"])
    got = dict(A.avg_speed_by_price(typed).collect())
    assert set(got) == set(speed)
    for k, vs in speed.items():
        vals = [v for v in vs if v is not None]
        assert _approx(got[k], sum(vals) / len(vals) if vals else None)


def test_health_by_id(world):
    _, _, typed, _, rows = world
    health = collections.defaultdict(list)
    for r in rows:
        if r["event_type"] == "purchase_health":
            health[r["id"]] += [r["health"]] if r["health"] is not None else []
    got = dict(A.avg_health_by_id(typed).collect())
    assert set(got) == set(health)
    assert all(_approx(got[k], sum(v) / len(v) if v else None) for k, v in health.items())


def test_players_per_guild_and_day(world):
    _, _, typed, _, rows = world
    guilds, days = collections.defaultdict(list), collections.defaultdict(list)
    attempts = collections.defaultdict(list)
    for r in rows:
        days[r["timestamp"].date()].append(r["host"])
        if r["event_type"] != "default":
            attempts[r["host"]].append(not r["succeeded"])
        if r["event_type"] == "join_guild" and r["succeeded"]:
            guilds[r["guild_name"]].append(r["host"])
    distinct = lambda hosts: len(set(hosts) - {None})
    assert {tuple(r) for r in P.distinct_hosts_per_guild(typed).collect()} == {(k, len(v), distinct(v)) for k, v in guilds.items()}
    assert {tuple(r) for r in P.daily_active_hosts(typed).collect()} == {(k, len(v), distinct(v)) for k, v in days.items()}
    approx = dict(P.approx_daily_active_hosts(typed).collect())
    assert set(approx) == set(days) and all(abs(approx[k] - distinct(v)) <= 0.05 * distinct(v) for k, v in days.items())
    rates = {tuple(r) for r in P.failure_rate_by_host(typed).collect()}
    assert rates == {(k, len(v), sum(v), sum(v) / len(v)) for k, v in attempts.items()}


def test_revenue_and_items(world):
    _, _, typed, _, rows = world
    bought = [r for r in rows if r["event_type"] in model.PURCHASES and r["succeeded"]]
    day = collections.defaultdict(lambda: [0, 0])
    item = collections.defaultdict(lambda: [0, 0])
    for r in bought:
        d = day[(r["timestamp"].date(), r["event_type"])]
        d[0] += 1
        d[1] += r["price"] or 0
        i = item[(r["event_type"], r["id"], r["label"])]
        i[0] += 1
        i[1] += r["price"] or 0
    assert {(a, b): [c, d] for a, b, c, d in A.daily_revenue(typed).collect()} == dict(day)
    assert {(a, b, c): [d, e] for a, b, c, d, e in A.spend_by_item(typed).collect()} == dict(item)


def test_players(world):
    _, _, typed, _, rows = world
    per = collections.defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in rows:
        p = per[r["host"]]
        p[0] += 1
        ok = r["succeeded"]
        et = r["event_type"]
        p[1] += et == "purchase_a_sword" and ok
        p[2] += et == "purchase_health" and ok
        p[3] += et == "join_guild" and ok
        p[4] += et in ("purchase_a_sword", "purchase_health", "join_guild") and not ok
        if et in model.PURCHASES and ok:
            p[5] += r["price"] or 0
    got = {r[0]: list(r[1:]) for r in P.purchases_per_host(typed).collect()}
    assert got == {k: [int(x) for x in v] for k, v in per.items()}

    spend = {h: v[5] for h, v in per.items() if h is not None and (v[1] + v[2]) > 0}
    top = sorted(spend.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["host"], r["spend"]) for r in P.top_spending_hosts(typed).collect()] == top


def test_membership_and_first_purchase(world):
    _, _, typed, _, rows = world
    joins = [r for r in rows if r["event_type"] == "join_guild" and r["succeeded"] and r["id"] is not None and r["host"]]
    latest = {}
    for r in joins:
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["host"] not in latest or key > latest[r["host"]][0]:
            latest[r["host"]] = (key, r["id"], r["guild_name"])
    got = {r["host"]: (r["guild_id"], r["guild_name"]) for r in P.current_guild_per_host(typed).collect()}
    assert got == {h: (v[1], v[2]) for h, v in latest.items()}
    members = collections.Counter(v[1] for v in latest.values())
    got_m = {r["guild_id"]: r["members"] for r in P.current_members_per_guild(P.current_guild_per_host(typed)).collect()}
    assert got_m == dict(members)

    bought = [r for r in rows if r["event_type"] in model.PURCHASES and r["succeeded"] and r["host"]]
    first = {}
    for r in bought:
        key = (r["timestamp"], r["partition"], r["offset"])
        if r["host"] not in first or key < first[r["host"]][0]:
            first[r["host"]] = (key, r["event_type"], r["id"], r["label"], r["price"])
    got_f = {r["host"]: (r["event_type"], r["id"], r["label"], r["price"]) for r in P.first_purchase_per_host(typed).collect()}
    assert got_f == {h: v[1:] for h, v in first.items()}


def test_sessions_and_switches_match_ordered_scan(world):
    _, _, typed, _, rows = world
    by_host = collections.defaultdict(list)
    for r in rows:
        if r["host"] is not None:
            by_host[r["host"]].append(r)
    want = set()
    for h, rs in by_host.items():
        rs.sort(key=lambda r: r["timestamp"])
        start = prev = rs[0]["timestamp"]
        n = bought = 0
        for r in rs:
            if r["timestamp"] - prev > timedelta(minutes=30):
                want.add((h, start, prev, n, bought))
                start, n, bought = r["timestamp"], 0, 0
            n += 1
            bought += r["event_type"] in model.PURCHASES and r["succeeded"]
            prev = r["timestamp"]
        want.add((h, start, prev, n, bought))
    norm = {(h, s.timestamp(), e.timestamp(), n, b) for h, s, e, n, b in want}
    got = {tuple(r) for r in P.host_sessions(typed).collect()}
    assert {(h, s.timestamp(), e.timestamp(), n, b) for h, s, e, n, b in got} == norm

    switches = {}
    for h, rs in by_host.items():
        js = sorted(
            (r for r in rs if r["event_type"] == "join_guild" and r["succeeded"] and r["id"] is not None),
            key=lambda r: (r["timestamp"], r["partition"], r["offset"]),
        )
        if js:
            sw = sum(1 for a, b in zip(js, js[1:]) if a["id"] != b["id"])
            switches[h] = (len(js), len({r["id"] for r in js}), sw)
    for offsets in (P.OFFSETS_PER_SLICE, 1):
        moves = P.joins_with_previous_guild(typed, offsets_per_slice=offsets)
        assert {r["host"]: tuple(r)[1:] for r in P.guild_switches_per_host(moves).collect()} == switches, offsets


def test_approximations_within_bounds(world):
    _, _, typed, _, rows = world
    exact = {r["guild_name"]: r["hosts"] for r in P.distinct_hosts_per_guild(typed).collect()}
    approx = {r["guild_name"]: r["approx_hosts"] for r in P.approx_distinct_hosts_per_guild(typed).collect()}
    assert set(exact) == set(approx)
    for g, n in exact.items():
        assert abs(approx[g] - n) <= 0.05 * n
    spend = sorted(r["spend"] for r in P.host_spend(typed).collect() if r["spend"] > 0)
    n = len(spend)
    for r in P.approx_host_spend_quantiles(typed).collect():
        ranks = [i + 1 for i, v in enumerate(spend) if v == r["spend"]]
        assert any(abs(k - r["quantile"] * n) <= 0.01 * n + 1 for k in ranks)


def test_inventory_and_outcomes(world):
    _, _, typed, _, rows = world
    inv = collections.defaultdict(list)
    for r in rows:
        for k in set(r["obj"]):
            inv[(r["event_type"], k)].append(r["timestamp"].timestamp())
    got = {
        (r["event_type"], r["json_key"]): (r["records"], r["first_seen"].timestamp(), r["last_seen"].timestamp())
        for r in A.header_key_inventory(typed).collect()
    }
    assert got == {key: (len(times), min(times), max(times)) for key, times in inv.items()}
    out = collections.Counter()
    for r in rows:
        if r["event_type"] == "default":
            continue
        o = "ok" if r["succeeded"] else {"NOT FOUND": "not_found", "NULL": "no_id"}.get(r["label"], "other")
        out[(r["event_type"], o)] += 1
    assert {(a, b): c for a, b, c in A.outcome_counts_by_type(typed).collect()} == dict(out)


def test_price_mismatch(world, spark):
    folder, _, typed, _, rows = world
    items = catalogue_items(*catalogues(spark, folder))
    cat = {(r["event_type"], r["id"]): r["Price"] for r in items.collect()}
    want = set()
    for r in rows:
        key = (r["event_type"], r["id"])
        if r["event_type"] in model.PURCHASES and r["succeeded"] and key in cat and r["price"] != cat[key]:
            want.add((r["partition"], r["offset"], r["price"], cat[key]))
    got = {(r["partition"], r["offset"], r["event_price"], r["catalogue_price"]) for r in A.price_mismatch_events(typed, items).collect()}
    assert got == want


def test_late_report_matches_sql_statement(world):
    folder, log, _, _, _ = world
    con = duckdb.connect()
    con.execute(f"CREATE VIEW event_log AS SELECT * FROM read_parquet('{table_path(folder, 'event_log')}')")
    want = sorted(con.execute(A.LATE_RECORD_REPORT_SQL).fetchall())
    # Tiny chunks make every partition span many chunks.
    got = sorted(tuple(r) for r in A.late_record_report(log, chunk=7).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert abs(g[3] - w[3]) < 1e-6


def test_hourly_volume(world):
    _, log, _, records, _ = world
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    want = collections.Counter((hour(r["timestamp"]), model.classify(r["value"])[0]) for r in records)
    assert {(r["hour"], r["target"]): r["records"] for r in A.hourly_event_volume(R.classify_records(log)).collect()} == want


def test_hourly_item_failures(world):
    _, _, typed, _, rows = world
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r["event_type"] == "default":
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0).timestamp()
        w = want[(hour, r["event_type"])]
        w[0] += 1
        w[1] += not r["succeeded"]
    got = {(r["hour"].timestamp(), r["event_type"]): [r["attempts"], r["failures"]] for r in A.hourly_item_failures(typed).collect()}
    assert got == dict(want)


def test_unknown_item_ids_per_day(world):
    _, _, typed, _, rows = world
    want = {}
    for r in rows:
        if r["event_type"] == "default" or r["label"] != "NOT FOUND" or r["id"] is None:
            continue
        w = want.setdefault((r["timestamp"].date(), r["event_type"], r["id"]), [0, set(), None, None])
        w[0] += 1
        if r["host"] is not None:
            w[1].add(r["host"])
        t = r["timestamp"].timestamp()
        w[2] = t if w[2] is None else min(w[2], t)
        w[3] = t if w[3] is None else max(w[3], t)
    want = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in want.items()}
    got = {
        (r["day"], r["event_type"], r["id"]): (r["requests"], r["hosts"], r["first_seen"].timestamp(), r["last_seen"].timestamp())
        for r in A.unknown_item_ids_per_day(typed).collect()
    }
    assert got == want


def test_header_value_drift(world):
    _, log, _, _, rows = world
    headers = ("User-Agent", "Accept")
    want = {}
    for r in rows:
        for h in headers:
            v = r["obj"].get(h)
            if not isinstance(v, str):
                continue
            w = want.setdefault((r["timestamp"].date(), h, v), [0, set(), None, None])
            w[0] += 1
            if r["host"] is not None:
                w[1].add(r["host"])
            t = r["timestamp"].timestamp()
            w[2] = t if w[2] is None else min(w[2], t)
            w[3] = t if w[3] is None else max(w[3], t)
    want = {k: (v[0], len(v[1]), v[2], v[3]) for k, v in want.items()}
    got = {
        (r["day"], r["header"], r["value"]): (r["records"], r["hosts"], r["first_seen"].timestamp(), r["last_seen"].timestamp())
        for r in A.header_value_drift(R.header_values(log, headers)).collect()
    }
    assert got == want


def test_session_purchase_funnel_matches_ordered_scan(world):
    _, _, typed, _, rows = world
    by_host = collections.defaultdict(list)
    for r in rows:
        if r["host"] is not None:
            by_host[r["host"]].append(r)
    want = set()
    for h, rs in by_host.items():
        rs.sort(key=lambda r: r["timestamp"])
        sessions, current = [], [rs[0]]
        for prev, r in zip(rs, rs[1:]):
            if r["timestamp"] - prev["timestamp"] > timedelta(minutes=30):
                sessions.append(current)
                current = []
            current.append(r)
        sessions.append(current)
        for ss in sessions:
            joins = [r["timestamp"] for r in ss if r["event_type"] == "join_guild" and r["succeeded"]]
            buys = [r["timestamp"] for r in ss if r["event_type"] in model.PURCHASES and r["succeeded"]]
            first_join = min(joins) if joins else None
            after = first_join is not None and any(b > first_join for b in buys)
            want.add(
                (h, ss[0]["timestamp"].timestamp(), ss[-1]["timestamp"].timestamp(), len(ss), len(joins), len(buys),
                 first_join.timestamp() if first_join else None, after)
            )
    got = {
        (r["host"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["events"], r["joins"],
         r["purchases"], r["first_join_at"].timestamp() if r["first_join_at"] else None, r["bought_after_join"])
        for r in P.session_purchase_funnel(typed).collect()
    }
    assert got == want


def test_failure_rate_by_client(world):
    _, log, _, _, rows = world
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        if r["event_type"] == "default":
            continue
        ua = r["obj"].get("User-Agent")
        w = want[(ua if isinstance(ua, str) else None, r["event_type"])]
        w[0] += 1
        w[1] += not r["succeeded"]
    got = {}
    for r in A.failure_rate_by_client(R.item_outcomes_by_header(log, "User-Agent")).collect():
        assert _approx(r["failure_rate"], r["failures"] / r["attempts"])
        got[(r["user_agent"], r["event_type"])] = [r["attempts"], r["failures"]]
    assert got == dict(want)


def test_guild_churn_matches_ordered_scan(world):
    _, _, typed, _, rows = world
    by_host = collections.defaultdict(list)
    for r in rows:
        if r["event_type"] == "join_guild" and r["succeeded"] and r["id"] is not None and r["host"] is not None:
            by_host[r["host"]].append(r)
    acc = {}

    def slot(day, gid):
        return acc.setdefault((day, gid), {"names": [], "joins": 0, "joiners": set(), "arrivals": 0, "departures": 0})

    for h, js in by_host.items():
        js.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        prev = None
        for r in js:
            day = r["timestamp"].date()
            a = slot(day, r["id"])
            a["names"].append(r["guild_name"])
            a["joins"] += 1
            a["joiners"].add(h)
            if prev is not None and prev["id"] != r["id"]:
                a["arrivals"] += 1
                d = slot(day, prev["id"])
                d["names"].append(prev["guild_name"])
                d["departures"] += 1
            prev = r
    want = {
        k: (min((n for n in v["names"] if n is not None), default=None), v["joins"], len(v["joiners"]), v["arrivals"], v["departures"])
        for k, v in acc.items()
    }
    got = {
        (r["day"], r["guild_id"]): (r["guild_name"], r["joins"], r["joiners"], r["arrivals"], r["departures"])
        for r in P.guild_churn_per_day(P.joins_with_previous_guild(typed)).collect()
    }
    assert got == want


def _repeat_rates(purchases):
    """``purchases`` are (event type, id, host, time); each is compared with all others of its host and item."""
    buyers, again = collections.defaultdict(set), collections.defaultdict(set)
    by_buyer = collections.defaultdict(list)
    for et, item, host, t in purchases:
        by_buyer[et, item, host].append(t)
    for (et, item, host), times in by_buyer.items():
        for i, t in enumerate(times):
            week = t.date() - timedelta(days=t.weekday())
            buyers[et, item, week].add(host)
            if any(j != i and timedelta(0) <= u - t <= timedelta(hours=168) for j, u in enumerate(times)):
                again[et, item, week].add(host)
    return {key: (len(hosts), len(again[key]), len(again[key]) / len(hosts)) for key, hosts in buyers.items()}


def test_repeat_purchase_rate(world):
    _, _, typed, _, rows = world
    bought = [r for r in rows if r["event_type"] in model.PURCHASES and r["succeeded"] and r["id"] is not None and r["host"] is not None]
    want = _repeat_rates((r["event_type"], r["id"], r["host"], r["timestamp"]) for r in bought)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in P.repeat_purchase_rate(typed).collect()} == want


def test_repeat_purchases_at_the_edges(spark):
    sunday = datetime(2025, 3, 9, 23, 59, 59, tzinfo=timezone.utc)
    # Made-up purchases: exactly 168 hours apart, a second more, at the same instant, and across a week's end.
    after = {"exact": 7 * 86400, "late": 7 * 86400 + 1, "same": 0, "next": 2}
    purchases = [("purchase_health", 1, host, sunday + timedelta(seconds=s)) for host, later in after.items() for s in (0, later)]
    table = spark.createDataFrame(purchases, "event_type string, id long, host string, timestamp timestamp").withColumn("succeeded", F.lit(True))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in P.repeat_purchase_rate(table).collect()}
    assert got == _repeat_rates(purchases) and got["purchase_health", 1, date(2025, 3, 3)][:2] == (4, 3)
