import collections
import itertools
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from questlog.operators import forecasts, players, sales
from questlog.sources.tables import catalogues
from tests import model

TYPED = "event_type string, id long, host string, price long, succeeded boolean, timestamp timestamp, partition int, offset long"


def _bought(rows, *filled):
    return [r for r in rows if r["event_type"] in model.PURCHASES and r["succeeded"] and all(r[name] is not None for name in filled)]


def _in_order(rows):
    return sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


def _price_periods(rows):
    items = collections.defaultdict(list)
    for r in _in_order(_bought(rows, "id", "price")):
        items[r["event_type"], r["id"]].append(r)
    found = {}
    for item, own in items.items():
        runs = [list(run) for _, run in itertools.groupby(own, key=lambda r: r["price"])]
        starts = [run[0]["timestamp"].timestamp() for run in runs] + [None]
        for i, run in enumerate(runs):
            found[(*item, i + 1)] = (run[0]["price"], starts[i], starts[i + 1], len(run))
    return found


def _read_periods(frame):
    second = lambda t: t and t.timestamp()
    return {tuple(r)[:3]: (r["price"], second(r["valid_from"]), second(r["valid_to"]), r["purchases"]) for r in frame.collect()}


def _guild_spend(rows):
    """``{guild id: [purchases, buyers, spend]}`` by one walk through all records."""
    guild, found = {}, collections.defaultdict(lambda: [0, set(), 0])
    for r in _in_order(r for r in rows if r["host"] is not None and r["succeeded"]):
        if r["event_type"] == "join_guild" and r["id"] is not None:
            guild[r["host"]] = r["id"]
        elif r["event_type"] in model.PURCHASES:
            own = found[guild.get(r["host"])]
            own[0] += 1
            own[1].add(r["host"])
            own[2] += r["price"] or 0
    return {key: (n, len(hosts), spend) for key, (n, hosts, spend) in found.items()}


def _read_spend(frame):
    return {r["guild_id"]: (r["purchases"], r["buyers"], r["spend"]) for r in frame.collect()}


def test_price_history(world):
    _, _, typed, _, rows = world
    assert _read_periods(sales.item_price_history(typed)) == _price_periods(rows)


def test_guild_member_spend(world, spark):
    folder, _, typed, _, rows = world
    guilds = catalogues(spark, folder)[2]
    found = sales.guild_member_spend(typed, guilds)
    assert _read_spend(found) == _guild_spend(rows)
    names = dict(guilds.collect())
    assert all(r["guild_name"] == names.get(r["guild_id"]) for r in found.collect())


@pytest.mark.parametrize("offsets_per_slice", [1, 3, 100_000])
def test_histories_within_one_instant(spark, offsets_per_slice):
    # Made-up events of two players and one item, many of them at the same instant.
    start = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        kind = "join_guild" if i % 7 == 3 else "purchase_health"
        price = None if kind == "join_guild" else 10 + i // 5 % 2
        moment = start + timedelta(seconds=i // 20 * 45)
        rows.append((kind, i % 3 if kind == "join_guild" else 1, f"p{i % 2}", price, True, moment, i % 2, i // 2))
    names = [field.split()[0] for field in TYPED.split(", ")]
    plain = [dict(zip(names, row)) for row in rows]
    typed = spark.createDataFrame(rows, TYPED)
    guilds = spark.createDataFrame([(0, "Zero")], "id long, name string")
    assert _read_periods(sales.item_price_history(typed, offsets_per_slice)) == _price_periods(plain)
    assert _read_spend(sales.guild_member_spend(typed, guilds, offsets_per_slice)) == _guild_spend(plain)


def test_items_bought_together(world):
    _, _, typed, _, rows = world
    baskets = collections.defaultdict(set)
    for r in _bought(rows, "id", "host"):
        baskets[r["host"], r["timestamp"].date()].add((r["event_type"], r["id"]))
    single = collections.Counter(item for basket in baskets.values() for item in basket)
    pairs = collections.Counter(pair for basket in baskets.values() for pair in itertools.permutations(basket, 2))
    found = {((r[0], r[1]), (r[2], r[3])): tuple(r)[4:] for r in sales.items_bought_together(typed).collect()}
    assert set(found) == set(pairs)
    for (a, b), n in pairs.items():
        confidence = n / single[a]
        assert found[a, b] == (single[a], n, pytest.approx(confidence), pytest.approx(confidence / (single[b] / len(baskets))))


def test_weekly_retention(world):
    _, _, typed, _, rows = world
    weeks = collections.defaultdict(set)
    for r in rows:
        if r["host"] is not None:
            day = r["timestamp"].date()
            weeks[r["host"]].add(day - timedelta(days=day.weekday()))
    last = max(max(own) for own in weeks.values())
    want = {}
    for first in {min(own) for own in weeks.values()}:
        cohort = [own for own in weeks.values() if min(own) == first]
        for later in range((last - first).days // 7 + 1):
            active = sum(first + timedelta(weeks=later) in own for own in cohort)
            want[first, later] = (len(cohort), active, active / len(cohort))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in players.weekly_player_retention(typed).collect()} == want


def test_weeks_without_active_players_are_listed(spark):
    visits = [("a", date(2025, 3, 3)), ("b", date(2025, 3, 24))]
    typed = spark.createDataFrame([(host, datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc)) for host, d in visits], "host string, timestamp timestamp")
    found = sorted(tuple(r) for r in players.weekly_player_retention(typed).collect())
    assert found == [(visits[0][1], n, 1, int(n == 0), float(n == 0)) for n in range(4)] + [(visits[1][1], 0, 1, 1, 1.0)]


def test_spend_forecast(world):
    _, _, typed, _, rows = world
    days = {r["timestamp"].date() for r in rows if r["host"] is not None}
    cut = max(days) - timedelta(days=6)
    spend = {r["host"]: 0 for r in rows if r["host"] is not None and r["timestamp"].date() < cut}
    for r in _bought(rows, "host", "price"):
        if r["timestamp"].date() >= cut and r["host"] in spend:
            spend[r["host"]] += r["price"]
    found = forecasts.predict_player_spend(typed).collect()
    assert {r["host"]: r["actual_spend"] for r in found} == spend and len(found) == len(spend)
    assert all(r["predicted_spend"] >= 0 for r in found)
    mean = sum(spend.values()) / len(spend)
    error = sum((r["predicted_spend"] - r["actual_spend"]) ** 2 for r in found)
    assert error <= 0.8 * sum((x - mean) ** 2 for x in spend.values())


def test_spend_forecast_ignores_the_week_it_predicts(world):
    _, _, typed, _, rows = world
    cut = max(r["timestamp"] for r in rows if r["host"] is not None).date() - timedelta(days=6)
    later = F.col("timestamp") >= F.lit(datetime(cut.year, cut.month, cut.day, tzinfo=timezone.utc))
    changed = typed.withColumn("price", F.when(later, F.lit(1)).otherwise(F.col("price")))
    predicted = lambda events: {r["host"]: r["predicted_spend"] for r in forecasts.predict_player_spend(events).collect()}
    assert predicted(changed) == pytest.approx(predicted(typed))


def test_spend_forecast_of_short_and_empty_logs(spark):
    bought = [("purchase_health", 1, "a", 70, True, datetime(2025, 3, day, 12, tzinfo=timezone.utc), 0, day) for day in (1, 7, 8)]
    typed = spark.createDataFrame(bought, TYPED)
    assert [tuple(r) for r in forecasts.predict_player_spend(typed).collect()] == [("a", 140, 490.0)]
    assert forecasts.predict_player_spend(typed.limit(0)).count() == 0


def test_every_level_of_the_breakdown_equals_its_own_grouping(spark):
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    kinds = ["purchase_a_sword", "purchase_health", "join_guild"]
    rows = [
        (kinds[i % 3], [1, 2, None][i % 7 % 3], ["a", "b", None, "c"][i % 11 % 4], [5, None, 7][i % 5 % 3], i % 4 > 0, start + timedelta(hours=7 * i), 0, i)
        for i in range(120)
    ]
    expected = collections.defaultdict(lambda: [0, set(), 0])
    for event_type, item, host, price, succeeded, at, *_ in rows:
        if event_type in model.PURCHASES and succeeded:
            week = at.date() - timedelta(days=at.weekday())
            for detail, level in (("all", (None, None)), ("type", (event_type, None)), ("item", (event_type, item))):
                for by_week in (False, True):
                    group = expected[(detail, by_week, week if by_week else None, *level)]
                    group[0] += 1
                    group[1] |= {host} - {None}
                    group[2] += price or 0
    found = sales.revenue_breakdown(spark.createDataFrame(rows, TYPED))
    rows_found = {tuple(row)[:5]: tuple(row)[5:] for row in found.collect()}
    assert rows_found == {key: (n, len(buyers), spend) for key, (n, buyers, spend) in expected.items()} and found.count() == len(expected)
    assert sales.revenue_breakdown(spark.createDataFrame(rows[:0], TYPED)).collect() == []
