"""Whole jobs, from tables to result, against plain-Python statements or results written out by hand."""

import collections
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import Row

from questlog.jobs import event_log, landing, publishing, request_log
from questlog.operators import records
from questlog.sources import tables
from tests import model
from tests.test_requests import _catalogue_model

COMMON = {"Host": "player.example", "Accept": "*/*", "User-Agent": "client/1"}
# Made-up events, with what the serving tables should hold for them.
EVENTS = [
    {"event_type": "default"},
    {"event_type": "purchase_a_sword", "style": "long", "id": 1, "Damage": 7, "Speed": 2, "Price": 10, "success": True},
    {"event_type": "purchase_a_sword", "style": "short", "id": 2, "Damage": 5, "Speed": 5, "Price": 10, "success": True},
    {"event_type": "purchase_health", "size": "small", "id": 1, "health": 20, "Price": 3, "success": True},
    {"event_type": "purchase_health", "size": "NULL", "id": "NULL", "health": "NULL", "Price": "NULL", "success": False},
    {"event_type": "join_guild", "guild_name": "Owls", "id": 4, "success": True},
    {"event_type": "join_guild", "guild_name": "Owls", "id": 4, "success": True, "Level": 2},
    {"event_type": "join_guild", "guild_name": "NOT FOUND", "id": 99, "success": False},
]
TIME = datetime(2025, 3, 3, 8, 0, 0, 250000, tzinfo=timezone.utc)


def served(event):
    """The serving row of ``event``: lower-case columns, ``NULL`` among numbers as null, and the record time."""
    row = {key.lower(): value for key, value in (event | COMMON).items()}
    labels = ("style", "size", "guild_name")
    return {k: v for k, v in row.items() if v != "NULL" or k in labels} | {"timestamp": "2025-03-03 08:00:00.25"}


@pytest.fixture(scope="module")
def small_log(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("small-log"))
    rows = [
        Row(key=None, value=json.dumps(event | COMMON).encode(), topic="events", partition=0, offset=i, timestamp=TIME, timestampType=0)
        for i, event in enumerate(EVENTS)
    ]
    spark.createDataFrame(rows, tables.EVENT_LOG_SCHEMA).write.parquet(tables.table_path(folder, "event_log"))
    return folder


def as_set(rows):
    return sorted(json.dumps(row, sort_keys=True) for row in rows)


def test_expanded_rows_hold_every_key(spark, small_log):
    found = publishing.expand_inferred_schema(spark, small_log).collect()
    assert as_set(json.loads(r["row"]) for r in found) == as_set(map(served, EVENTS))
    assert all(json.loads(r["row"])["event_type"] == r["event_type"] for r in found)


def test_guild_table_scan(spark, small_log):
    found = [r.asDict() for r in publishing.scan_guild_table(spark, small_log).collect()]
    want = [served(e) for e in EVENTS if e["event_type"] == "join_guild"]
    for row in want:
        row["user_agent"] = row.pop("user-agent")
        row.pop("level", None)
    assert as_set(found) == as_set(want)


def test_analyst_questions_in_sql(spark, small_log):
    found = collections.defaultdict(list)
    for r in publishing.sql_over_published(spark, small_log).collect():
        found[r["statement"]].append(json.loads(r["row"]))
    assert {row["tableName"] for row in found.pop("list_tables")} == set(model.EVENT_TYPES)
    want = {
        "count_guild_ids": [{"num_ids": 3}],
        "count_sword_ids": [{"num_ids": 2}],
        "count_health_ids": [{"num_ids": 1}],
        "ids_per_guild": [{"guild_name": "Owls", "num_ids": 2}, {"guild_name": "NOT FOUND", "num_ids": 1}],
        "avg_speed_by_price": [{"price": 10, "avg_speed": 3.5}],
        "avg_health_by_id": [{"id": 1, "avg_health": 20.0}, {}],
    }
    assert {name: as_set(rows) for name, rows in found.items()} == {name: as_set(rows) for name, rows in want.items()}


@pytest.fixture(scope="module")
def requests(spark, odd):
    """Requests of the odd tables by id, and the event that each served one should give."""
    items = _catalogue_model(spark, odd)
    given = {r["request_id"]: r.asDict(recursive=True) for r in tables.request_log(spark, odd).collect()}
    events = {i: model.event(request, items) for i, request in given.items()}
    return given, items, {i: event for i, event in events.items() if event is not None}


@pytest.mark.parametrize("job", [landing.enrich_request_log])
def test_enriched_log_reads_back(spark, odd, requests, job):
    given, _, events = requests
    found = job(spark, odd).collect()
    assert {r["request_id"]: json.loads(r["event"]) for r in found} == events and len(found) == len(events)
    assert all((r["event_type"], r["ts"]) == (events[r["request_id"]]["event_type"], given[r["request_id"]]["ts"]) for r in found)


def test_default_events(spark, odd, requests):
    want = {i: event for i, event in requests[2].items() if event["event_type"] == "default"}
    assert {r["request_id"]: json.loads(r["event"]) for r in request_log.build_default_events(spark, odd).collect()} == want


def test_unknown_item_requests(spark, odd, requests):
    given, items, events = requests
    count, hosts = collections.Counter(), collections.defaultdict(set)
    for i, event in events.items():
        if event["event_type"] != "default":
            outcome, item, _ = model.id_outcome(given[i]["url"], items[event["event_type"]])
            if outcome == "not_found":
                key = event["event_type"], item
                count[key] += 1
                hosts[key].add(model.ascii_lower(model.merged_headers(given[i]["headers"]).get("Host")))
    want = {key: (n, len(hosts[key] - {None})) for key, n in count.items()}
    assert {(r["event_type"], r["id"]): (r["requests"], r["hosts"]) for r in request_log.unknown_item_requests(spark, odd).collect()} == want


def test_guild_counts_from_requests(spark, odd, requests):
    want = collections.Counter()
    for event in requests[2].values():
        if event["event_type"] == "join_guild":
            want[event["guild_name"]] += isinstance(event["id"], int)
    assert {r["guild_name"]: r["num_ids"] for r in landing.guild_counts_end_to_end(spark, odd).collect()} == dict(want)


def test_event_log_jobs_take_the_fields_they_need(spark, small_log, monkeypatch):
    """Every question gives the same answer when it is handed all payload fields."""
    given = [
        event_log.avg_speed_by_price, event_log.outcome_counts_by_type, event_log.spend_by_item, event_log.first_purchase_per_host,
        event_log.current_members_per_guild, event_log.guild_churn_per_day, event_log.purchases_per_host, event_log.unknown_item_ids_per_day,
    ]
    narrow = [sorted(map(str, job(spark, small_log).collect())) for job in given]
    whole = lambda spark, folder, types, *fields: records.typed_events(tables.event_log(spark, folder), types)
    monkeypatch.setattr(event_log, "_typed", whole)
    assert narrow == [sorted(map(str, job(spark, small_log).collect())) for job in given]
