import os
from datetime import datetime, timezone

from pyspark.sql import Row

from questlog.functions.records import EVENT_TYPES
from questlog.plans import landing as L
from questlog.plans import publish as P
from questlog.sources.tables import EVENT_LOG_SCHEMA, event_log
from questlog.sources.workspace import unique_name

TS = datetime(2025, 3, 3, 8, 0, 0, 250000, tzinfo=timezone.utc)

# Made-up events: extra headers, a lower-case "host" key, a "timestamp" key, mixed value types.
EVENTS = [
    b'{"event_type":"join_guild","guild_name":"A","id":1,"success":true,"Host":"h1","Accept":"*/*","User-Agent":"u"}',
    b'{"event_type":"join_guild","guild_name":"NULL","id":"NULL","success":false,"host":"h2","Flag":true,"Level":"NULL"}',
    b'{"event_type":"join_guild","guild_name":"B","id":2,"success":true,"timestamp":"x","Level":3,"Mixed":1,"Obj":{"a":[1]}}',
    b'{"event_type":"join_guild","id":3,"Mixed":"one","Flag":null}',
]


def _log(spark, values):
    rows = [Row(key=None, value=v, topic="events", partition=0, offset=i, timestamp=TS, timestampType=0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def _landed(spark, root, values):
    L.backfill(_log(spark, values), root)
    return {t: L.read_landed(spark, root, t) for t in EVENT_TYPES}


def test_schema_inference_rules(spark, scratch):
    plans = P.infer_serving_schema(_landed(spark, f"{scratch}/landed", EVENTS))
    cols = {c.json_key + ("*" if c.is_record_time else ""): c for c in plans["join_guild"]}
    order = [c.json_key for c in sorted(plans["join_guild"], key=lambda c: c.ordinal_position)]
    assert order == sorted(order, key=lambda k: k.encode())
    assert cols["Host"].column_name == "host" and cols["host"].column_name == "host_2"
    assert cols["timestamp*"].column_name == "timestamp" and cols["timestamp"].column_name == "timestamp_2"
    assert cols["Level"].data_type == "bigint"
    assert cols["Flag"].data_type == "boolean"
    assert cols["Mixed"].data_type == "string"
    assert cols["Obj"].data_type == "string"
    assert cols["id"].data_type == "bigint" and cols["success"].data_type == "boolean"
    # Declared fields are listed even for a type without records.
    default_keys = {c.json_key for c in plans["default"]}
    assert default_keys == {"Accept", "Host", "User-Agent", "event_type", "timestamp"}


def test_publish_twice_overwrite_by_name_and_reattach(spark, scratch):
    db = unique_name("questlog_test")
    early = _landed(spark, f"{scratch}/early", EVENTS[:1])
    P.publish(spark, early, db, f"{scratch}/serving", mode="create")
    full = _landed(spark, f"{scratch}/full", EVENTS)
    P.publish(spark, full, db, f"{scratch}/serving", mode="replace")
    P.publish(spark, full, db, f"{scratch}/serving", mode="replace")
    t = spark.table(P.qualified(db, "join_guild"))
    rows = {r["guild_name"]: r for r in t.collect()}
    assert t.count() == 4
    assert rows["B"]["level"] == 3 and rows["B"]["timestamp_2"] == "x" and rows["B"]["obj"] == '{"a":[1]}'
    assert rows["NULL"]["host_2"] == "h2" and rows["NULL"]["flag"] is True and rows["NULL"]["id"] is None
    assert rows["A"]["host"] == "h1" and rows["A"]["timestamp"] == "2025-03-03 08:00:00.25"
    assert rows[None]["mixed"] == "one" and rows["B"]["mixed"] == "1"
    assert {r["table_name"] for r in P.list_tables(spark, db).collect()} == set(EVENT_TYPES)

    locations = {x: P.table_location(spark, db, x) for x in EVENT_TYPES}
    before = _files(locations)
    fresh = unique_name("questlog_test")
    P.reattach(spark, fresh, locations)
    assert _files(locations) == before
    counts = {r["table_name"]: (r["row_count"], r["column_count"]) for r in P.table_counts(spark, fresh).collect()}
    assert counts == {r["table_name"]: (r["row_count"], r["column_count"]) for r in P.table_counts(spark, db).collect()}


def _files(locations):
    out = set()
    for loc in locations.values():
        path = loc[5:] if loc.startswith("file:") else loc
        for d, _, fs in os.walk(path):
            out |= {(os.path.join(d, f), os.path.getmtime(os.path.join(d, f))) for f in fs}
    return out


def test_published_columns_match_inference(spark, sf_small, scratch):
    db = unique_name("questlog_test")
    root = f"{scratch}/landed"
    L.backfill(event_log(spark, sf_small), root)
    landed = {t: L.read_landed(spark, root, t) for t in EVENT_TYPES}
    plans = P.publish(spark, landed, db, f"{scratch}/serving")
    listed = {(r["table_name"], r["column_name"]): (r["ordinal_position"], r["data_type"], r["is_nullable"]) for r in P.list_columns(spark, db).collect()}
    inferred = {(t, c.column_name): (c.ordinal_position, c.data_type, "YES") for t, cs in plans.items() for c in cs}
    assert listed == inferred
    for t in EVENT_TYPES:
        assert spark.table(P.qualified(db, t)).count() == landed[t].count()


def test_filled_rows_of_each_column(spark, scratch):
    # Made-up events; the text "null" counts as nothing.
    values = [b'{"event_type":"join_guild","id":1,"a.b":"null"}', b'{"event_type":"join_guild","id":"NULL","a.b":"x"}', b'{"event_type":"join_guild"}']
    db = unique_name("questlog_test")
    P.publish(spark, _landed(spark, f"{scratch}/landed", values), db, f"{scratch}/serving")
    found = {(r["table_name"], r["column_name"]): r for r in P.column_fill(spark, db).collect()}
    assert [tuple(found["join_guild", name])[4:] for name in ("id", "a.b", "timestamp", "host")] == [(3, 1), (3, 1), (3, 3), (3, 0)]
    listed = [(r["table_name"], r["column_name"], r["ordinal_position"], r["data_type"]) for r in P.list_columns(spark, db).collect()]
    assert sorted(tuple(r)[:4] for r in found.values()) == sorted(listed) and tuple(found["default", "host"])[4:] == (0, 0)
