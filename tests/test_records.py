from datetime import datetime, timezone

import pytest
from pyspark.sql import Row

from questlog.operators import records as R
from questlog.sources.tables import EVENT_LOG_SCHEMA, event_log
from tests import model

# Made-up record values covering each rejection reason and the parse corner cases.
ODD_VALUES = [
    b'{"event_type":"default"}',
    b' \n{"event_type":"join_guild","guild_name":"G","id":1,"success":true}\t',
    b'{"event_type":"default"} x',
    b'{"event_type":"default"}\n{"event_type":"default"}',
    b'{"event_type":"default","event_type":"join_guild"}',
    b'{"event_type":"join_guild","event_type":"default"}',
    b"{bad",
    b"",
    b"   ",
    b"null",
    b'"default"',
    b"[1]",
    b'[{"event_type":"default"}]',
    b"5",
    b'{"event_type":5}',
    b'{"event_type":null}',
    b'{"event_type":["default"]}',
    b"{}",
    b'{"event_type":"JOIN_GUILD"}',
    b'{"event_type":" join_guild"}',
    b'{"event_type":"purchase_shield"}',
    b'{"a":NaN,"event_type":"default"}',
    b"{'event_type':'default'}",
    b'{"event_type":"de\nfault"}',
    b'{"event_type":"default","x":[1,2}',
    b'{"event_type":"default"},{}]junk',
    b'{"event_type":"default"}]',
    b'{"event_type":"default","n":01}',
    b"\xff\xfe{}",
    b'{"event_type":"default","u":"caf\xc3\xa9"}',
    b'{"event_type":"default","u":"\\u00e9"}',
    None,
]


def _log(spark, values, ts=datetime(2025, 3, 3, 0, 0, 1, 500000, tzinfo=timezone.utc)):
    rows = [Row(key=None, value=v, topic="events", partition=0, offset=i, timestamp=ts, timestampType=0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, EVENT_LOG_SCHEMA)


def test_classification_matches_python_json_on_odd_values(spark):
    got = {r["offset"]: (r["target"], r["reason"]) for r in R.classify_records(_log(spark, ODD_VALUES)).collect()}
    for i, v in enumerate(ODD_VALUES):
        target, reason, _ = model.classify(v)
        assert got[i] == (target, reason), (v, got[i], (target, reason))


@pytest.mark.parametrize("name", ["sf_small", "odd"])
def test_classification_matches_python_json_on_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = R.classify_records(event_log(spark, folder)).select("value", "target", "reason").collect()
    for r in rows:
        target, reason, _ = model.classify(bytes(r["value"]) if r["value"] is not None else None)
        assert (r["target"], r["reason"]) == (target, reason)


def test_route_log_records_partitions_typed_records(spark, sf_small):
    out = R.route_log_records(event_log(spark, sf_small))
    assert out.columns == ["partition", "offset", "event_type"]
    total = out.count()
    assert total == event_log(spark, sf_small).count()
    assert out.select("partition", "offset").distinct().count() == total


def test_extract_sword_field_rules(spark):
    values = [
        # Made-up sword events: integers in and out of 32 bits, strings in numeric fields.
        b'{"event_type":"purchase_a_sword","id":3,"style":"Knife","Damage":5,"Speed":5,"Price":20,"success":true,"Host":"H","User-Agent":"UA","Accept":"*/*","host":"x"}',
        b'{"event_type":"purchase_a_sword","id":"NULL","style":"NULL","Damage":"NULL","Speed":"NULL","Price":"NULL","success":false}',
        b'{"event_type":"purchase_a_sword","id":3000000000,"style":"NOT FOUND","Price":"1","success":"true"}',
        b'{"event_type":"purchase_a_sword","id":1.0,"Speed":-7}',
    ]
    rows = R.landed_rows(R.classify_records(_log(spark, values)), "purchase_a_sword").orderBy("raw_event").collect()
    by_style = {r["style"]: r for r in rows}
    ok = by_style["Knife"]
    assert (ok["id"], ok["Damage"], ok["Speed"], ok["Price"], ok["success"]) == (3, 5, 5, 20, True)
    assert (ok["Host"], ok["User-Agent"], ok["Accept"]) == ("H", "UA", "*/*")
    assert ok["timestamp"] == "2025-03-03 00:00:01.5"
    failed = by_style["NULL"]
    assert (failed["id"], failed["Damage"], failed["Price"], failed["success"]) == (None, None, None, False)
    big = by_style["NOT FOUND"]
    assert (big["id"], big["Price"], big["success"]) == (None, None, None)
    odd = by_style[None]
    assert (odd["id"], odd["Speed"]) == (None, -7)
    assert len(rows) == 4


def test_record_time_text_is_utc_without_trailing_zeros(spark):
    times = [
        datetime(2025, 3, 3, 0, 0, 0, tzinfo=timezone.utc),
        datetime(2025, 3, 3, 23, 59, 59, 120000, tzinfo=timezone.utc),
        datetime(2025, 3, 9, 10, 30, 0, 1, tzinfo=timezone.utc),
    ]
    out = []
    for t in times:
        out += R.landed_rows(R.classify_records(_log(spark, [b'{"event_type":"default"}'], ts=t)), "default").collect()
    assert [r["timestamp"] for r in out] == ["2025-03-03 00:00:00", "2025-03-03 23:59:59.12", "2025-03-09 10:30:00.000001"]


def test_quarantine_reasons_and_text_repair(spark):
    rej = {r["offset"]: r for r in R.rejected_rows(R.classify_records(_log(spark, ODD_VALUES))).collect()}
    bad_utf8 = ODD_VALUES.index(b"\xff\xfe{}")
    assert rej[bad_utf8]["reason"] == "malformed"
    assert rej[bad_utf8]["raw_event"] == "��{}"
    assert rej[len(ODD_VALUES) - 1]["reason"] == "null"
    assert rej[len(ODD_VALUES) - 1]["raw_event"] is None


def test_replay_keeps_every_record(spark, odd):
    log = event_log(spark, odd)
    replay = R.replay_raw_log(log)
    assert replay.count() == log.count()
    assert replay.where("raw_event is null").count() == log.where("value is null").count()


def test_no_python_evaluation_in_plans(spark, sf_small):
    plan = R.typed_events(event_log(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_type_prefilter_keeps_every_record_of_the_type(spark, odd):
    # Made-up records: escaped type names, and a type name appearing only as a value.
    extra = [
        b'{"event_type":"join\\u005fguild","id":1,"success":true,"Host":"h"}',
        b'{"event_type":"default","Referer":"join_guild"}',
        b'{"event_typ\\u0065":"purchase_health","success":true}',
        b'{"event_type":"purchase_a_sword","success":true}',
    ]
    for log in (event_log(spark, odd), _log(spark, ODD_VALUES + extra)):
        full = R.typed_events(log)
        for types in (["join_guild"], ["purchase_a_sword", "purchase_health"]):
            want = sorted(map(tuple, full.where(full.event_type.isin(*types)).collect()), key=repr)
            got = sorted(map(tuple, R.typed_events(log, types).collect()), key=repr)
            assert got == want
    kept = {bytes(r["value"]) for r in R.candidates(_log(spark, extra), ["join_guild"]).collect()}
    assert extra[0] in kept and extra[1] in kept and extra[3] not in kept
