"""The serving refresh after stops, and publishing when columns change."""

import pytest
from pyspark.sql import functions as F

from questlog.operators import records as R
from questlog.plans import landing as L
from questlog.plans import publish as P
from questlog.sources.tables import accept_repeated_keys
from questlog.sources.workspace import unique_name
from questlog.streaming import serving as S
from tests.test_publish import _log

TYPE = "join_guild"


def event(**keys):
    """A made-up guild join with the given further keys."""
    fields = {"event_type": f'"{TYPE}"', "id": "1"} | keys
    return ("{" + ",".join(f'"{k.replace("__", "-")}":{v}' for k, v in fields.items()) + "}").encode()


# Each batch changes the table: a new key, a key that takes over a column name, an integer key that turns into text.
BATCHES = [[event(x__a="1")], [event(x__a="2", cookie='"c"')], [event(X__A='"upper"')], [event(cookie="7", x__a='"text"'), event()]]


def rows_of(spark, database):
    table = spark.table(P.qualified(database, TYPE))
    return table.dtypes, sorted(map(str, table.collect()))


@pytest.mark.parametrize("broken", [None, "_record", "register_table", "second_record"])
def test_refresh_stopped_anywhere_equals_a_fresh_publish(spark, scratch, monkeypatch, broken):
    database = unique_name("questlog_test")
    for i, values in enumerate(BATCHES):
        L.backfill(_log(spark, values), f"{scratch}/{i}", (TYPE,))
        batch = L.read_landed(spark, f"{scratch}/{i}", TYPE)
        refresh = lambda: S.refresh_batch(spark, batch, i, TYPE, database, f"{scratch}/serving", f"{scratch}/state")
        if broken:
            calls = []

            def stop(*args, _real=S._record):
                calls.append(args)
                if broken == "second_record" and len(calls) == 1:
                    return _real(*args)
                raise KeyboardInterrupt

            with monkeypatch.context() as patch:
                patch.setattr(*((P, "register_table") if broken == "register_table" else (S, "_record")), stop)
                try:
                    refresh()
                except KeyboardInterrupt:
                    pass
        refresh()
        if broken and i < len(BATCHES) - 1:
            continue
        L.backfill(_log(spark, sum(BATCHES[: i + 1], [])), f"{scratch}/all-{i}", (TYPE,))
        fresh = unique_name("questlog_test")
        P.publish(spark, {TYPE: L.read_landed(spark, f"{scratch}/all-{i}", TYPE)}, fresh, f"{scratch}/fresh-{i}")
        assert rows_of(spark, database) == rows_of(spark, fresh)
    again = unique_name("questlog_test")
    P.reattach(spark, again, {TYPE: P.table_location(spark, database, TYPE)})
    columns = sorted(spark.table(P.qualified(database, TYPE)).columns)
    read = lambda name: sorted(map(str, spark.table(P.qualified(name, TYPE)).select(columns).collect()))
    assert read(again) == read(database)


def test_a_batch_reads_only_the_record_before_it(spark, scratch):
    for i in range(3):
        S._record(spark.createDataFrame([(f"k{i}", i, 0, 0)], S.PROFILE_SCHEMA), f"{scratch}/profile", i)
    last = lambda batch_id: S._last_record(spark, f"{scratch}/profile", S.PROFILE_SCHEMA, batch_id)
    assert [len(last(i).inputFiles()) for i in (0, 1, 3, 9)] == [0, 1, 1, 1]
    assert [row.json_key for i in (1, 3, 9) for row in last(i).collect()] == ["k0", "k2", "k2"]


def test_replace_after_a_key_changed_type_order_and_name(spark, scratch):
    database = unique_name("questlog_test")
    for i, values in enumerate([[event(level="1", host="1")], [event(level='"one"', Host="2", host="3", host_2="4", alpha="5")]]):
        L.backfill(_log(spark, values), f"{scratch}/{i}", (TYPE,))
        plan = P.publish(spark, {TYPE: L.read_landed(spark, f"{scratch}/{i}", TYPE)}, database, f"{scratch}/serving")[TYPE]
    table = spark.table(P.qualified(database, TYPE))
    assert table.dtypes == [(c.column_name, c.data_type) for c in plan]
    row = table.first()
    assert (row["level"], row["host"], row["host_2"], row["host_2_2"], row["alpha"]) == ("one", 2, 3, 4, 5)


def test_thousands_of_keys_are_profiled_as_rows(spark):
    raw = spark.range(3000).select(F.concat(F.lit('{"k'), "id", F.lit('":1,"all":true,"twice":1,"twice":"x"}')).alias("raw_event"))
    profile = P.key_profiles({TYPE: raw})[TYPE]
    assert len(profile) == 3002 and profile["k7"] == (1, 0, 0)
    assert profile["all"] == (0, 3000, 0) and profile["twice"] == (0, 0, 3000)


def test_the_type_of_a_value_is_worked_out_once(spark):
    raw = spark.range(9).select(F.lit(TYPE).alias("event_type"), F.format_string('{"id":%d}', "id").alias("raw_event"))
    assert P._kinds(raw)._jdf.queryExecution().optimizedPlan().toString().count("schemaOfVariant(") == 1


def test_landing_parses_no_record_in_a_filter(spark):
    plan = L.landing_rows(_log(spark, BATCHES[0]))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_repeated_keys_inside_values_are_accepted(spark, scratch):
    accept_repeated_keys(spark)
    values = [b'{"event_type":"default","Host":{"a":1,"a":2}}', b'[{"a":1,"a":2}]', b'{"event_type":']
    found = R.classify_records(_log(spark, values)).orderBy("offset").select("target", "reason").collect()
    assert found[0]["target"] == "default" and found[1]["reason"] == "not_object" and found[2]["reason"] == "malformed"
