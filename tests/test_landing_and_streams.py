import collections
import os
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from questlog.functions import records as J
from questlog.functions.records import EVENT_TYPES, TARGETS
from questlog.operators import records as R
from questlog.operators.analytics import ids_per_guild
from questlog.operators.players import current_guild_per_host, purchases_per_host
from questlog.plans import landing as L
from questlog.plans.membership import membership, merge_increment
from questlog.sources.tables import EVENT_LOG_SCHEMA, event_log


def _counts(df):
    return {r["target"]: r["rows"] for r in df.collect()}


def _expected_targets(log):
    got = collections.Counter({t: 0 for t in TARGETS})
    for r in R.classify_records(log).groupBy("target").count().collect():
        got[r["target"]] = r["count"]
    return dict(got)


def test_backfill_conserves_records_and_replaces(spark, odd, scratch):
    log = event_log(spark, odd)
    root = f"{scratch}/landed"
    L.backfill(log, root)
    L.backfill(log, root)
    counts = _counts(L.landed_counts(spark, root))
    assert counts == _expected_targets(log)
    assert sum(counts.values()) == log.count()
    assert all(r["matches"] for r in L.reconcile(log, spark, root).collect())


def _write_part(spark, rows, folder):
    spark.createDataFrame(rows, EVENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_landing_runs_as_compiled_code(spark, sf_small, capsys):
    log = event_log(spark, sf_small)
    L.landing_rows(log).explain("codegen")
    # Java leaves methods of more than 8,000 bytes to its interpreter.
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    for target in TARGETS:
        L.target_rows(R.classify_records(log), target).explain()
        # Spark interprets functions of array elements.
        assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize("target", TARGETS)
def test_an_output_needs_only_its_own_keys(spark, odd, target):
    log = event_log(spark, odd)
    lean = R.classify_records(log, R.payload_keys(target))
    assert lean.schema["payload"].dataType.fieldNames() == [*R.payload_keys(target), "_corrupt_record"]
    rows = lambda classified: sorted(map(str, L.target_rows(classified, target).collect()))
    assert rows(lean) == rows(R.classify_records(log))


@pytest.mark.parametrize("text", ["{}", " {} ", "[1]", "", "1,", "{},{}", "{}{}", "{}]", "{}],[{}", "{},1],[2", '{"a":"]"}', '{"a":"]"}x', "{} x", '{"a":[1]}', '"', ","])
def test_one_json_value_and_nothing_after_it(spark, text):
    found = spark.range(1).select(J.single_json_value(F.lit(text))).first()[0]
    assert found == (text in ("{}", " {} ", "[1]", '{"a":"]"}', '{"a":[1]}'))


def test_membership_merges_any_split(spark, odd, scratch):
    log = event_log(spark, odd)
    want = sorted(map(tuple, current_guild_per_host(R.typed_events(log)).collect()), key=repr)
    for n, name in ((1, "one"), (4, "four")):
        root, version = f"{scratch}/{name}", 0
        top = log.agg(F.max("offset")).collect()[0][0]
        step = top // n + 1
        parts = [log.where((F.col("offset") >= k * step) & (F.col("offset") < (k + 1) * step)) for k in range(n)]
        for p in reversed(parts):
            version = merge_increment(spark, root, version, R.typed_events(p))
        # Merging an increment again changes nothing.
        version = merge_increment(spark, root, version, R.typed_events(parts[0]))
        got = sorted(map(tuple, membership(spark, root, version).collect()), key=repr)
        assert got == want
    assert os.path.isdir(f"{scratch}/four")
