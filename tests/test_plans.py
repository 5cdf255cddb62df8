from questlog.operators import analytics as A
from questlog.operators import players as P
from questlog.operators import records as R
from questlog.operators import requests as Q
from questlog.sources.tables import catalogues, event_log, read_table, request_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_is_shuffle_free_and_jvm_only(spark, sf_small):
    for t in ("default", "purchase_a_sword", "purchase_health", "join_guild"):
        plan = _plan(R.landed_rows(R.classify_records(read_table(spark, sf_small, "event_log")), t))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan


def test_payload_questions_read_only_needed_columns(spark, sf_small):
    plan = _plan(A.ids_per_guild(R.typed_events(read_table(spark, sf_small, "event_log"))))
    assert "ReadSchema: struct<value:binary>" in plan
    assert "PartialMerge" in plan or "partial_count" in plan


def test_catalogue_lookup_is_broadcast(spark, sf_small):
    items = Q.catalogue_items(*catalogues(spark, sf_small))
    plan = _plan(Q.validate_item_id(request_log(spark, sf_small), items))
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<request_id:bigint,method:string,url:string>" in plan


def test_per_host_totals_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(P.purchases_per_host(R.typed_events(event_log(spark, sf_small))))
    assert "partial_count" in plan and "EvalPython" not in plan
