import json
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import Row

from questlog.functions import requests as Q
from questlog.operators import requests as R
from questlog.sources.tables import REQUEST_LOG_SCHEMA, catalogues, request_log, table_path
from tests import model

TS = datetime(2025, 3, 3, 12, 0, tzinfo=timezone.utc)
# Made-up request headers; every request in this file is made up for the test.
HEADERS = [{"name": "Host", "value": "player.example"}, {"name": "Accept", "value": "*/*"}]


def _requests(spark, urls, method="GET", headers=HEADERS):
    rows = [Row(request_id=i, ts=TS, method=method, url=u, headers=headers) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)


@pytest.fixture(scope="module")
def items(spark, sf_small):
    return R.catalogue_items(*catalogues(spark, sf_small))


@pytest.fixture(scope="module")
def guild_ids(spark, sf_small):
    return {r["id"]: r["name"] for r in catalogues(spark, sf_small)[2].collect()}


def test_item_id_edge_cases(spark, items, guild_ids):
    known = min(guild_ids)
    unknown = max(guild_ids) + 1000
    cases = {
        f"/join_guild?id={known}": "ok",
        f"/join_guild?id=00{known}": "ok",
        f"/join_guild?id={known}&id=zz": "ok",
        "/join_guild": "missing",
        "/join_guild?ID=1": "missing",
        "/join_guild?id=": "invalid",
        "/join_guild?id=abc": "invalid",
        "/join_guild?id=-1": "invalid",
        "/join_guild?id=+1": "invalid",
        "/join_guild?id=1.0": "invalid",
        "/join_guild?id=1%0A": "invalid",
        "/join_guild?id": "invalid",
        "/join_guild?id=%zz": "invalid",
        "/join_guild?id=%EF%BC%93": "invalid",
        "/join_guild?id=NULL": "invalid",
        f"/join_guild?id={unknown}": "not_found",
        "/join_guild?id=99999999999": "not_found",
        "/join_guild?id=99999999999999999999999999999999999999999": "not_found",
    }
    urls = list(cases)
    out = {r["request_id"]: r for r in R.validate_item_id(_requests(spark, urls), items).collect()}
    for i, u in enumerate(urls):
        assert out[i]["outcome"] == cases[u], u
    assert out[urls.index(f"/join_guild?id={unknown}")]["id"] == unknown
    assert out[urls.index("/join_guild?id=99999999999")]["id"] is None
    assert out[urls.index(f"/join_guild?id=00{known}")]["id"] == known


def test_routing(spark):
    urls = ["/", "/?id=1", "/join_guild", "/Join_Guild", "/join_guild/", "/join_guild/../purchase_a_sword",
            "/purchase_health%20", "/purchase%5Fhealth", "/unknown", "/join_guild%zz"]
    expected = ["default", "default", "join_guild", None, None, None, None, "purchase_health", None, None]
    got = {r["request_id"]: r for r in R.route_requests(_requests(spark, urls)).collect()}
    assert [got[i]["event_type"] for i in range(len(urls))] == expected
    assert got[1]["path"] == "/"
    posts = R.unrouted_requests(_requests(spark, ["/join_guild", "/nowhere"], method="POST")).collect()
    assert sorted(r["reason"] for r in posts) == ["method", "path"]


def test_header_canonical_names(spark):
    headers = [
        {"name": "host", "value": "A.example"},
        {"name": "HOST", "value": "B.example"},
        {"name": "x_client-VERSION", "value": "1"},
        {"name": "Price", "value": "1"},
        {"name": "accept-language", "value": "fr"},
    ]
    df = _requests(spark, ["/purchase_a_sword?id=0"], headers=headers)
    got = {r["name"]: (r["value"], r["clashes"]) for r in R.merge_headers(df).collect()}
    assert got == {
        "Host": ("B.example", False),
        "X-Client-Version": ("1", False),
        "Price": ("1", True),
        "Accept-Language": ("fr", False),
    }


def test_header_price_replaces_event_price(spark, items, sf_small):
    swords = {r["id"]: r for r in catalogues(spark, sf_small)[0].collect()}
    sid = min(swords)
    df = _requests(spark, [f"/purchase_a_sword?id={sid}"], headers=[{"name": "price", "value": "1"}])
    ev = json.loads(R.enrich(df, items).collect()[0]["event"])
    assert ev["Price"] == "1" and ev["Damage"] == swords[sid]["Damage"]
    typed = R.build_item_events(R.served_requests(df, items), "purchase_a_sword").collect()[0]
    assert typed["Price"] == swords[sid]["Price"]


def _catalogue_model(spark, folder):
    s, h, g = catalogues(spark, folder)
    return {
        "purchase_a_sword": {r["id"]: {"label": r["style"], "Damage": r["Damage"], "Speed": r["Speed"], "Price": r["Price"]} for r in s.collect()},
        "purchase_health": {r["id"]: {"label": r["size"], "health": r["health"], "Price": r["Price"]} for r in h.collect()},
        "join_guild": {r["id"]: {"label": r["name"]} for r in g.collect()},
    }


@pytest.mark.parametrize("name", ["sf_small", "odd"])
def test_enrich_matches_python_model(spark, request, name):
    folder = request.getfixturevalue(name)
    cats = _catalogue_model(spark, folder)
    reqs = {r["request_id"]: r.asDict(recursive=True) for r in request_log(spark, folder).collect()}
    expected = {rid: model.event(r, cats) for rid, r in reqs.items()}
    expected = {k: v for k, v in expected.items() if v is not None}
    items = R.catalogue_items(*catalogues(spark, folder))
    got = {r["request_id"]: r for r in R.enrich(request_log(spark, folder), items).collect()}
    assert set(got) == set(expected)
    for rid, ev in expected.items():
        assert json.loads(got[rid]["event"]) == ev, rid
        assert got[rid]["event_type"] == ev["event_type"]


def test_every_route_and_outcome_has_its_reply(spark, items, sf_small):
    swords, hearts, guilds = ({r[0]: r[1] for r in table.select("id", name).collect()} for table, name in zip(catalogues(spark, sf_small), ("style", "size", "name")))
    sword, heart, guild = min(swords), min(hearts), min(guilds)
    replies = {
        "/": "This is the default response!\n",
        "/purchase_a_sword": "Error: No valid sword id provided. Purchase failed. Try again with a valid item id.",
        "/purchase_a_sword?id=x": "Error: Sword id provided is not an integer. Purchase failed. Try again with a valid item id.",
        "/purchase_a_sword?id=0099999": "Purchase failed! Id 99999 does not match any available item",
        f"/purchase_a_sword?id={sword}": f"Purchase Successful! You purchased a bran new {swords[sword]}",
        "/purchase_health": "Error: No valid health id provided. Purchase failed. Try again with a valid health id.",
        "/purchase_health?id=x": "Error: Health id provided is not an integer. Purchase failed. Try again with a valid health id.",
        "/purchase_health?id=99999": "Purchase failed! Id 99999 does not match any available health item",
        f"/purchase_health?id={heart}": f"Purchase Successful! You purchased a {hearts[heart]}",
        "/join_guild": "Error: No valid guild id provided. Joining Guild failed. Try again with a valid guild id.",
        "/join_guild?id=x": "Error: Guild id provided is not an integer. Joining guild failed. Try again with a valid guild id.",
        "/join_guild?id=99999": "Joining Guild failed! Id 99999 does not match any available Guild",
        f"/join_guild?id={guild}": f"You've successfully joined the {guilds[guild]} Guild",
    }
    got = {r["request_id"]: r["reply"] for r in R.reply_text(R.served_requests(_requests(spark, list(replies)), items)).collect()}
    assert [got[i] for i in range(13)] == list(replies.values())


def test_outcome_counts_cover_served_requests(spark, items, sf_mid):
    served = R.served_requests(request_log(spark, sf_mid), items)
    counts = R.request_outcome_counts(served).collect()
    assert sum(r["requests"] for r in counts) == served.count()
    assert len(counts) <= 13


def _duck(folder):
    con = duckdb.connect()
    for t in ("request_log", "event_log", "sword_catalogue", "heart_catalogue", "guild_catalogue"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return con


@pytest.mark.parametrize(
    "job, sql",
    [
        (R.route_requests, R.ROUTE_REQUESTS_SQL),
        (R.unrouted_requests, R.UNROUTED_REQUESTS_SQL),
    ],
)
def test_request_jobs_match_sql_statements(spark, sf_mid, job, sql):
    got = sorted(tuple(r) for r in job(request_log(spark, sf_mid)).collect())
    want = sorted(tuple(r) for r in _duck(sf_mid).execute(sql).fetchall())
    assert got == want


def test_validation_matches_sql_statement(spark, sf_mid, odd):
    for folder in (sf_mid, odd):
        items = R.catalogue_items(*catalogues(spark, folder))
        got = sorted(tuple(r) for r in R.validate_item_id(request_log(spark, folder), items).collect())
        want = sorted(tuple(r) for r in _duck(folder).execute(R.VALIDATE_ITEM_ID_SQL).fetchall())
        assert got == want
        got_counts = sorted(tuple(r) for r in R.request_outcome_counts(R.served_requests(request_log(spark, folder), items)).collect())
        want_counts = sorted(tuple(r) for r in _duck(folder).execute(R.REQUEST_OUTCOME_COUNTS_SQL).fetchall())
        assert got_counts == want_counts


def test_canonical_name_expression(spark):
    df = spark.createDataFrame([("x_client-VERSION2a",), ("",), ("ACCEPT",)], "n string")
    got = [r[0] for r in df.select(Q.canonical_header_name(df.n)).collect()]
    assert got == ["X-Client-Version2A", "", "Accept"]


def test_event_fields_can_win_over_headers(spark, items, sf_small):
    swords = {r["id"]: r for r in catalogues(spark, sf_small)[0].collect()}
    sid = min(swords)
    df = _requests(spark, [f"/purchase_a_sword?id={sid}"], headers=[{"name": "price", "value": "1"}, {"name": "Accept", "value": "*/*"}])
    ev = json.loads(R.enrich(df, items, headers_win=False).collect()[0]["event"])
    assert ev["Price"] == swords[sid]["Price"] and ev["Accept"] == "*/*"
