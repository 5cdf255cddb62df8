"""The game service's request handling, as transformations of a request log.

A request log row is ``(request_id, ts, method, url, headers)``.  Rows that
repeat a ``request_id`` are copies of one logged request and are collapsed
first.  Served requests are routed, their ``id`` argument classified, the item
looked up in its catalogue, and one event built per request:

=========  ===========================  ==========  =================  ========
outcome    condition                    ``id``      label              success
=========  ===========================  ==========  =================  ========
missing    no ``id`` argument           null        ``'NULL'``         false
invalid    not one or more ASCII digits null        ``'NULL'``         false
not_found  digits, no catalogue row     the number  ``'NOT FOUND'``    false
ok         catalogue row found          the number  from the catalogue true
=========  ===========================  ==========  =================  ========

Numbers above 2147483647 are not_found with a null ``id``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions import requests as Q
from questlog.functions.records import ascii_lower
from questlog.operators.joins import bounded_broadcast

# Catalogue columns each item event copies, in the order the service writes them.
ITEM_ATTRIBUTES = {
    "purchase_a_sword": ("Damage", "Speed", "Price"),
    "purchase_health": ("health", "Price"),
    "join_guild": (),
}
ITEM_LABEL = {"purchase_a_sword": "style", "purchase_health": "size", "join_guild": "guild_name"}
# Label values the service writes on failure.
LABEL_MISSING = "NULL"
LABEL_NOT_FOUND = "NOT FOUND"

# Reply text of the service per route and outcome; ``%s`` takes the id or the item name.
REPLY_TEMPLATES = {
    ("default", "ok"): "This is the default response!\n",
    ("purchase_a_sword", "invalid"): "Error: Sword id provided is not an integer. Purchase failed. Try again with a valid item id.",
    ("purchase_a_sword", "missing"): "Error: No valid sword id provided. Purchase failed. Try again with a valid item id.",
    ("purchase_a_sword", "not_found"): "Purchase failed! Id %s does not match any available item",
    ("purchase_a_sword", "ok"): "Purchase Successful! You purchased a bran new %s",
    ("purchase_health", "invalid"): "Error: Health id provided is not an integer. Purchase failed. Try again with a valid health id.",
    ("purchase_health", "missing"): "Error: No valid health id provided. Purchase failed. Try again with a valid health id.",
    ("purchase_health", "not_found"): "Purchase failed! Id %s does not match any available health item",
    ("purchase_health", "ok"): "Purchase Successful! You purchased a %s",
    ("join_guild", "invalid"): "Error: Guild id provided is not an integer. Joining guild failed. Try again with a valid guild id.",
    ("join_guild", "missing"): "Error: No valid guild id provided. Joining Guild failed. Try again with a valid guild id.",
    ("join_guild", "not_found"): "Joining Guild failed! Id %s does not match any available Guild",
    ("join_guild", "ok"): "You've successfully joined the %s Guild",
}


def distinct_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """One row per ``request_id``; copies of a logged request are identical, so any one is kept.

    Only the named columns travel through the shuffle.
    """
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    return requests.select(*cols).dropDuplicates(["request_id"])


def route_requests(requests: DataFrame) -> DataFrame:
    """``(request_id, method, path, event_type)``; ``event_type`` is null when not served."""
    return distinct_requests(requests, "method", "url").select(
        "request_id",
        "method",
        Q.url_path(F.col("url")).alias("path"),
        Q.route_of(F.col("method"), F.col("url")).alias("event_type"),
    )


def unrouted_requests(requests: DataFrame) -> DataFrame:
    """Requests that produce no event, with ``reason`` ``'method'`` or ``'path'``."""
    routed = distinct_requests(requests, "method", "url").where(Q.route_of(F.col("method"), F.col("url")).isNull())
    return routed.select(
        "request_id",
        "method",
        Q.url_path(F.col("url")).alias("path"),
        F.when(Q.known_path(F.col("url")), F.lit("method")).otherwise(F.lit("path")).alias("reason"),
    )


def catalogue_items(swords: DataFrame, hearts: DataFrame, guilds: DataFrame) -> DataFrame:
    """All three catalogues as one item table keyed by ``(event_type, id)``.

    Catalogue ids must be unique per catalogue, otherwise a lookup would
    multiply requests.
    """
    none_int = F.lit(None).cast("int")
    s = swords.select(
        F.lit("purchase_a_sword").alias("event_type"),
        "id",
        F.col("style").alias("label"),
        "Damage",
        "Speed",
        "Price",
        none_int.alias("health"),
    )
    h = hearts.select(
        F.lit("purchase_health").alias("event_type"),
        "id",
        F.col("size").alias("label"),
        none_int.alias("Damage"),
        none_int.alias("Speed"),
        "Price",
        "health",
    )
    g = guilds.select(
        F.lit("join_guild").alias("event_type"),
        "id",
        F.col("name").alias("label"),
        none_int.alias("Damage"),
        none_int.alias("Speed"),
        none_int.alias("Price"),
        none_int.alias("health"),
    )
    return s.unionByName(h).unionByName(g)


def _classified(requests: DataFrame, *keep: str) -> DataFrame:
    """Served requests with ``event_type``, the raw ``id_pair`` and the digit string."""
    base = distinct_requests(requests, "method", "url", *keep)
    routed = base.withColumn("event_type", Q.route_of(F.col("method"), F.col("url"))).where(
        F.col("event_type").isNotNull()
    )
    pair = Q.id_argument(F.col("url"))
    return routed.withColumn("id_pair", pair).withColumn("id_digits", Q.id_digits(F.col("id_pair")))


def served_requests(requests: DataFrame, items: DataFrame, *keep: str) -> DataFrame:
    """Served requests with their outcome and the event fields before headers are merged.

    Columns: ``request_id, event_type, outcome, id, id_text, label, Damage, Speed,
    Price, health, success`` plus any columns named in ``keep``.
    """
    c = _classified(requests, *keep)
    c = c.withColumn("id", F.when(F.col("event_type") != "default", Q.digits_as_int(F.col("id_digits"))))
    lookup = bounded_broadcast(items).select(
        F.col("event_type").alias("_item_type"),
        F.col("id").alias("_item_id"),
        F.col("label").alias("_label"),
        F.col("Damage").alias("_Damage"),
        F.col("Speed").alias("_Speed"),
        F.col("Price").alias("_Price"),
        F.col("health").alias("_health"),
    )
    joined = c.join(
        lookup,
        (F.col("event_type") == F.col("_item_type")) & (F.col("id").cast("bigint") == F.col("_item_id")),
        "left",
    )
    found = F.col("_item_id").isNotNull()
    outcome = (
        F.when(F.col("event_type") == "default", F.lit("ok"))
        .when(F.col("id_pair").isNull(), F.lit("missing"))
        .when(F.col("id_digits").isNull(), F.lit("invalid"))
        .when(found, F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    label = (
        F.when(F.col("event_type") == "default", F.lit(None).cast("string"))
        .when(found, F.col("_label"))
        .when(F.col("id_digits").isNotNull(), F.lit(LABEL_NOT_FOUND))
        .otherwise(F.lit(LABEL_MISSING))
    )
    return joined.select(
        "request_id",
        *keep,
        "event_type",
        outcome.alias("outcome"),
        "id",
        F.when(F.col("id_digits").isNotNull(), Q.digits_text(F.col("id_digits"))).alias("id_text"),
        label.alias("label"),
        F.col("_Damage").alias("Damage"),
        F.col("_Speed").alias("Speed"),
        F.col("_Price").alias("Price"),
        F.col("_health").alias("health"),
        F.when(F.col("event_type") != "default", found).alias("success"),
    )


def validate_item_id(requests: DataFrame, items: DataFrame) -> DataFrame:
    """``(request_id, event_type, outcome, id)`` for item-route requests."""
    return (
        served_requests(requests, items)
        .where(F.col("event_type") != "default")
        .select("request_id", "event_type", "outcome", "id")
    )


def build_item_events(served: DataFrame, event_type: str) -> DataFrame:
    """The typed event of one item route, before headers are merged."""
    label = ITEM_LABEL[event_type]
    attrs = ITEM_ATTRIBUTES[event_type]
    return served.where(F.col("event_type") == event_type).select(
        "request_id",
        "outcome",
        "id",
        F.col("label").alias(label),
        *attrs,
        "success",
    )


def merge_headers(requests: DataFrame) -> DataFrame:
    """``(request_id, name, value, clashes)`` for each header a served request merges into its event."""
    routed = distinct_requests(requests, "method", "url", "headers").where(
        Q.route_of(F.col("method"), F.col("url")).isNotNull()
    )
    routed = Q.with_merged_headers(routed.withColumn("event_type", Q.route_of(F.col("method"), F.col("url"))))
    h = routed.select("request_id", "event_type", F.explode(F.col("merged_headers")).alias("h"))
    clashes = (
        F.when(F.col("event_type") == "purchase_a_sword", F.col("h.name").isin("Damage", "Speed", "Price"))
        .when(F.col("event_type") == "purchase_health", F.col("h.name") == "Price")
        .otherwise(F.lit(False))
    )
    return h.select("request_id", F.col("h.name").alias("name"), F.col("h.value").alias("value"), clashes.alias("clashes"))


def json_quoted(c: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped), or null."""
    text = F.to_json(F.array(c))
    return F.substring(text, F.lit(2), F.length(text) - 2)


def _entry(key: str, value_json: Column) -> Column:
    """One ``"key":value`` fragment of an event, keyed for header precedence."""
    return F.struct(F.lit(key).alias("k"), F.concat(F.lit(json.dumps(key) + ":"), value_json).alias("j"))


def _number_or_null_text(c: Column) -> Column:
    """A number as JSON, or the string ``"NULL"`` the service writes in its place."""
    return F.coalesce(c.cast("string"), F.lit(json.dumps(LABEL_MISSING)))


def event_fields(served: DataFrame) -> Column:
    """The event of a served request as ``"key":value`` fragments, before headers are merged."""
    et = F.col("event_type")
    default = F.array(_entry("event_type", json_quoted(et)))

    def item(event_type: str) -> Column:
        entries = [
            _entry("event_type", json_quoted(et)),
            _entry(ITEM_LABEL[event_type], F.coalesce(json_quoted(F.col("label")), F.lit(json.dumps(LABEL_MISSING)))),
            _entry("id", _number_or_null_text(F.col("id"))),
        ]
        entries += [_entry(a, _number_or_null_text(F.col(a))) for a in ITEM_ATTRIBUTES[event_type]]
        entries.append(_entry("success", F.when(F.col("success"), F.lit("true")).otherwise(F.lit("false"))))
        return F.array(*entries)

    return (
        F.when(et == "purchase_a_sword", item("purchase_a_sword"))
        .when(et == "purchase_health", item("purchase_health"))
        .when(et == "join_guild", item("join_guild"))
        .otherwise(default)
    )


def event_json(fields: Column, merged: Column, headers_win: bool = True) -> Column:
    """The event's JSON text: the fields, then every merged header as a string.

    ``merged`` is the column ``with_merged_headers`` adds.  By default a header
    whose canonical name equals an event key replaces that key's value, as the
    service does; with ``headers_win=False`` the event's own field is kept and
    the clashing header is left out.
    """
    names = F.transform(merged, lambda h: h["name"])
    keys = F.transform(fields, lambda e: e["k"])
    if headers_win:
        fields = F.filter(fields, lambda e: ~F.array_contains(names, e["k"]))
    else:
        merged = F.filter(merged, lambda h: ~F.array_contains(keys, h["name"]))
    kept = F.transform(fields, lambda e: e["j"])
    from_headers = F.transform(
        merged, lambda h: F.concat(json_quoted(h["name"]), F.lit(":"), json_quoted(h["value"]))
    )
    return F.concat(F.lit("{"), F.array_join(F.concat(kept, from_headers), ","), F.lit("}"))


def enrich(requests: DataFrame, items: DataFrame, headers_win: bool = True) -> DataFrame:
    """``(request_id, ts, event_type, event)``: one JSON event per served request."""
    served = Q.with_merged_headers(served_requests(requests, items, "ts", "headers"))
    return served.select(
        "request_id",
        "ts",
        "event_type",
        event_json(event_fields(served), F.col("merged_headers"), headers_win).alias("event"),
    )


def build_default_events(requests: DataFrame) -> DataFrame:
    """``(request_id, event)`` for served requests to ``/``, headers merged in."""
    base = distinct_requests(requests, "method", "url", "headers")
    routed = Q.with_merged_headers(base.where(Q.route_of(F.col("method"), F.col("url")) == "default"))
    fields = F.array(_entry("event_type", F.lit(json.dumps("default"))))
    return routed.select("request_id", event_json(fields, F.col("merged_headers")).alias("event"))


def reply_text(served: DataFrame) -> DataFrame:
    """``(request_id, event_type, outcome, reply)``: the text the service answers with."""
    et, outcome = F.col("event_type"), F.col("outcome")
    reply = F.lit(None).cast("string")
    for (t, o), template in REPLY_TEMPLATES.items():
        if "%s" in template:
            arg = F.col("id_text") if o == "not_found" else F.col("label")
            text = F.format_string(template, arg)
        else:
            text = F.lit(template)
        reply = F.when((et == t) & (outcome == o), text).otherwise(reply)
    return served.select("request_id", "event_type", "outcome", reply.alias("reply"))


def request_outcome_counts(served: DataFrame) -> DataFrame:
    """``(event_type, outcome, requests)`` over served requests."""
    return served.groupBy("event_type", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def unknown_item_requests(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Well-formed ids with no catalogue row: ``(event_type, id, requests, hosts)``.

    ``hosts`` counts distinct ``Host`` values (last Host header, ASCII letters
    lower-cased); requests without one add no host.
    """
    served = Q.with_merged_headers(served_requests(requests, items, "headers").where(F.col("outcome") == "not_found"))
    host = ascii_lower(Q.header_value(F.col("merged_headers"), "Host"))
    return (
        served.select("event_type", "id", host.alias("host"))
        .groupBy("event_type", "id")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("hosts"))
    )


# The same results stated in plain SQL (DuckDB dialect, tables as views under their names) for the
# request jobs above; the tests compare the Spark jobs with them.
_ROUTED_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, method, url FROM request_log),
routed AS (
  SELECT request_id, method, url, split_part(url, '?', 1) AS path,
         CASE WHEN method IN ('GET', 'HEAD') THEN
           CASE url_decode(split_part(url, '?', 1))
             WHEN '/' THEN 'default'
             WHEN '/purchase_a_sword' THEN 'purchase_a_sword'
             WHEN '/purchase_health' THEN 'purchase_health'
             WHEN '/join_guild' THEN 'join_guild'
           END
         END AS event_type
  FROM r)
"""

ROUTE_REQUESTS_SQL = _ROUTED_SQL + "SELECT request_id, method, path, event_type FROM routed"

UNROUTED_REQUESTS_SQL = (
    _ROUTED_SQL
    + """SELECT request_id, method, path,
       CASE WHEN url_decode(path) IN ('/', '/purchase_a_sword', '/purchase_health', '/join_guild')
            THEN 'method' ELSE 'path' END AS reason
FROM routed WHERE event_type IS NULL"""
)

_VALIDATED_SQL = (
    _ROUTED_SQL
    + """,
q AS (SELECT *, CASE WHEN strpos(url, '?') > 0 THEN substr(url, strpos(url, '?') + 1) END AS qs
      FROM routed WHERE event_type IN ('purchase_a_sword', 'purchase_health', 'join_guild')),
p AS (SELECT *, list_filter(string_split(qs, '&'), lambda x: x = 'id' OR starts_with(x, 'id='))[1] AS id_pair FROM q),
v AS (SELECT *, url_decode(replace(substr(id_pair, 4), '+', ' ')) AS val FROM p),
d AS (SELECT *, CASE WHEN starts_with(id_pair, 'id=') AND regexp_full_match(val, '[0-9]+') THEN val END AS digits FROM v),
n AS (SELECT *, coalesce(nullif(ltrim(digits, '0'), ''), '0') AS stripped FROM d),
i AS (SELECT *, CASE WHEN digits IS NOT NULL AND length(stripped) <= 10
                      AND TRY_CAST(stripped AS BIGINT) <= 2147483647
                     THEN TRY_CAST(stripped AS INTEGER) END AS id FROM n),
cat AS (SELECT 'purchase_a_sword' AS event_type, id FROM sword_catalogue
        UNION ALL SELECT 'purchase_health', id FROM heart_catalogue
        UNION ALL SELECT 'join_guild', id FROM guild_catalogue),
validated AS (
  SELECT i.request_id, i.event_type, i.id,
         CASE WHEN i.id_pair IS NULL THEN 'missing'
              WHEN i.digits IS NULL THEN 'invalid'
              WHEN cat.id IS NOT NULL THEN 'ok'
              ELSE 'not_found' END AS outcome
  FROM i LEFT JOIN cat ON i.event_type = cat.event_type AND i.id = cat.id)
"""
)

VALIDATE_ITEM_ID_SQL = _VALIDATED_SQL + "SELECT request_id, event_type, outcome, id FROM validated"

REQUEST_OUTCOME_COUNTS_SQL = (
    _VALIDATED_SQL
    + """SELECT event_type, outcome, count(*) AS requests FROM validated GROUP BY ALL
UNION ALL
SELECT 'default', 'ok', count(*) FROM routed WHERE event_type = 'default' HAVING count(*) > 0"""
)
