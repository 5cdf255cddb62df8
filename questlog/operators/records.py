"""Event-log records: classification, typed extraction, rejected records.

``classify_records`` adds the parse and the landing target to each record in one
projection; the other functions select from it.  Everything is a narrow
transformation (no shuffle), so it works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.functions import records as R
from questlog.functions.times import utc_text

# Columns every landed table starts with.  ``User-Agent`` keeps the header's spelling.
LANDED_HEAD = ("raw_event", "timestamp", "Accept", "Host", "User-Agent", "event_type")

# Request headers every event carries, as the service merged them in.
STANDARD_HEADERS = ("Accept", "Host", "User-Agent")

# Typed fields of each event type, in landed column order, with their SQL types.
TYPED_FIELDS = {
    "default": (),
    "purchase_a_sword": (
        ("id", "int"),
        ("style", "string"),
        ("Damage", "int"),
        ("Speed", "int"),
        ("Price", "int"),
        ("success", "boolean"),
    ),
    "purchase_health": (
        ("id", "int"),
        ("size", "string"),
        ("health", "int"),
        ("Price", "int"),
        ("success", "boolean"),
    ),
    "join_guild": (("id", "int"), ("guild_name", "string"), ("success", "boolean")),
}

# The label field of each item event type.
LABEL_FIELD = {"purchase_a_sword": "style", "purchase_health": "size", "join_guild": "guild_name"}


def select_where(df: DataFrame, keep: Column, *cols: Column, carry: tuple = ()) -> DataFrame:
    """Rows where ``keep`` holds, projected to ``carry`` and ``cols``, in one generator.

    A ``where`` over a parsed column is pushed below the projection by the
    optimizer, so the record would be parsed once for the test and again for
    the fields.  Testing and projecting inside one ``inline`` evaluates the
    parse once per record, and the fields only of rows that are kept.  ``carry``
    columns travel beside the generator, where unused ones are pruned down to the
    scan.
    """
    return df.select(*carry, F.inline(F.when(keep, F.array(F.struct(*cols)))))


def candidates(log: DataFrame, types) -> DataFrame:
    """Records that may be typed as one of ``types``; the others skip the parse.

    Exact: every record typed as one of ``types`` is kept (see
    ``may_be_typed_as``); callers still classify what is kept.
    """
    return log.where(R.may_be_typed_as(F.col("value"), types))


def payload_keys(target: str) -> tuple:
    """The payload keys that one landing output needs."""
    if target == R.REJECTED:
        return ("event_type",)
    return ("event_type", *STANDARD_HEADERS, *[name for name, _ in TYPED_FIELDS[target]])


def classify_records(log: DataFrame, keys=R.PAYLOAD_KEYS) -> DataFrame:
    """Add ``raw_event``, ``payload``, ``reason``, ``event_type`` and ``target``.

    ``payload`` holds the given keys, of which ``event_type`` must be one; the
    optimizer does not drop unused ones by itself.
    ``reason`` is null for typed records; ``event_type`` is null for rejected
    ones; ``target`` is the event type or ``'rejected'``.
    """
    text = F.col("value").cast("string")
    staged = log.withColumn("_text", text).withColumn("payload", R.parse_payload(F.col("_text"), keys))
    reason = R.rejection_reason(F.col("value"), F.col("_text"), F.col("payload"))
    return (
        staged.withColumn("reason", reason)
        .withColumn(
            "event_type",
            F.when(F.col("reason").isNull(), F.variant_get(F.col("payload.event_type"), "$", "string")),
        )
        .withColumn("target", F.coalesce(F.col("event_type"), F.lit(R.REJECTED)))
        .withColumn("raw_event", R.value_text(F.col("value")))
        .drop("_text")
    )


def record_text(value: Column) -> Column:
    """Record bytes as UTF-8 text with invalid bytes replaced."""
    return R.value_text(value)


def payload_field(name: str) -> Column:
    return F.col("payload")[name]


def typed_column(name: str, sql_type: str) -> Column:
    v = payload_field(name)
    if sql_type == "int":
        return R.json_int(v)
    if sql_type == "bigint":
        return R.json_bigint(v)
    if sql_type == "boolean":
        return R.json_boolean(v)
    return R.json_text(v)


def landed_rows(classified: DataFrame, event_type: str) -> DataFrame:
    """The landed table of one event type, with the landed column names."""
    head = [
        F.col("raw_event"),
        utc_text(F.col("timestamp")).alias("timestamp"),
        R.json_text(payload_field("Accept")).alias("Accept"),
        R.json_text(payload_field("Host")).alias("Host"),
        R.json_text(payload_field("User-Agent")).alias("User-Agent"),
        F.col("event_type"),
    ]
    typed = [typed_column(name, t).alias(name) for name, t in TYPED_FIELDS[event_type]]
    return select_where(classified, F.coalesce(F.col("event_type") == event_type, F.lit(False)), *head, *typed)


def header_values(log: DataFrame, headers=STANDARD_HEADERS) -> DataFrame:
    """``(timestamp, host, header, value)``: one row per typed record and string-valued header.

    ``host`` is the player as ``typed_events`` names it; headers that are
    absent or not JSON strings give no row.
    """
    pairs = F.array(*[F.struct(F.lit(h).alias("header"), R.json_string(payload_field(h)).alias("value")) for h in headers])
    rows = select_where(
        classify_records(log),
        F.col("reason").isNull(),
        R.ascii_lower(R.json_string(payload_field("Host"))).alias("host"),
        pairs.alias("pairs"),
        carry=(F.col("timestamp"),),
    )
    return rows.select("timestamp", "host", F.inline(F.filter("pairs", lambda p: p["value"].isNotNull())))


def item_outcomes_by_header(log: DataFrame, header: str = "User-Agent") -> DataFrame:
    """``(event_type, value, succeeded)`` for item events, ``value`` the string of ``header`` or null."""
    c = classify_records(candidates(log, R.ITEM_TYPES))
    return select_where(
        c,
        F.col("reason").isNull() & F.col("event_type").isin(*R.ITEM_TYPES),
        F.col("event_type"),
        R.json_string(payload_field(header)).alias("value"),
        R.json_true(payload_field("success")).alias("succeeded"),
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Records that reach no typed table, with the reason and the record time."""
    rows = select_where(
        classified,
        F.col("reason").isNotNull(),
        F.col("reason"),
        carry=(F.col("partition"), F.col("offset"), F.col("timestamp"), R.value_text(F.col("value")).alias("raw_event")),
    )
    return rows.select("partition", "offset", "reason", "raw_event", "timestamp")


def route_log_records(log: DataFrame) -> DataFrame:
    """Each record's event type as the four type filters see it, or null."""
    return classify_records(log).select("partition", "offset", "event_type")


def replay_raw_log(log: DataFrame) -> DataFrame:
    """Every record as text with its record time, as a console consumer prints the topic."""
    return log.select("partition", "offset", R.value_text(F.col("value")).alias("raw_event"), "timestamp")


def as_output(landed: DataFrame) -> DataFrame:
    """A landed table with ``User-Agent`` renamed to ``User_Agent`` for result sets."""
    return landed.withColumnRenamed("User-Agent", "User_Agent")


def typed_events(log: DataFrame, types=None, fields=None) -> DataFrame:
    """Typed records with the fields analytics use, one row per record.

    With ``fields``, only those payload fields are taken from the JSON; the
    optimizer does not prune them by itself.

    With ``types``, only records of those event types are returned, and
    records that cannot be of those types are dropped before the JSON parse.

    ``host`` is the ``Host`` string with ASCII letters lower-cased (null when the
    key is absent or not a string); numbers are JSON integers up to 64 bits;
    ``succeeded`` is true exactly when ``success`` is JSON true; ``label`` is
    the label field of the record's own type.
    """
    keep = F.col("reason").isNull()
    if types:
        log = candidates(log, types)
        keep = keep & F.col("event_type").isin(*types)
    c = classify_records(log)
    label = (
        F.when(F.col("event_type") == "purchase_a_sword", R.json_string(payload_field("style")))
        .when(F.col("event_type") == "purchase_health", R.json_string(payload_field("size")))
        .when(F.col("event_type") == "join_guild", R.json_string(payload_field("guild_name")))
    )
    payload = {
        "host": R.ascii_lower(R.json_string(payload_field("Host"))),
        "id": R.json_bigint(payload_field("id")),
        "label": label,
        "guild_name": R.json_string(payload_field("guild_name")),
        "price": R.json_bigint(payload_field("Price")),
        "speed": R.json_bigint(payload_field("Speed")),
        "health": R.json_bigint(payload_field("health")),
        "succeeded": R.json_true(payload_field("success")),
    }
    return select_where(
        c,
        keep,
        F.col("event_type"),
        *[payload[name].alias(name) for name in (payload if fields is None else fields)],
        carry=(F.col("partition"), F.col("offset"), F.col("timestamp"), R.value_text(F.col("value")).alias("raw_event")),
    )
