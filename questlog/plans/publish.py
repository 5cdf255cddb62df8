"""Serving tables: landed rows expanded into one column per JSON key, in the catalog.

Each event type gets an external Parquet table named after it in a target
database.  Its columns come from the keys found in *all* landed raw events of
the type, not from the first rows:

* ``ordinal_position`` ranks the keys, plus ``timestamp`` for the record time,
  in ASCII byte order;
* ``column_name`` is the key with ASCII letters lower-cased; when several keys
  share a name, the record time and then the keys in ASCII order keep it and
  the others get ``_2``, ``_3``;
* ``data_type`` is fixed for the declared fields (``bigint`` for id, Damage,
  Speed, Price, health; ``boolean`` for success; ``string`` for event_type and
  the record time).  Any other key is ``bigint`` when every value apart from
  null and the string ``'NULL'`` is a JSON integer (and one exists),
  ``boolean`` likewise, else ``string``.

Inference is one pass that counts the kinds of values of every key, for all types
at once.  Only that profile -- one row per key -- reaches the driver, where the
column list is built.

Publishing creates a missing table from a query at its own location, or replaces
an existing table's rows.  When its columns are no longer the ones the records
need -- a new key, another type or another order -- the rows go to a new location
and the table is registered anew there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

from questlog.functions import records as J
from questlog.functions.records import EVENT_TYPES
from questlog.operators.records import LANDED_HEAD, TYPED_FIELDS

RECORD_TIME = "timestamp"
# Types of the fields the service always writes with the same JSON type.
DECLARED_TYPES = {
    "id": "bigint",
    "Damage": "bigint",
    "Speed": "bigint",
    "Price": "bigint",
    "health": "bigint",
    "success": "boolean",
    "event_type": "string",
}


@dataclass(frozen=True)
class ServingColumn:
    event_type: str
    json_key: str
    column_name: str
    ordinal_position: int
    data_type: str
    is_record_time: bool = False


def declared_keys(event_type: str) -> list[str]:
    """Keys every serving table of the type lists, even without records."""
    head = [k for k in LANDED_HEAD if k not in ("raw_event", RECORD_TIME)]
    return head + [name for name, _ in TYPED_FIELDS[event_type]]


def _ascii_lower(s: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def _utf8_order(s: str) -> bytes:
    return s.encode("utf-8")


def column_plan(event_type: str, profile: dict[str, tuple[int, int, int]]) -> list[ServingColumn]:
    """The serving columns of one type from its key profile ``{key: (ints, booleans, others)}``."""
    keys = set(profile) | set(declared_keys(event_type))
    entries = [(RECORD_TIME, True)] + [(k, False) for k in keys]
    ordered = sorted(entries, key=lambda e: (_utf8_order(e[0]), not e[1]))

    def data_type(key: str) -> str:
        if key in DECLARED_TYPES:
            return DECLARED_TYPES[key]
        ints, bools, others = profile.get(key, (0, 0, 0))
        if others == 0 and ints > 0 and bools == 0:
            return "bigint"
        if others == 0 and bools > 0 and ints == 0:
            return "boolean"
        return "string"

    # Names: the record time first, then keys in ASCII order, claim a lower-cased name.
    naming_order = [(RECORD_TIME, True)] + sorted(((k, False) for k in keys), key=lambda e: _utf8_order(e[0]))
    taken: set[str] = set()
    names: dict[tuple[str, bool], str] = {}
    for key, is_time in naming_order:
        base = _ascii_lower(key)
        name, n = base, 1
        while name in taken:
            n += 1
            name = f"{base}_{n}"
        taken.add(name)
        names[(key, is_time)] = name
    return [
        ServingColumn(
            event_type,
            key,
            names[(key, is_time)],
            pos,
            "string" if is_time else data_type(key),
            is_time,
        )
        for pos, (key, is_time) in enumerate(ordered, start=1)
    ]


def _value_kind(v: Column, t: Column) -> Column:
    """0 for a null or ``'NULL'``, 1 for an integer, 2 for a boolean, 3 for others; ``t`` is the type of ``v``."""
    is_null_text = (t == "STRING") & (F.variant_get(v, "$", "string") == "NULL")
    return (
        F.when(v.isNull() | (t == "VOID") | is_null_text, F.lit(0))
        .when(t == "BIGINT", F.lit(1))
        .when(t == "BOOLEAN", F.lit(2))
        .otherwise(F.lit(3))
    )


def _keyed_struct(raw: Column, keys: list[str]) -> Column:
    """Parse ``raw`` into a struct with one variant per key, fields renamed ``k0, k1, ...``.

    Parsing by key name is exact (``Host`` and ``host`` are different keys);
    the positional rename keeps such keys apart in later expressions.
    """
    parse_schema = StructType([StructField(k, VariantType()) for k in keys])
    positional = StructType([StructField(f"k{i}", VariantType()) for i in range(len(keys))])
    parsed = F.from_json(raw, parse_schema, {"mode": "PERMISSIVE"})
    return parsed.cast(positional)


def _last_of_each_key(parsed: Column) -> Column:
    """A parsed JSON object's entries without those that a later one of the same key replaces."""
    entries, keys = F.map_entries(parsed), F.map_keys(parsed)
    later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(repeated, F.filter(entries, lambda e, i: ~later(e, i))).otherwise(entries)


def _kinds(raw: DataFrame) -> DataFrame:
    """``(event_type, k, kind)``: each key ``k`` of each raw event, and the kind of its value."""
    parsed = raw.select("event_type", F.from_json("raw_event", MapType(StringType(), VariantType())).alias("parsed"))
    rows = parsed.select("event_type", F.explode(_last_of_each_key(F.col("parsed"))).alias("e"))
    # The type has a column of its own, so that it is worked out once for each value.
    typed = rows.select("event_type", "e", F.schema_of_variant("e.value").alias("type"))
    return typed.select("event_type", F.col("e.key").alias("k"), _value_kind(F.col("e.value"), F.col("type")).alias("kind"))


def key_profiles(landed: dict[str, DataFrame]) -> dict[str, dict[str, tuple[int, int, int]]]:
    """``{event_type: {key: (ints, booleans, others)}}`` over all landed raw events.

    Each key of a record is a row, so one grouped pass takes any number of keys.
    """
    profiles: dict[str, dict[str, tuple[int, int, int]]] = {t: {} for t in landed}
    parts = [df.select(F.lit(t).alias("event_type"), "raw_event") for t, df in landed.items()]
    kinds = _kinds(reduce(DataFrame.unionByName, parts))
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(f"n{kind}") for kind in (1, 2, 3)]
    for row in kinds.groupBy("event_type", "k").agg(*counts).collect():
        profiles[row["event_type"]][row["k"]] = (row["n1"], row["n2"], row["n3"])
    return profiles


def infer_serving_schema(landed: dict[str, DataFrame]) -> dict[str, list[ServingColumn]]:
    profiles = key_profiles(landed)
    return {t: column_plan(t, profiles[t]) for t in landed}


def schema_frame(spark: SparkSession, plans: dict[str, list[ServingColumn]]) -> DataFrame:
    """The inferred columns as ``(event_type, json_key, column_name, ordinal_position, data_type)``."""
    rows = [
        (c.event_type, c.json_key, c.column_name, c.ordinal_position, c.data_type)
        for cols in plans.values()
        for c in cols
    ]
    return spark.createDataFrame(
        rows, "event_type string, json_key string, column_name string, ordinal_position int, data_type string"
    )


def serving_frame(landed: DataFrame, columns: list[ServingColumn]) -> DataFrame:
    """Expand landed rows into the serving columns, in ordinal order."""
    keys = [c.json_key for c in columns if not c.is_record_time]
    parsed = landed.select(RECORD_TIME, _keyed_struct(F.col("raw_event"), keys).alias("p"))
    index = {k: i for i, k in enumerate(keys)}
    out = []
    for c in columns:
        if c.is_record_time:
            out.append(F.col(RECORD_TIME).alias(c.column_name))
            continue
        v = F.col(f"p.k{index[c.json_key]}")
        if c.data_type == "bigint":
            expr = J.json_bigint(v)
        elif c.data_type == "boolean":
            expr = J.json_boolean(v)
        else:
            expr = J.json_text(v)
        out.append(expr.alias(c.column_name))
    return parsed.select(*out)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(database, table))


def create_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str) -> None:
    """Create an external Parquet table at ``location`` from a query over ``df``."""
    if table_exists(spark, database, table):
        raise ValueError(f"table {database}.{table} exists already")
    view = f"questlog_publish_{uuid.uuid4().hex[:10]}"
    session = df.sparkSession
    df.createOrReplaceTempView(view)
    try:
        session.sql(f"CREATE TABLE {qualified(database, table)} USING parquet LOCATION '{location}' AS SELECT * FROM {view}")
    finally:
        session.catalog.dropTempView(view)


def _table_columns(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    schema = spark.table(qualified(database, table)).schema
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def register_table(spark: SparkSession, database: str, table: str, schema: StructType, location: str) -> None:
    """Point the catalog entry of an external Parquet table at ``location``, whose files may lie in subfolders."""
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    spark.sql(
        f"CREATE TABLE {qualified(database, table)} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'"
    )


def replace_rows(spark: SparkSession, df: DataFrame, database: str, table: str) -> None:
    """Replace an existing table's rows and, where they differ, its columns."""
    if list(_table_columns(spark, database, table).items()) != [(f.name, f.dataType.simpleString()) for f in df.schema.fields]:
        location = f"{table_location(spark, database, table).rstrip('/')}-{uuid.uuid4().hex[:10]}"
        df.write.parquet(location)
        register_table(spark, database, table, df.schema, location)
        return
    view = f"questlog_publish_{uuid.uuid4().hex[:10]}"
    session = df.sparkSession
    df.createOrReplaceTempView(view)
    try:
        session.sql(f"INSERT OVERWRITE TABLE {qualified(database, table)} BY NAME SELECT * FROM {view}")
    finally:
        session.catalog.dropTempView(view)


def publish(
    spark: SparkSession,
    landed: dict[str, DataFrame],
    database: str,
    location_root: str,
    mode: str = "create_or_replace",
) -> dict[str, list[ServingColumn]]:
    """Create or refresh the serving tables of ``landed`` in ``database``.

    ``mode`` is ``create`` (fail when a table exists), ``replace`` (fail when
    one is missing) or ``create_or_replace``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    plans = infer_serving_schema(landed)
    for t, df in landed.items():
        serving = serving_frame(df, plans[t])
        exists = table_exists(spark, database, t)
        if exists and mode == "create":
            raise ValueError(f"table {database}.{t} exists already")
        if not exists and mode == "replace":
            raise ValueError(f"table {database}.{t} does not exist")
        if exists:
            replace_rows(spark, serving, database, t)
        else:
            create_table(spark, serving, database, t, f"{location_root.rstrip('/')}/{t}")
    return plans


def reattach(spark: SparkSession, database: str, locations: dict[str, str]) -> None:
    """Register existing table folders in ``database`` without writing any file.

    Files may lie in subfolders and hold different columns, as the streaming
    refresh leaves them; the table has the columns of all of them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    for t, loc in locations.items():
        spark.sql(
            f"CREATE TABLE {qualified(database, t)} USING parquet "
            f"OPTIONS (recursiveFileLookup 'true', mergeSchema 'true') LOCATION '{loc}'"
        )


def table_location(spark: SparkSession, database: str, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{database}.{table} has no location")


def table_counts(spark: SparkSession, database: str, tables=EVENT_TYPES) -> DataFrame:
    """``(table_name, row_count, column_count)`` for published tables."""
    parts = []
    for t in tables:
        df = spark.table(qualified(database, t))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_fill(spark: SparkSession, database: str, tables=EVENT_TYPES) -> DataFrame:
    """``(table_name, column_name, ordinal_position, data_type, row_count, filled)`` for published tables.

    ``filled`` counts the rows that hold a value other than null and the text
    ``null``.  All columns of a table are counted in one pass that sends one row
    of counts from each task.
    """
    parts = []
    for t in tables:
        df = spark.table(qualified(database, t))
        columns = [(t, f.name, i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, 1)]
        listed = spark.createDataFrame(columns, "table_name string, column_name string, ordinal_position int, data_type string")
        filled = [F.count(F.nullif(F.col(_quote(f.name)), F.lit("null")) if f.dataType == StringType() else F.col(_quote(f.name))) for f in df.schema.fields]
        counted = df.agg(F.count("*").alias("row_count"), F.array(*filled).alias("filled"))
        parts.append(listed.join(F.broadcast(counted)).select(*listed.columns, "row_count", F.get("filled", F.col("ordinal_position") - 1).alias("filled")))
    return reduce(DataFrame.unionByName, parts)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of ``database``, temporary views left out."""
    return (
        spark.sql(f"SHOW TABLES IN {_quote(database)}")
        .where(~F.col("isTemporary"))
        .select(F.col("tableName").alias("table_name"))
    )


def list_columns(spark: SparkSession, database: str, tables=EVENT_TYPES) -> DataFrame:
    """``(table_name, column_name, ordinal_position, data_type, is_nullable)`` from the catalog."""
    rows = []
    for t in tables:
        for pos, c in enumerate(spark.catalog.listColumns(qualified(database, t)), start=1):
            rows.append((t, c.name, pos, c.dataType, "YES" if c.nullable else "NO"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal_position int, data_type string, is_nullable string"
    )
