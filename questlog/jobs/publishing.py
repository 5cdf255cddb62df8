"""Publishing jobs: land the event log, then build and query catalog serving tables.

Each run lands the log into its own folder, publishes into a database of its
own (``questlog_<id>``) and returns a DataFrame over the catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.functions.records import EVENT_TYPES
from questlog.plans import landing as L
from questlog.plans import publish as P
from questlog.sources.tables import event_log
from questlog.sources.workspace import run_folder, unique_name

# The analysts' questions over the published tables, as they were asked in SQL.
ANALYST_SQL = {
    "list_tables": "SHOW TABLES",
    "count_guild_ids": "SELECT count(id) AS num_ids FROM join_guild",
    "count_sword_ids": "SELECT count(id) AS num_ids FROM purchase_a_sword",
    "count_health_ids": "SELECT count(id) AS num_ids FROM purchase_health",
    "ids_per_guild": "SELECT guild_name, count(id) AS num_ids FROM join_guild GROUP BY guild_name",
    "avg_speed_by_price": "SELECT price, avg(speed) AS avg_speed FROM purchase_a_sword GROUP BY price",
    "avg_health_by_id": "SELECT id, avg(health) AS avg_health FROM purchase_health GROUP BY id",
}


def landed_tables(spark: SparkSession, data_dir: str, run: str, types=EVENT_TYPES) -> dict[str, DataFrame]:
    """Land the whole event log under ``run`` and return the typed tables of ``types``."""
    root = f"{run}/landed"
    L.backfill(event_log(spark, data_dir), root, targets=types)
    return {t: L.read_landed(spark, root, t) for t in types}


def published(spark: SparkSession, data_dir: str, job: str, types=EVENT_TYPES) -> tuple[str, str]:
    """Land and publish the serving tables of ``types``; returns ``(database, run folder)``."""
    run = run_folder(spark, job)
    database = unique_name("questlog")
    P.publish(spark, landed_tables(spark, data_dir, run, types), database, f"{run}/serving")
    return database, run


def infer_serving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving columns inferred from all landed raw events of each type."""
    run = run_folder(spark, "infer")
    plans = P.infer_serving_schema(landed_tables(spark, data_dir, run))
    return P.schema_frame(spark, plans)


def expand_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed table expanded into its inferred columns; one JSON row per landed record.

    Columns: ``event_type`` and ``row``, the record's serving columns as a JSON
    object (null columns left out).
    """
    run = run_folder(spark, "expand")
    landed = landed_tables(spark, data_dir, run)
    plans = P.infer_serving_schema(landed)
    parts = [
        P.serving_frame(landed[t], plans[t]).select(
            F.lit(t).alias("event_type"), F.to_json(F.struct("*")).alias("row")
        )
        for t in EVENT_TYPES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or refresh the four serving tables; rows and columns per table."""
    run = run_folder(spark, "publish")
    database = unique_name("questlog")
    landed = landed_tables(spark, data_dir, run)
    P.publish(spark, landed, database, f"{run}/serving")
    return P.table_counts(spark, database)


def publish_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four serving tables in an empty database; rows and columns per table."""
    run = run_folder(spark, "publish-create")
    database = unique_name("questlog")
    P.publish(spark, landed_tables(spark, data_dir, run), database, f"{run}/serving", mode="create")
    return P.table_counts(spark, database)


def reattach_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then register the table folders again in an empty database without writing files."""
    database, _ = published(spark, data_dir, "reattach")
    locations = {t: P.table_location(spark, database, t) for t in EVENT_TYPES}
    fresh = unique_name("questlog")
    P.reattach(spark, fresh, locations)
    return P.table_counts(spark, fresh)


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables in the serving database after publishing."""
    database, _ = published(spark, data_dir, "list-tables")
    return P.list_tables(spark, database)


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each serving table after publishing."""
    database, _ = published(spark, data_dir, "list-columns")
    return P.list_columns(spark, database)


def scan_guild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole published guild table, declared columns only."""
    database, _ = published(spark, data_dir, "scan-guild", types=("join_guild",))
    t = spark.table(P.qualified(database, "join_guild"))
    return t.select(
        "accept",
        "host",
        F.col("`user-agent`").alias("user_agent"),
        "event_type",
        "guild_name",
        "id",
        "success",
        "timestamp",
    )


def run_sql(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Run one SQL statement with ``database`` as the current database."""
    spark.catalog.setCurrentDatabase(database)
    return spark.sql(statement)


def sql_over_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysts' SQL questions over the published tables.

    Columns: ``statement`` (its name in ``ANALYST_SQL``) and ``row``, each
    result row as a JSON object.
    """
    database, _ = published(spark, data_dir, "sql")
    current = spark.catalog.currentDatabase()
    try:
        parts = [
            run_sql(spark, database, sql).select(F.lit(name).alias("statement"), F.to_json(F.struct("*")).alias("row"))
            for name, sql in ANALYST_SQL.items()
        ]
    finally:
        spark.catalog.setCurrentDatabase(current)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
