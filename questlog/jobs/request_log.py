"""Jobs that read the request log (and the catalogues) and write nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questlog.operators import requests as Q
from questlog.sources.tables import catalogues, request_log


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.catalogue_items(*catalogues(spark, data_dir))


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event type each request routes to, or null."""
    return Q.route_requests(request_log(spark, data_dir))


def unrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that produce no event, and why."""
    return Q.unrouted_requests(request_log(spark, data_dir))


def validate_item_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and integer id of each item-route request."""
    return Q.validate_item_id(request_log(spark, data_dir), _items(spark, data_dir))


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.served_requests(request_log(spark, data_dir), _items(spark, data_dir))


def build_sword_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sword purchase events, before headers are merged."""
    return Q.build_item_events(_served(spark, data_dir), "purchase_a_sword")


def build_health_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed health purchase events, before headers are merged."""
    return Q.build_item_events(_served(spark, data_dir), "purchase_health")


def build_guild_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed guild join events, before headers are merged."""
    return Q.build_item_events(_served(spark, data_dir), "join_guild")


def build_default_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default events with headers merged in."""
    return Q.build_default_events(request_log(spark, data_dir))


def merge_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headers each served request merges into its event."""
    return Q.merge_headers(request_log(spark, data_dir))


def request_reply_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply text the service returns for each served request."""
    return Q.reply_text(_served(spark, data_dir))


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served requests per event type and outcome."""
    return Q.request_outcome_counts(_served(spark, data_dir))


def unknown_item_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed ids that match no catalogue row."""
    return Q.unknown_item_requests(request_log(spark, data_dir), _items(spark, data_dir))
