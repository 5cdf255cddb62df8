"""Jobs that read the event log and answer a question; only the membership merge writes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.operators import analytics as A
from questlog.operators import baselines, concurrency, forecasts, paths
from questlog.operators import players as P
from questlog.operators import records as R
from questlog.operators import sales
from questlog.operators.requests import catalogue_items
from questlog.plans import audiences, history
from questlog.plans.membership import membership, merge_increment
from questlog.sources.tables import catalogues, event_log
from questlog.sources.workspace import run_folder


def _typed(spark: SparkSession, data_dir: str, types: tuple[str, ...] | None, *fields: str) -> DataFrame:
    """Typed events with the payload ``fields`` that a question needs, of ``types`` only when given."""
    return R.typed_events(event_log(spark, data_dir), types, fields)


GUILD = ("join_guild",)
SWORD = ("purchase_a_sword",)
HEALTH = ("purchase_health",)
PURCHASES = ("purchase_a_sword", "purchase_health")
ITEMS = ("purchase_a_sword", "purchase_health", "join_guild")
# Payload fields that tell who joined which guild.
JOIN_FIELDS = ("host", "id", "guild_name", "succeeded")


def _landed(spark: SparkSession, data_dir: str, event_type: str) -> DataFrame:
    log = R.candidates(event_log(spark, data_dir), [event_type])
    return R.as_output(R.landed_rows(R.classify_records(log), event_type))


def count_guild_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guild join events that carry an integer id."""
    return A.count_ids(_typed(spark, data_dir, GUILD, "id"), "join_guild")


def count_sword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sword purchase events that carry an integer id."""
    return A.count_ids(_typed(spark, data_dir, SWORD, "id"), "purchase_a_sword")


def count_health_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health purchase events that carry an integer id."""
    return A.count_ids(_typed(spark, data_dir, HEALTH, "id"), "purchase_health")


def ids_per_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guild join events carrying an id, per guild name."""
    return A.ids_per_guild(_typed(spark, data_dir, GUILD, "id", "guild_name"))


def avg_speed_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sword speed per recorded purchase price."""
    return A.avg_speed_by_price(_typed(spark, data_dir, SWORD, "price", "speed"))


def avg_health_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean health restored per health item id."""
    return A.avg_health_by_id(_typed(spark, data_dir, HEALTH, "id", "health"))


def route_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event type as the type filters see it, or null."""
    return R.route_log_records(event_log(spark, data_dir))


def replay_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole log as text with record times."""
    return R.replay_raw_log(event_log(spark, data_dir))


def quarantine_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that reaches no typed table, with the reason."""
    return R.rejected_rows(R.classify_records(event_log(spark, data_dir))).drop("timestamp")


def extract_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of default events."""
    return _landed(spark, data_dir, "default")


def extract_sword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of sword purchase events."""
    return _landed(spark, data_dir, "purchase_a_sword")


def extract_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of health purchase events."""
    return _landed(spark, data_dir, "purchase_health")


def extract_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows of guild join events."""
    return _landed(spark, data_dir, "join_guild")


def hourly_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC hour and landing target."""
    return A.hourly_event_volume(R.classify_records(event_log(spark, data_dir)))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful purchases and coins spent per UTC day and purchase type."""
    return A.daily_revenue(_typed(spark, data_dir, PURCHASES, "price", "succeeded"))


def price_mismatch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful purchases whose recorded price differs from the catalogue."""
    return A.price_mismatch_events(_typed(spark, data_dir, PURCHASES, "id", "price", "succeeded"), catalogue_items(*catalogues(spark, data_dir)))


def header_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys per event type, with counts and first and last times."""
    return A.header_key_inventory(_typed(spark, data_dir, None))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness of records per topic partition."""
    return A.late_record_report(event_log(spark, data_dir))


def hourly_item_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attempts and failures per UTC hour and event type."""
    return A.hourly_item_failures(_typed(spark, data_dir, ITEMS, "succeeded"))


def unknown_item_ids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-found item ids per UTC day and event type."""
    return A.unknown_item_ids_per_day(_typed(spark, data_dir, ITEMS, "host", "id", "label"))


def header_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and players per UTC day for each value of the User-Agent and Accept headers."""
    return A.header_value_drift(R.header_values(event_log(spark, data_dir), ("User-Agent", "Accept")))


def failure_rate_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item attempts, failures and failure rate per User-Agent and event type."""
    return A.failure_rate_by_client(R.item_outcomes_by_header(event_log(spark, data_dir), "User-Agent"))


def spend_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and coins spent per item."""
    return A.spend_by_item(_typed(spark, data_dir, PURCHASES, "id", "label", "price", "succeeded"))


def outcome_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item events per type and recorded outcome."""
    return A.outcome_counts_by_type(_typed(spark, data_dir, ITEMS, "label", "succeeded"))


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play sessions per player, split by 30 idle minutes."""
    return P.host_sessions(_typed(spark, data_dir, None, "host", "succeeded"))


def peak_concurrent_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players in each hour, and the most that played at one moment of it."""
    return concurrency.peak_concurrent_players(P.host_sessions(_typed(spark, data_dir, None, "host", "succeeded")))


def session_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per play session, guild joins, purchases and whether a purchase followed a join."""
    return P.session_purchase_funnel(_typed(spark, data_dir, None, "host", "succeeded"))


def approx_host_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of spend per paying player."""
    return P.approx_host_spend_quantiles(_typed(spark, data_dir, PURCHASES, "host", "price", "succeeded"))


def guild_switches_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each player moves to a different guild."""
    return P.guild_switches_per_host(P.joins_with_previous_guild(_typed(spark, data_dir, GUILD, *JOIN_FIELDS)))


def guild_churn_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins, arrivals from other guilds and departures to other guilds per UTC day and guild."""
    return P.guild_churn_per_day(P.joins_with_previous_guild(_typed(spark, data_dir, GUILD, *JOIN_FIELDS)))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC week, the share of buyers who bought it again within seven days."""
    return P.repeat_purchase_rate(_typed(spark, data_dir, PURCHASES, "host", "id", "succeeded"))


def weekly_player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the players first seen in each week, the share active in every later week."""
    return P.weekly_player_retention(_typed(spark, data_dir, None, "host"))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's prices over time, with the sales at each price."""
    return sales.item_price_history(_typed(spark, data_dir, PURCHASES, "id", "price", "succeeded"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that players buy on the same day, and how much more often than chance."""
    return sales.items_bought_together(_typed(spark, data_dir, PURCHASES, "host", "id", "succeeded"))


def guild_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and coins spent per guild that the buyers belonged to when they bought."""
    guilds = catalogues(spark, data_dir)[2]
    return sales.guild_member_spend(_typed(spark, data_dir, ITEMS, "host", "id", "price", "succeeded"), guilds)


def predict_player_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each player was expected to spend in the log's last seven days, and what they spent."""
    return forecasts.predict_player_spend(_typed(spark, data_dir, None, "host", "price", "succeeded"))


def first_purchase_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's first successful purchase."""
    return P.first_purchase_per_host(_typed(spark, data_dir, PURCHASES, "host", "id", "label", "price", "succeeded"))


def purchases_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity summary per player."""
    return P.purchases_per_host(_typed(spark, data_dir, None, "host", "price", "succeeded"))


def failure_rate_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed purchase and join attempts per player."""
    return P.failure_rate_by_host(_typed(spark, data_dir, ITEMS, "host", "succeeded"))


def distinct_hosts_per_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players and joins per guild."""
    return P.distinct_hosts_per_guild(_typed(spark, data_dir, GUILD, "host", "guild_name", "succeeded"))


def approx_distinct_hosts_per_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct players per guild."""
    return P.approx_distinct_hosts_per_guild(_typed(spark, data_dir, GUILD, "host", "guild_name", "succeeded"))


def current_guild_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's current guild."""
    return P.current_guild_per_host(_typed(spark, data_dir, GUILD, *JOIN_FIELDS))


def current_members_per_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current members per guild."""
    return P.current_members_per_guild(P.current_guild_per_host(_typed(spark, data_dir, GUILD, *JOIN_FIELDS)))


def daily_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active players and events per UTC day."""
    return P.daily_active_hosts(_typed(spark, data_dir, None, "host"))


def approx_daily_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active players per UTC day."""
    return P.approx_daily_active_hosts(_typed(spark, data_dir, None, "host"))


def top_spending_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten biggest spenders."""
    return P.top_spending_hosts(_typed(spark, data_dir, PURCHASES, "host", "price", "succeeded"))


# Increments the event log is merged in, by offset range in arrival order.
MEMBERSHIP_INCREMENTS = 3


def upsert_guild_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into a membership table in offset-range increments."""
    log = event_log(spark, data_dir)
    top = log.agg(F.max("offset").alias("m")).collect()[0]["m"]
    step = ((top if top is not None else 0) // MEMBERSHIP_INCREMENTS) + 1
    root = f"{run_folder(spark, 'membership')}/membership"
    version = 0
    for k in range(MEMBERSHIP_INCREMENTS):
        increment = log.where((F.col("offset") >= k * step) & (F.col("offset") < (k + 1) * step))
        version = merge_increment(spark, root, version, R.typed_events(increment, GUILD))
    return membership(spark, root, version)


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers and coins per item, per purchase type and in all, per week and for the whole time."""
    return sales.revenue_breakdown(_typed(spark, data_dir, PURCHASES, "host", "id", "price", "succeeded"))


def player_overlap_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players that every two weeks share, and those that only one has, from a sketch of each day."""
    days = f"{run_folder(spark, 'players-per-day')}/days"
    audiences.record_days(_typed(spark, data_dir, None, "host"), days)
    return audiences.weekly_overlap(spark, days)


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or fewer events of a type than the time of the week explains."""
    return baselines.unusual_hours(_typed(spark, data_dir, None))


# Whom and what the history is asked for; days are inclusive.
LOOKUP = ("hub-01.lanparty.example", date(2025, 3, 17), date(2025, 3, 19))


def player_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every player's history, then read what one player did on three days from it."""
    folder = f"{run_folder(spark, 'player-history')}/history"
    history.store_history(_typed(spark, data_dir, None, "host"), folder)
    return history.player_history(spark, folder, *LOOKUP)


def frequent_action_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of actions that at least one in a thousand play sessions hold."""
    return paths.frequent_action_paths(_typed(spark, data_dir, None, "host"))
