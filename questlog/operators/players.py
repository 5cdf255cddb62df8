"""Per-player questions.  The ``Host`` header is the only player identity.

One host can send a large share of all events, so nothing here collects a
host's events into one task:

* totals, first and latest events use two-phase aggregates
  (``min``/``max`` of a struct ordered by time, partition, offset);
* sessions and repeat purchases first sum up each host's records per stretch of
  time, so short that no session can end inside it; only these sums are then
  followed in time order;
* the previous guild of each join is looked up in steps: within a slice of one
  instant, then within a minute, then along the host's minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.records import PURCHASE_TYPES
from questlog.functions.times import utc_date
from questlog.sources.workspace import materialise

# Idle time that ends a play session.
SESSION_GAP_SECONDS = 30 * 60
# How soon a purchase of the same item counts as a repeat.
REPEAT_HOURS = 7 * 24
# Offsets of one topic partition that are followed together within an instant.
OFFSETS_PER_SLICE = 100_000


def purchases_per_host(typed: DataFrame) -> DataFrame:
    """``(host, events, swords, hearts, guild_joins, failures, spend)``; hosts without ``Host`` form one null group."""
    et, ok = F.col("event_type"), F.col("succeeded")
    return typed.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when((et == "purchase_a_sword") & ok, 1)).alias("swords"),
        F.count(F.when((et == "purchase_health") & ok, 1)).alias("hearts"),
        F.count(F.when((et == "join_guild") & ok, 1)).alias("guild_joins"),
        F.count(F.when(et.isin("purchase_a_sword", "purchase_health", "join_guild") & ~ok, 1)).alias("failures"),
        F.coalesce(F.sum(F.when(et.isin(*PURCHASE_TYPES) & ok, F.col("price"))), F.lit(0))
        .cast("bigint")
        .alias("spend"),
    )


def host_spend(typed: DataFrame) -> DataFrame:
    """``(host, spend)`` over successful purchases, non-null hosts only."""
    return (
        typed.where(F.col("event_type").isin(*PURCHASE_TYPES) & F.col("succeeded") & F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"))
    )


def top_spending_hosts(typed: DataFrame, n: int = 10) -> DataFrame:
    """``(rank, host, spend)`` for the ``n`` biggest spenders; ties by host in byte order."""
    top = host_spend(typed).orderBy(F.col("spend").desc(), F.col("host").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("host").asc())).cast("int")
    )
    return ranked.select("rank", "host", "spend")


def approx_host_spend_quantiles(typed: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``(quantile, spend)`` of per-host spend over paying hosts.

    ``percentile_approx`` keeps a fixed-size sketch per task; its rank error is
    at most ``1 / accuracy`` of the number of hosts.
    """
    paying = host_spend(typed).where(F.col("spend") > 0)
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    agg = paying.agg(F.percentile_approx("spend", q, accuracy).alias("values"))
    return agg.select(
        F.explode(F.arrays_zip(q.alias("quantile"), F.col("values").alias("spend"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.spend").cast("bigint").alias("spend"))


def failure_rate_by_host(typed: DataFrame) -> DataFrame:
    """``(host, attempts, failures, failure_rate)`` over item events."""
    items = typed.where(F.col("event_type").isin("purchase_a_sword", "purchase_health", "join_guild"))
    return (
        items.groupBy("host")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(~F.col("succeeded"), 1)).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
    )


def successful_joins(typed: DataFrame) -> DataFrame:
    return typed.where((F.col("event_type") == "join_guild") & F.col("succeeded"))


def distinct_hosts_per_guild(typed: DataFrame) -> DataFrame:
    """``(guild_name, joins, hosts)`` over successful joins."""
    return successful_joins(typed).groupBy("guild_name").agg(
        F.count(F.lit(1)).alias("joins"), F.countDistinct("host").alias("hosts")
    )


def approx_distinct_hosts_per_guild(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(guild_name, approx_hosts)`` with a HyperLogLog++ sketch per guild."""
    return successful_joins(typed).groupBy("guild_name").agg(
        F.approx_count_distinct("host", rsd).alias("approx_hosts")
    )


def daily_active_hosts(typed: DataFrame) -> DataFrame:
    """``(day, events, active_hosts)`` per UTC day."""
    return (
        typed.select(utc_date(F.col("timestamp")).alias("day"), "host")
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("host").alias("active_hosts"))
    )


def approx_daily_active_hosts(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(day, approx_active_hosts)`` per UTC day with a HyperLogLog++ sketch."""
    return (
        typed.select(utc_date(F.col("timestamp")).alias("day"), "host")
        .groupBy("day")
        .agg(F.approx_count_distinct("host", rsd).alias("approx_active_hosts"))
    )


def first_purchase_per_host(typed: DataFrame) -> DataFrame:
    """Each host's first successful purchase by record time (ties: partition, offset) and purchase count."""
    bought = typed.where(
        F.col("event_type").isin(*PURCHASE_TYPES) & F.col("succeeded") & F.col("host").isNotNull()
    )
    first = F.min(F.struct("timestamp", "partition", "offset", "event_type", "id", "label", "price"))
    agg = bought.groupBy("host").agg(first.alias("f"), F.count(F.lit(1)).alias("purchases"))
    return agg.select(
        "host",
        F.col("f.timestamp").alias("first_at"),
        F.col("f.event_type").alias("event_type"),
        F.col("f.id").alias("id"),
        F.col("f.label").alias("label"),
        F.col("f.price").alias("price"),
        "purchases",
    )


def membership_candidates(typed: DataFrame) -> DataFrame:
    """Successful joins with an integer id and a host: ``(host, timestamp, partition, offset, guild_id, guild_name)``."""
    return successful_joins(typed).where(F.col("id").isNotNull() & F.col("host").isNotNull()).select(
        "host", "timestamp", "partition", "offset", F.col("id").alias("guild_id"), "guild_name"
    )


def latest_membership(candidates: DataFrame) -> DataFrame:
    """The latest candidate per host (ties to the larger partition, then offset).

    ``max`` over a struct is associative and idempotent, so the same function
    merges a membership table with new candidates.
    """
    latest = F.max(F.struct("joined_at", "partition", "offset", "guild_id", "guild_name"))
    return (
        candidates.groupBy("host")
        .agg(latest.alias("m"))
        .select(
            "host",
            F.col("m.guild_id").alias("guild_id"),
            F.col("m.guild_name").alias("guild_name"),
            F.col("m.joined_at").alias("joined_at"),
            F.col("m.partition").alias("partition"),
            F.col("m.offset").alias("offset"),
        )
    )


def current_guild_per_host(typed: DataFrame) -> DataFrame:
    """``(host, guild_id, guild_name, joined_at)`` from each host's latest successful join."""
    cands = membership_candidates(typed).withColumnRenamed("timestamp", "joined_at")
    return latest_membership(cands).select("host", "guild_id", "guild_name", "joined_at")


def current_members_per_guild(current: DataFrame) -> DataFrame:
    """``(guild_id, guild_name, members)`` from ``current_guild_per_host``."""
    return current.groupBy("guild_id").agg(
        F.min("guild_name").alias("guild_name"), F.count(F.lit(1)).alias("members")
    )


def bought() -> Column:
    """Whether a typed event is a successful purchase."""
    return F.col("event_type").isin(*PURCHASE_TYPES) & F.col("succeeded")


def _sessions(typed: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per play session, with times in microseconds and null for what did not happen.

    A session is a maximal run of a host's records, in record-time order, where
    each follows the previous one by at most ``gap_seconds``.  Records are
    first summed up per host and stretch of ``gap_seconds``.  Two records of a
    stretch are always in the same session, so sessions are runs of stretches,
    of which a host has few however many records it sends.
    """
    gap = gap_seconds * 1_000_000
    joined = (F.col("event_type") == "join_guild") & F.col("succeeded")
    t = F.unix_micros("timestamp")
    stretches = (
        typed.where(F.col("host").isNotNull())
        .groupBy("host", F.floor(t / F.lit(gap)).alias("stretch"))
        .agg(
            F.min(t).alias("start"),
            F.max(t).alias("end"),
            F.count("*").alias("events"),
            F.count_if(joined).alias("joins"),
            F.count_if(bought()).alias("purchases"),
            F.min(F.when(joined, t)).alias("first_join"),
            F.max(F.when(bought(), t)).alias("last_purchase"),
        )
    )
    in_time = Window.partitionBy("host").orderBy("stretch")
    opens = F.coalesce(F.col("start") - F.lag("end").over(in_time) > gap, F.lit(True))
    numbered = stretches.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_time))
    return numbered.groupBy("host", "session").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[F.sum(name).alias(name) for name in ("events", "joins", "purchases")],
        F.min("first_join").alias("first_join"),
        F.max("last_purchase").alias("last_purchase"),
    )


def host_sessions(typed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(host, session_start, session_end, events, purchases)``, one row per play session."""
    return _sessions(typed, gap_seconds).select(
        "host",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "events",
        "purchases",
    )


def session_purchase_funnel(typed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """``(host, session_start, session_end, events, joins, purchases, first_join_at, bought_after_join)``.

    Per play session (as in ``host_sessions``): successful guild joins and
    purchases, the time of the first successful join, and whether a
    successful purchase followed it later in the same session.  The share of
    sessions that buy after joining measures how much guilds drive spending.
    """
    return _sessions(typed, gap_seconds).select(
        "host",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        "events",
        "joins",
        "purchases",
        F.timestamp_micros("first_join").alias("first_join_at"),
        F.coalesce(F.col("last_purchase") > F.col("first_join"), F.lit(False)).alias("bought_after_join"),
    )


def repeat_purchase_rate(typed: DataFrame, within_hours: int = REPEAT_HOURS) -> DataFrame:
    """``(event_type, id, week_start, buyers, repeat_buyers, repeat_rate)`` per item and UTC week.

    A repeat buyer bought the item that week and again at most ``within_hours``
    (a day or more) later, be it in the next week.  Purchases are first summed
    up per host, item and UTC day: two on one day are a repeat, and a single one
    is followed by the first of the next day with any.
    """
    if within_hours < 24:
        raise ValueError("two purchases on one day must count as a repeat")
    purchases = typed.where(bought() & F.col("id").isNotNull() & F.col("host").isNotNull())
    item = ["event_type", "id"]
    days = purchases.groupBy(*item, "host", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count("*").alias("purchases"),
        F.min(F.unix_micros("timestamp")).alias("first"),
        F.max(F.unix_micros("timestamp")).alias("last"),
    )
    following = F.lead("first").over(Window.partitionBy(*item, "host").orderBy("day"))
    soon = F.coalesce(following - F.col("last") <= within_hours * 3_600_000_000, F.lit(False))
    repeats = days.select(*item, "host", F.trunc("day", "week").alias("week_start"), ((F.col("purchases") > 1) | soon).alias("again"))
    buyers = repeats.groupBy(*item, "host", "week_start").agg(F.max("again").alias("again"))
    return (
        buyers.groupBy(*item, "week_start")
        .agg(F.count("*").alias("buyers"), F.count_if("again").alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def weekly_player_retention(typed: DataFrame) -> DataFrame:
    """``(cohort_week, weeks_later, players, active, retention)`` per week of first appearance and week since.

    Weeks start on Monday, UTC.  Every week up to the log's last one is listed,
    also those in which nobody of the cohort was active.
    """
    week = F.trunc(utc_date(F.col("timestamp")), "week").alias("week")
    seen = typed.where(F.col("host").isNotNull()).select("host", week).distinct()
    # A player has at most one row per week from here on.
    cohort = F.min("week").over(Window.partitionBy("host")).alias("cohort_week")
    active = seen.select("week", cohort).groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "active"))).alias("active_in"), F.max("week").alias("latest")
    )
    latest = F.max("latest").over(Window.partitionBy())
    weeks = F.sequence(F.lit(0), F.floor(F.datediff(latest, "cohort_week") / 7).cast("int"))
    counted = lambda week: F.coalesce(F.try_element_at("active_in", week), F.lit(0).cast("bigint"))
    return (
        cohorts.withColumn("weeks", weeks)
        .select("cohort_week", "active_in", F.explode("weeks").alias("weeks_later"))
        .select(
            "cohort_week",
            "weeks_later",
            counted(F.col("cohort_week")).alias("players"),
            counted(F.date_add("cohort_week", F.col("weeks_later") * 7)).alias("active"),
        )
        .withColumn("retention", F.col("active") / F.col("players"))
    )


def ever_longer_parts(at: Column, offsets_per_slice: int = OFFSETS_PER_SLICE) -> list[list[Column]]:
    """Keys that cut a history into slices of an instant, then into minutes, then not at all.

    ``at`` is a struct of microseconds ``t``, ``partition`` and ``offset``, the
    order of the history.  Summing up each part before the next step keeps the
    rows of a step few, however many records one key has.
    """
    return [
        [at["t"].alias("t"), at["partition"].alias("partition"), F.floor(at["offset"] / offsets_per_slice).alias("slice")],
        [F.floor(at["t"] / 60_000_000).alias("minute")],
        [],
    ]


def joins_with_previous_guild(typed: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE) -> DataFrame:
    """Successful joins with the host's previous join: ``(host, timestamp, guild_id, guild_name, prev_id, prev_name)``.

    Joins are ordered per host by record time, then partition, then offset;
    ``prev_id`` and ``prev_name`` are null for a host's first join.  Each step
    follows the joins within ever longer parts of a host's history.  A join
    that is not the first of its part has its previous one there; the first
    one goes on to the next step, together with the part's last join.
    """
    spark = typed.sparkSession
    joins = successful_joins(typed).where(F.col("id").isNotNull() & F.col("host").isNotNull())
    join = F.struct(
        F.unix_micros("timestamp").alias("t"), "partition", "offset", F.col("id").alias("guild_id"), "guild_name"
    )
    runs = joins.select("host", join.alias("first"), join.alias("last"))
    found = []
    for part in ever_longer_parts(F.col("first"), offsets_per_slice):
        order = Window.partitionBy("host", *part).orderBy("first", "last")
        followed = materialise(spark, runs.withColumn("previous", F.lag("last").over(order)), "joins-in-order")
        found.append(followed.where("previous is not null").select("host", "first", "previous"))
        runs = followed.groupBy("host", *part).agg(F.min("first").alias("first"), F.max("last").alias("last")).select("host", "first", "last")
    every = runs.select("host", "first", F.lit(None).alias("previous"))
    for rows in found:
        every = every.union(rows)
    return every.select(
        "host",
        F.timestamp_micros("first.t").alias("timestamp"),
        "first.guild_id",
        "first.guild_name",
        F.col("previous.guild_id").alias("prev_id"),
        F.col("previous.guild_name").alias("prev_name"),
    )


def guild_switches_per_host(moves: DataFrame) -> DataFrame:
    """``(host, joins, guilds, switches)``; a switch is a join whose guild differs from the previous join's.

    ``moves`` comes from ``joins_with_previous_guild``.
    """
    return moves.groupBy("host").agg(
        F.count("*").alias("joins"),
        F.countDistinct("guild_id").alias("guilds"),
        F.count_if(F.col("prev_id") != F.col("guild_id")).alias("switches"),
    )


def guild_churn_per_day(moves: DataFrame) -> DataFrame:
    """``(day, guild_id, guild_name, joins, joiners, arrivals, departures)`` per UTC day and guild.

    ``moves`` comes from ``joins_with_previous_guild``.  ``joins`` counts
    successful joins to the guild and ``joiners`` the distinct players among
    them; ``arrivals`` are joins that came from another guild, and
    ``departures`` joins elsewhere by players whose previous join was to this
    guild, counted on the day of the new join.  ``guild_name`` is the smallest
    name recorded with the id that day.
    """
    moved = F.col("prev_id").isNotNull() & (F.col("prev_id") != F.col("guild_id"))
    arrival = F.struct(
        F.col("guild_id").alias("gid"),
        F.col("guild_name").alias("name"),
        F.col("host").alias("joiner"),
        F.lit(1).alias("joined"),
        moved.cast("int").alias("arrived"),
        F.lit(0).alias("departed"),
    )
    departure = F.when(
        moved,
        F.struct(
            F.col("prev_id").alias("gid"),
            F.col("prev_name").alias("name"),
            F.lit(None).cast("string").alias("joiner"),
            F.lit(0).alias("joined"),
            F.lit(0).alias("arrived"),
            F.lit(1).alias("departed"),
        ),
    )
    rows = moves.select(
        utc_date(F.col("timestamp")).alias("day"),
        F.inline(F.filter(F.array(arrival, departure), lambda x: x.isNotNull())),
    )
    return (
        rows.groupBy("day", F.col("gid").alias("guild_id"))
        .agg(
            F.min("name").alias("guild_name"),
            F.sum("joined").cast("bigint").alias("joins"),
            F.countDistinct("joiner").alias("joiners"),
            F.sum("arrived").cast("bigint").alias("arrivals"),
            F.sum("departed").cast("bigint").alias("departures"),
        )
    )
