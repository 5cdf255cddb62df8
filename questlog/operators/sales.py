"""What sells, at which price, together with what, and to whose members.

Items and players differ widely in how much they sell or buy, so histories are
followed in ever longer parts (``players.ever_longer_parts``), each summed up
before the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.functions.times import utc_date
from questlog.operators.players import OFFSETS_PER_SLICE, bought, ever_longer_parts
from questlog.sources.workspace import materialise

ITEM = ("event_type", "id")


def _at() -> Column:
    """The place of a record in time order."""
    return F.struct(F.unix_micros("timestamp").alias("t"), "partition", "offset")


def item_price_history(typed: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE) -> DataFrame:
    """``(event_type, id, period, price, valid_from, valid_to, purchases)``, one row per item and price period.

    A period is a longest run of an item's successful purchases at one price; a
    price that comes back starts a new one.  Purchases without an integer id or
    price are left out.
    """
    sold = typed.where(bought() & F.col("id").isNotNull() & F.col("price").isNotNull())
    runs = sold.select(*ITEM, "price", _at().alias("first"), F.lit(1).cast("bigint").alias("purchases"))
    for part in ever_longer_parts(F.col("first"), offsets_per_slice):
        order = Window.partitionBy(*ITEM, *part).orderBy("first", "price")
        changes = F.coalesce(F.lag("price").over(order) != F.col("price"), F.lit(True)).cast("int")
        numbered = runs.withColumn("changes", changes).withColumn("run", F.sum("changes").over(order))
        runs = numbered.groupBy(*ITEM, *part, "run").agg(
            F.min("price").alias("price"), F.min("first").alias("first"), F.sum("purchases").alias("purchases")
        ).select(*ITEM, "price", "first", "purchases")
    periods = Window.partitionBy(*ITEM).orderBy("first", "price")
    return runs.select(
        *ITEM,
        F.row_number().over(periods).alias("period"),
        "price",
        F.timestamp_micros("first.t").alias("valid_from"),
        F.timestamp_micros(F.lead("first.t").over(periods)).alias("valid_to"),
        "purchases",
    )


def items_bought_together(typed: DataFrame) -> DataFrame:
    """Ordered pairs of items that a player bought on the same UTC day.

    Returns ``(event_type, id, other_event_type, other_id, baskets, together,
    confidence, lift)``.  A basket is the set of items of one player and day.
    Equal baskets are counted before they are taken apart, and a basket holds
    each item once, so its size is bounded by the number of items on sale.
    """
    item = F.struct(*ITEM)
    purchases = typed.where(bought() & F.col("id").isNotNull() & F.col("host").isNotNull())
    baskets = purchases.groupBy("host", utc_date(F.col("timestamp")).alias("day")).agg(F.sort_array(F.collect_set(item)).alias("items"))
    counted = materialise(typed.sparkSession, baskets.groupBy("items").agg(F.count("*").alias("n")), "baskets")
    total = counted.agg(F.sum("n")).first()[0]
    pairs = (
        counted.select("items", "n", F.explode("items").alias("item"))
        .select("item", "n", F.explode("items").alias("other"))
        .groupBy("item", "other")
        .agg(F.sum("n").alias("together"))
    )
    # An item meets itself in every basket that holds it.
    alone = pairs.where("item = other")
    return (
        pairs.where("item != other")
        .join(alone.select("item", F.col("together").alias("baskets")), "item")
        .join(alone.select("other", F.col("together").alias("other_baskets")), "other")
        .select(
            "item.*",
            F.col("other.event_type").alias("other_event_type"),
            F.col("other.id").alias("other_id"),
            "baskets",
            "together",
            (F.col("together") / F.col("baskets")).alias("confidence"),
            (F.col("together") / F.col("baskets") / (F.col("other_baskets") / F.lit(total))).alias("lift"),
        )
    )


def guild_member_spend(typed: DataFrame, guilds: DataFrame, offsets_per_slice: int = OFFSETS_PER_SLICE) -> DataFrame:
    """``(guild_id, guild_name, purchases, buyers, spend)`` per guild that buyers belonged to when they bought.

    A purchase counts for the guild of its player's latest earlier join, and for
    a null guild when there is none.  ``guilds`` is the catalogue (``id``,
    ``name``).  Purchases that follow a join within a part of the player's
    history are credited there; the sums of the others go on to the next part.
    """
    joined = (F.col("event_type") == "join_guild") & F.col("succeeded") & F.col("id").isNotNull()
    rows = typed.where(F.col("host").isNotNull() & (joined | bought())).select(
        "host",
        _at().alias("first"),
        F.when(joined, F.struct(_at().alias("at"), F.col("id").alias("guild_id"))).alias("join"),
        bought().cast("bigint").alias("purchases"),
        F.when(bought(), F.coalesce("price", F.lit(0))).otherwise(0).alias("spend"),
    )
    credited = []
    for part in ever_longer_parts(F.col("first"), offsets_per_slice):
        earlier = Window.partitionBy("host", *part).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
        guild = F.last("join", ignorenulls=True).over(earlier)["guild_id"]
        followed = materialise(typed.sparkSession, rows.withColumn("guild_id", guild), "purchases-after-joins")
        credited.append(followed.where("guild_id is not null and purchases > 0").select("host", "guild_id", "purchases", "spend"))
        still_open = [F.sum(F.when(F.col("guild_id").isNull(), F.col(name)).otherwise(0)).alias(name) for name in ("purchases", "spend")]
        rows = followed.groupBy("host", *part).agg(F.min("first").alias("first"), F.max("join").alias("join"), *still_open)
        rows = rows.select("host", "first", "join", "purchases", "spend")
    every = rows.where("purchases > 0").select("host", F.lit(None).cast("bigint").alias("guild_id"), "purchases", "spend")
    for found in credited:
        every = every.union(found)
    sums = [F.sum(name).alias(name) for name in ("purchases", "spend")]
    per_guild = every.groupBy("guild_id", "host").agg(*sums).groupBy("guild_id").agg(*sums, F.count("*").alias("buyers"))
    names = guilds.select(F.col("id").cast("bigint").alias("guild_id"), F.col("name").alias("guild_name"))
    return per_guild.join(names, "guild_id", "left").select("guild_id", "guild_name", "purchases", "buyers", "spend")


def revenue_breakdown(typed: DataFrame) -> DataFrame:
    """``(detail, by_week, week_start, event_type, id, purchases, buyers, spend)``: sales at every level in one report.

    ``detail`` is ``all``, ``type`` or ``item``, each per UTC week and for the whole
    time.  Purchases are first summed up per buyer, item and week, and the levels
    are grouping sets over these sums.  A null ``id`` is an item of its own; which
    columns a level leaves out is told by ``detail`` and ``by_week``, not by nulls.
    """
    week = F.trunc(utc_date(F.col("timestamp")), "week").alias("week_start")
    item = ["week_start", "event_type", "id"]
    sums = typed.where(bought()).groupBy(week, "event_type", "id", "host")
    sums = sums.agg(F.count("*").alias("purchases"), F.sum("price").alias("spend"))
    levels = [[], ["event_type"], ["event_type", "id"]]
    sets = [[F.col(name) for name in [*by, *level]] for by in ([], ["week_start"]) for level in levels]
    detail = F.when(F.grouping("event_type") == 1, "all").when(F.grouping("id") == 1, "type").otherwise("item")
    report = sums.groupingSets(sets, *item).agg(
        detail.alias("detail"),
        (F.grouping("week_start") == 0).alias("by_week"),
        F.sum("purchases").alias("purchases"),
        F.count_distinct("host").alias("buyers"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("long").alias("spend"),
    )
    return report.where("purchases > 0").select("detail", "by_week", *item, "purchases", "buyers", "spend")
