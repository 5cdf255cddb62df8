"""One alert for each streak of failed attempts of a player, while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questlog.functions.records import ITEM_TYPES, ascii_lower, json_string, json_true
from questlog.operators import records as R
from questlog.streaming.event_time import MICROS, Follower, read_output

STREAM = "log"
LATE_AFTER_SECONDS = 2 * 3600
STREAK = 3
PAUSE_SECONDS = 24 * 3600
SLICE_SECONDS = 60

COLUMNS = ("host", "t", "partition", "offset", "failed")
ATTEMPT = "host string, t long, partition int, offset long, failed boolean"
ALERT = "partition int, offset long, host string, started_at timestamp, alerted_at timestamp"
ORDER = ("t", "partition", "offset")


def attempt_records(log: DataFrame) -> DataFrame:
    """Every record's place and time; ``host`` and ``failed`` only for purchases and joins that name a player."""
    classified = R.classify_records(log)
    attempt = F.col("reason").isNull() & F.col("event_type").isin(*ITEM_TYPES)
    host = F.when(attempt, ascii_lower(json_string(R.payload_field("Host"))))
    place = F.lit(STREAM).alias("stream"), F.col("partition"), F.col("offset"), F.unix_micros("timestamp").alias("t")
    return R.select_where(classified, F.lit(True), host.alias("host"), (~json_true(R.payload_field("success"))).alias("failed"), carry=place)


def last_attempts(attempts: DataFrame, *keys: str) -> DataFrame:
    """The last ``STREAK`` attempts of each group."""
    latest = Window.partitionBy(*keys).orderBy(*[F.desc(name) for name in ORDER])
    return attempts.withColumn("nth", F.row_number().over(latest)).where(F.col("nth") <= STREAK).drop("nth")


def streak_alerts(seen: DataFrame, attempts: DataFrame) -> DataFrame:
    """Alerts for ``attempts``, all of which come after those in ``seen``, the last few of each host.

    The third failure of a streak is one with two failures right before it and
    no third.  Attempts are followed in slices of time; each slice also gets the
    last three of the slices before it, so a very busy host is spread over many.
    """
    rows = seen.withColumn("seen", F.lit(True)).union(attempts.withColumn("seen", F.lit(False)))
    rows = rows.withColumn("slice", F.floor(F.col("t") / (SLICE_SECONDS * MICROS)))
    in_time = Window.partitionBy("host").orderBy("slice")
    following = F.array(*[F.lead("slice", i).over(in_time) for i in range(1, STREAK + 1)])
    slices = rows.select("host", "slice").distinct().withColumn("following", following)
    ends = last_attempts(rows, "host", "slice").withColumn("seen", F.lit(True)).join(slices, ["host", "slice"])
    shown = ends.select(*COLUMNS, "seen", F.explode(F.filter("following", lambda x: x.isNotNull())).alias("slice"))
    order = Window.partitionBy("host", "slice").orderBy(*ORDER)
    before = lambda name, i: F.lag(name, i).over(order) if i else F.col(name)
    goes_on = lambda i: F.coalesce(before("failed", i + 1) & (before("t", i) - before("t", i + 1) <= PAUSE_SECONDS * MICROS), F.lit(False))
    third = F.col("failed") & ~goes_on(STREAK - 1)
    for i in range(STREAK - 1):
        third = third & goes_on(i)
    marked = rows.union(shown).withColumn("alerts", third).withColumn("started", before("t", STREAK - 1))
    found = marked.where("alerts and not seen")
    return found.select("partition", "offset", "host", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("t").alias("alerted_at"))


def streak_follower(late_after_seconds: int = LATE_AFTER_SECONDS) -> Follower:
    """Alerts go to ``alerts`` once no earlier attempt can arrive; ``last`` keeps each host's last attempts for a day."""

    def step(records: DataFrame, state: dict[str, DataFrame], safe: dict[str, int | None]) -> dict[str, DataFrame]:
        attempts = state["waiting"].union(records.where("host is not null and not late").select(*COLUMNS))
        time = safe.get(STREAM)
        settled = F.lit(False) if time is None else F.col("t") < time
        known = last_attempts(state["last"].union(attempts.where(settled)), "host")
        latest = F.max("t").over(Window.partitionBy("host"))
        active = known.withColumn("latest", latest).where(F.lit(time or 0) - F.col("latest") <= PAUSE_SECONDS * MICROS)
        return {"alerts": streak_alerts(state["last"], attempts.where(settled)), "waiting": attempts.where(~settled), "last": active}

    return Follower(late_after_seconds, {"alerts": ALERT, "waiting": ATTEMPT, "last": ATTEMPT}, ("waiting", "last"), step)


def alerts_so_far(spark: SparkSession, root: str, follower: Follower) -> DataFrame:
    """All alerts: those written, and those that the attempts known by now would raise."""
    read = lambda name: read_output(spark, root, follower, name)
    return read("alerts").union(streak_alerts(read("last"), read("waiting")))
