"""Time expressions that read an instant in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``.

    Built from the microseconds since the epoch, so it is exact and does not
    depend on ``spark.sql.session.timeZone``.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC, plus ``.fraction`` without trailing zeros when not zero."""
    return utc_wall_clock(ts).cast("string")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return utc_wall_clock(ts).cast("date")


def truncate_instant(ts: Column, seconds: int) -> Column:
    """The instant rounded down to a multiple of ``seconds`` since the epoch (UTC aligned)."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, keeping fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
