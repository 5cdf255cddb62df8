"""Expressions over raw HTTP requests: path, routing, the ``id`` argument, headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paths the game service answers, and the event type each one logs.
ROUTES = {
    "/": "default",
    "/purchase_a_sword": "purchase_a_sword",
    "/purchase_health": "purchase_health",
    "/join_guild": "join_guild",
}
# Methods the service serves; anything else is refused before an event is built.
SERVED_METHODS = ("GET", "HEAD")


def url_path(url: Column) -> Column:
    """The request target up to, not including, the first ``?``."""
    return F.substring_index(url, "?", 1)


def url_query(url: Column) -> Column:
    """The text after the first ``?``, or null when there is none."""
    pos = F.instr(url, "?")
    return F.when(pos > 0, F.substring(url, pos + 1, 1 << 30))


def percent_decoded(text: Column) -> Column:
    """Percent-decode; ``+`` is a space.  Text with a bad escape stays as typed."""
    return F.coalesce(F.try_url_decode(text), text)


def route_of(method: Column, url: Column) -> Column:
    """The event type a request routes to, or null when it is not served.

    The path is compared exactly after percent-decoding: no case folding, no
    trailing-slash or dot-segment normalisation.  The query string never
    affects routing.
    """
    decoded = F.try_url_decode(url_path(url))
    routed = F.lit(None).cast("string")
    for path, event_type in ROUTES.items():
        routed = F.when(decoded == path, F.lit(event_type)).otherwise(routed)
    return F.when(method.isin(*SERVED_METHODS), routed)


def known_path(url: Column) -> Column:
    """True when the decoded path is one of the service's routes."""
    return F.coalesce(F.try_url_decode(url_path(url)).isin(*ROUTES.keys()), F.lit(False))


def id_argument(url: Column) -> Column:
    """The first ``name=value`` pair of the query string named exactly ``id``.

    Returns the raw pair text (``id`` alone for a bare argument), or null when
    no pair is named ``id``.
    """
    pairs = F.split(url_query(url), "&")
    named = F.filter(pairs, lambda p: (p == "id") | p.startswith("id="))
    return F.get(named, 0)


def id_digits(pair: Column) -> Column:
    """The decoded value of an ``id`` pair when it is one or more ASCII digits, else null."""
    value = percent_decoded(F.substring(pair, 4, 1 << 30))
    return F.when(pair.startswith("id=") & value.rlike(r"\A[0-9]+\z"), value)


def digits_as_int(digits: Column) -> Column:
    """A digit string as a 32-bit integer, or null when it exceeds 2147483647."""
    stripped = F.regexp_replace(digits, r"^0+", "")
    fits = F.length(stripped) <= 10
    as_long = F.when(fits, F.coalesce(F.nullif(stripped, F.lit("")), F.lit("0")).cast("bigint"))
    return F.when(as_long <= 2147483647, as_long.cast("int"))


def digits_text(digits: Column) -> Column:
    """A digit string without leading zeros, as the service prints the number."""
    return F.coalesce(F.nullif(F.regexp_replace(digits, r"^0+", ""), F.lit("")), F.lit("0"))


def canonical_header_name(name: Column) -> Column:
    """Canonical header spelling: ``_`` becomes ``-``; each letter that starts the
    name or follows a non-letter is upper case, every other letter lower case."""
    runs = F.regexp_extract_all(F.lower(F.translate(name, "_", "-")), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capped = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
    return F.array_join(capped, "")


def renamed_headers(headers: Column) -> Column:
    """``array<struct<name, value>>`` with every name in canonical spelling, order kept."""
    return F.transform(
        headers, lambda h: F.struct(canonical_header_name(h["name"]).alias("name"), h["value"].alias("value"))
    )


def last_per_name(renamed: Column) -> Column:
    """Keep each name's last entry, in order of those last occurrences.

    Pass a column reference (see ``with_merged_headers``) so the renaming is
    not recomputed for every element.
    """
    return F.filter(
        renamed,
        lambda h, i: ~F.exists(
            F.slice(renamed, i + 2, F.greatest(F.size(renamed) - i - 1, F.lit(0))),
            lambda later: later["name"] == h["name"],
        ),
    )


def with_merged_headers(df, headers: str = "headers", out: str = "merged_headers"):
    """Add ``out``: the headers under canonical names, the last value of a repeated name winning."""
    return df.withColumn("_renamed", renamed_headers(F.col(headers))).withColumn(
        out, last_per_name(F.col("_renamed"))
    ).drop("_renamed")


def header_value(headers: Column, canonical: str) -> Column:
    """The value of one canonical header from a merged-headers array, or null."""
    found = F.filter(headers, lambda h: h["name"] == canonical)
    return F.get(found, 0)["value"]
