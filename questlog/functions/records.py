"""Expressions that classify event-log records and read typed JSON fields.

A record is *typed* when its value is valid UTF-8 holding exactly one JSON
object (white space around it allowed, nothing after it) whose ``event_type``
key -- the last one when the key repeats -- is a string equal to one of the four
event type names.  Every other record is rejected with a reason.

All checks run as built-in expressions:

* ``is_valid_utf8`` on the decoded bytes;
* two ``json_array_length`` probes that find text after the first JSON value:
  ``[<text>]`` must hold one element and ``[<text>,0]`` two.  Text after the
  value either breaks both arrays, adds elements, or closes the first array
  early, which the second probe then sees.  Only a ``]`` in the text can close it,
  so texts without one need no second probe;
* ``from_json`` in strict mode (no single quotes, no NaN) into a struct whose
  fields are ``variant``; a duplicate key overwrites the earlier value, so the
  last ``event_type`` wins, and each field keeps its JSON type, so the string
  ``"1"`` and the number ``1`` stay apart.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

# The four event types the game service writes, in the order the service defines them.
EVENT_TYPES = ("default", "purchase_a_sword", "purchase_health", "join_guild")
PURCHASE_TYPES = ("purchase_a_sword", "purchase_health")
ITEM_TYPES = ("purchase_a_sword", "purchase_health", "join_guild")
REJECTED = "rejected"
TARGETS = EVENT_TYPES + (REJECTED,)

# Reasons for rejection, in the order they are tested.
REASONS = ("null", "malformed", "not_object", "missing_type", "unknown_type")

# Top-level keys read from every payload.  Values stay variants so their JSON
# type is known; helpers below turn them into SQL values.
PAYLOAD_KEYS = (
    "event_type",
    "Accept",
    "Host",
    "User-Agent",
    "id",
    "style",
    "size",
    "guild_name",
    "Damage",
    "Speed",
    "Price",
    "health",
    "success",
)
CORRUPT_FIELD = "_corrupt_record"

# from_json options that accept strict JSON only; the corrupt-record field is
# filled whenever the text is not one well-formed JSON object.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
}


def value_text(value: Column) -> Column:
    """Record bytes as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((one == 1) & (~F.contains(text, F.lit("]")) | (two == 2)), F.lit(False))


def parse_payload(text: Column, keys=PAYLOAD_KEYS) -> Column:
    """Parse a record's text into the payload struct: a variant field for each of ``keys``."""
    fields = [StructField(k, VariantType()) for k in keys] + [StructField(CORRUPT_FIELD, StringType())]
    return F.from_json(text, StructType(fields), STRICT_JSON_OPTIONS)


def variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(variant_type(v) == "STRING", F.variant_get(v, "$", "string"))


def json_text(v: Column) -> Column:
    """A JSON string as it is; any other non-null JSON value as its JSON text."""
    t = variant_type(v)
    return F.when(t == "STRING", F.variant_get(v, "$", "string")).when(t != "VOID", F.to_json(v))


def json_bigint(v: Column) -> Column:
    """The value when it is a JSON integer that fits 64 bits, else null."""
    return F.when(variant_type(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def json_int(v: Column) -> Column:
    """The value when it is a JSON integer within the 32-bit range, else null."""
    return F.when(variant_type(v) == "BIGINT", F.try_variant_get(v, "$", "int"))


def json_boolean(v: Column) -> Column:
    """The value when it is a JSON boolean, else null."""
    return F.when(variant_type(v) == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def json_true(v: Column) -> Column:
    """True exactly when the value is the JSON literal ``true``."""
    return F.coalesce(json_boolean(v), F.lit(False))


def may_be_typed_as(value: Column, types) -> Column:
    """A cheap test that keeps every record that can be typed as one of ``types``.

    A JSON string without escapes appears verbatim in the text, so a record
    whose ``event_type`` is ``"join_guild"`` either contains that literal or
    contains a backslash.  Records failing the test skip the JSON parse.
    """
    text = value.cast("string")
    keep = F.instr(text, "\\") > 0
    for t in types:
        keep = keep | (F.instr(text, json.dumps(t)) > 0)
    return F.coalesce(keep, F.lit(False))


def rejection_reason(value: Column, text: Column, payload: Column) -> Column:
    """Why a record reaches no typed table, or null when it is typed.

    ``text`` is the record decoded without repair, ``payload`` its parse.
    """
    et_type = variant_type(payload["event_type"])
    et = F.variant_get(payload["event_type"], "$", "string")
    object_start = text.rlike(r"^[ \t\n\r]*\{")
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(text), F.lit("malformed"))
        .when(~single_json_value(text), F.lit("malformed"))
        .when(
            ~object_start,
            F.when(F.try_parse_json(text).isNull(), F.lit("malformed")).otherwise(F.lit("not_object")),
        )
        .when(payload.isNull() | payload[CORRUPT_FIELD].isNotNull(), F.lit("malformed"))
        .when(F.coalesce(et_type != "STRING", F.lit(True)), F.lit("missing_type"))
        .when(~et.isin(*EVENT_TYPES), F.lit("unknown_type"))
    )


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are kept as they are."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
