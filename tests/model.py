"""A plain-Python statement of the event-log rules, for brute-force comparison.

It reads records one by one with Python's ``json`` module on the driver, so it
is only for the small tables the tests use.
"""

from __future__ import annotations

import json
from datetime import timezone

EVENT_TYPES = ("default", "purchase_a_sword", "purchase_health", "join_guild")
PURCHASES = ("purchase_a_sword", "purchase_health")


def _no_constants(name):
    raise ValueError(name)


def classify(value: bytes | None):
    """``(target, reason, obj)`` for one record value."""
    if value is None:
        return "rejected", "null", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "rejected", "malformed", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "rejected", "malformed", None
    if not isinstance(obj, dict):
        return "rejected", "not_object", None
    et = obj.get("event_type")
    if not isinstance(et, str):
        return "rejected", "missing_type", None
    if et not in EVENT_TYPES:
        return "rejected", "unknown_type", None
    return et, None, obj


def json_int(v, bits=64):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def json_str(v):
    return v if isinstance(v, str) else None


def ascii_lower(s):
    if s is None:
        return None
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def typed_rows(records):
    """Typed records as dicts with the fields analytics use."""
    out = []
    for r in records:
        target, _, obj = classify(r["value"])
        if obj is None:
            continue
        et = target
        label_key = {"purchase_a_sword": "style", "purchase_health": "size", "join_guild": "guild_name"}.get(et)
        out.append(
            {
                "partition": r["partition"],
                "offset": r["offset"],
                "timestamp": r["timestamp"].astimezone(timezone.utc),
                "event_type": et,
                "host": ascii_lower(json_str(obj.get("Host"))),
                "id": json_int(obj.get("id")),
                "label": json_str(obj.get(label_key)) if label_key else None,
                "guild_name": json_str(obj.get("guild_name")),
                "price": json_int(obj.get("Price")),
                "speed": json_int(obj.get("Speed")),
                "health": json_int(obj.get("health")),
                "succeeded": obj.get("success") is True,
                "obj": obj,
            }
        )
    return out


# ---- request handling -------------------------------------------------------

import re
from urllib.parse import unquote, unquote_plus

ROUTES = {"/": "default", "/purchase_a_sword": "purchase_a_sword", "/purchase_health": "purchase_health", "/join_guild": "join_guild"}
LABELS = {"purchase_a_sword": "style", "purchase_health": "size", "join_guild": "guild_name"}
ATTRS = {"purchase_a_sword": ("Damage", "Speed", "Price"), "purchase_health": ("health", "Price"), "join_guild": ()}


def route(method, url):
    path = url.split("?", 1)[0]
    if "%" in path and re.search(r"%(?![0-9A-Fa-f]{2})", path):
        return path, None
    decoded = unquote(path.replace("+", " "))
    if method not in ("GET", "HEAD"):
        return path, None
    return path, ROUTES.get(decoded)


def id_outcome(url, catalogue_ids):
    query = url.split("?", 1)[1] if "?" in url else None
    pair = None
    if query is not None:
        for p in query.split("&"):
            if p == "id" or p.startswith("id="):
                pair = p
                break
    if pair is None:
        return "missing", None, None
    if not pair.startswith("id="):
        return "invalid", None, None
    value = unquote_plus(pair[3:])
    if not re.fullmatch(r"[0-9]+", value):
        return "invalid", None, None
    n = int(value)
    ident = n if n <= 2147483647 else None
    if ident is not None and ident in catalogue_ids:
        return "ok", ident, str(n)
    return "not_found", ident, str(n)


def canonical(name):
    name = name.replace("_", "-")
    out, prev_letter = [], False
    for ch in name:
        if ch.isalpha():
            out.append(ch.upper() if not prev_letter else ch.lower())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def merged_headers(headers):
    merged = {}
    for h in headers or []:
        key = canonical(h["name"])
        merged.pop(key, None)
        merged[key] = h["value"]
    return merged


def event(request, catalogues):
    """The event dict the service logs for one request, or None when not served."""
    _, et = route(request["method"], request["url"])
    if et is None:
        return None
    ev = {"event_type": et}
    if et != "default":
        cat = catalogues[et]
        outcome, ident, _ = id_outcome(request["url"], cat)
        label = LABELS[et]
        if outcome == "ok":
            row = cat[ident]
            ev[label] = row["label"]
            ev["id"] = ident
            for a in ATTRS[et]:
                ev[a] = row[a]
            ev["success"] = True
        else:
            ev[label] = "NOT FOUND" if outcome == "not_found" else "NULL"
            ev["id"] = ident if (outcome == "not_found" and ident is not None) else "NULL"
            for a in ATTRS[et]:
                ev[a] = "NULL"
            ev["success"] = False
    ev.update(merged_headers(request["headers"]))
    return ev
