"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast to every executor, in rows and in bytes as JSON text.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 100_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are checked with a bounded scan (``limit(max_rows + 1)``), so a
    dimension that has grown is never shipped whole to every executor; it is
    then left to the planner, which picks a shuffle join.
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, size = dim.limit(max_rows + 1).agg(F.count("*"), size).first()
    return F.broadcast(dim) if rows <= max_rows and size <= max_bytes else dim
