"""Broadcast hints guarded by a proven row bound.

A side is broadcast only when the caller can bound its rows from the inputs'
structure (for example classes x hash buckets). Sides without a bound are
left to the planner, where adaptive execution measures them at run time and
falls back to a shuffle join when they are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast at most this many rows of a narrow lookup table (a few tens of MB).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, row_bound: int | None) -> DataFrame:
    """``F.broadcast(df)`` when ``row_bound`` is known and small, else ``df``."""
    if row_bound is not None and row_bound <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df
