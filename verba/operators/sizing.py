"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a side is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Returns ``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check runs a bounded count (``limit(max_rows + 1)``), so it never
    scans more than needed; above the bound the caller's join falls back to a
    shuffle join chosen by Spark.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
