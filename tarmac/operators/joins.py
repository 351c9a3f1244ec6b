"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound below which a side of a join is broadcast.  The side is counted
# first (a bounded count that stops at the bound), so a side that grows with
# the data falls back to a shuffle join instead of overloading executors.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
                       ) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    if df.isStreaming:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
