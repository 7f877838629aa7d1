"""Join helpers: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables above this many rows are joined with a shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def broadcast_checked(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``dim`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (small) dimension, so
    it stays cheap; a dimension that outgrows the bound silently falls back to
    a shuffle join instead of exhausting executor memory.
    """
    if dim.isStreaming:
        return dim
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
