"""Joins with a small side whose size has been measured."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a small side may have to be broadcast explicitly.  The
# callers' small sides are narrow (a few keys and a label), so this bounds the
# broadcast to some tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def join_measured(large: DataFrame, small: DataFrame, on: Sequence[str], how: str, small_rows: int,
                  max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` when its counted rows are within ``max_rows``;
    otherwise leave the choice to Spark (a shuffle join, with AQE splitting
    skewed partitions such as a dealer holding a large share of the sales)."""
    side = F.broadcast(small) if small_rows <= max_rows else small
    return large.join(side, list(on), how)
