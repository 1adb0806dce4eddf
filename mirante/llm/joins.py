"""Joins of large tables with tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers or words each, some tens of megabytes in all.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table``, marked for a broadcast join if it has at most ``max_rows`` rows; larger ones are joined by a shuffle.

    The table is counted first, so it should be stored.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
