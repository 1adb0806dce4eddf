"""Ranking operators: a global 1..N rank and the newest row per key.

``global_rank`` numbers rows in a total order without funnelling them into a
single task: rows are range-partitioned on the sort keys, numbered inside each
range, and shifted by the row counts of the ranges before them. Only one
count per range (a table with as many rows as there are partitions) is
broadcast, so its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirante.session import materialize

_PID = "__range_id"


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (bigint, from 1) following ``order``; the order must be total (end with a unique key).

    One range exchange places each row in its key range; each range is
    sorted locally and numbered by ``monotonically_increasing_id`` (whose low
    33 bits count rows within a partition), so no window is needed. The
    numbered rows are checkpointed once: range bounds come from sampling, and
    the per-range counts must be taken from exactly the rows that were
    numbered, not from a second, separately sampled exchange.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = materialize(ranged.withColumns({_PID: F.spark_partition_id(), "__id": F.monotonically_increasing_id()}))
    local = F.col("__id") - F.shiftleft(F.col(_PID).cast("long"), 33) + 1
    counts = ids.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"),
    )
    # One row per range partition: bounded by ``n``, safe to broadcast.
    joined = ids.join(F.broadcast(offsets), _PID)
    return joined.withColumn(rank_col, F.col("__offset") + local).drop(_PID, "__id", "__offset")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (put the newest first).

    ``row_number() = 1`` lets Spark plan a group limit that drops losing rows
    before the shuffle, so a hot key with many versions only sends its local
    winners across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
