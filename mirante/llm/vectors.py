"""Embedding vectors as whole numbers, so that every distance between them is exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Components from this size on are an error: squared distances between them would not fit 64 bits.
LIMIT = 1 << 18
SUMS = "entry int, n bigint, sums array<bigint>"


def whole_numbers(embedding: Column) -> Column:
    """``floor(256 x)`` of every component; null where the vector is null or a component is null, infinite or no number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = lambda x: F.floor(x.cast("double") * SCALE).cast("int")
    too_large = F.raise_error(F.lit(f"a vector has a component of {LIMIT} or more")).cast("int")
    return F.when(finite, F.transform(embedding, lambda x: F.when(F.abs(x) < LIMIT, whole(x)).otherwise(too_large)))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as the rows of a matrix of 64-bit integers or floats."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return values.astype(np.int64) if values.dtype.kind == "i" else values


def rows_of(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def sum_rows(count: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """One task's share of the means of all entries, as rows of ``SUMS``."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), rows_of(sums)], ["entry", "n", "sums"])


def averaged(parts: DataFrame, entries: np.ndarray) -> np.ndarray:
    """``entries`` with each replaced by the mean, rounded down, of what ``parts`` (rows of ``SUMS``) add up to for it.

    Entries without vectors stay as they are. One row for each entry comes to the driver.
    """
    total = F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(entries.shape[1])))
    after = entries.copy()
    for row in parts.where("n > 0").groupBy("entry").agg(F.sum("n").alias("n"), total.alias("sums")).collect():
        after[row.entry] = [s // row.n for s in row.sums]
    return after
