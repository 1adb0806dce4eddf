"""Short codes for vectors: each of their parts is replaced by the nearest entry of a codebook.

Vectors are whole numbers (see ``vectors``), cut into equal parts with a
codebook for each position. The vectors of a block are laid out once as metric
trees (see ``balls``), one for each position, and stored; every round then
searches the stored trees. Most of a tree falls to single entries ball by ball,
so a round adds up a few cached sums and looks only at points near a border.
All distances that decide are exact integers; of equally near entries the first wins.

Vectors that are null or hold a null or non-finite component are left out.
Vectors with another number of components than ``dims`` keep their row, with a
null code and error. Repeated rows give repeated results, ids and labels may be
null. With fewer vectors than ``entries``, codebooks have as many entries as
there are vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm import balls
from mirante.llm.joins import broadcast_if_small
from mirante.llm.vectors import SUMS, averaged, matrix, rows_of, sum_rows, whole_numbers
from mirante.session import stored
from mirante.sources.tables import read_table

DIMS = 64
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors that share their trees.
BLOCK = 4_096
TREES = "left array<int>, right array<int>, first array<int>, last array<int>, count array<int>, radius array<double>, sums array<bigint>, members array<int>"


def type_of(table: DataFrame, column: str) -> str:
    return table.schema[column].dataType.simpleString()


def blocks_with_trees(kept: DataFrame, dims: int, parts: int) -> DataFrame:
    """One row per block of vectors: their ids, labels and points (part by part), and the trees over each part."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.slice(start, BLOCK)
                n = block.num_rows
                vectors = matrix(block["vector"], dims).reshape(n, parts, dims // parts)
                points = vectors.swapaxes(0, 1).reshape(n * parts, dims // parts)
                trees = balls.grow(points, parts)
                whole = lambda column: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), column)
                listed = [points.astype(np.int32), *(v if f in ("radius", "sums") else v.astype(np.int32) for f, v in trees._asdict().items())]
                yield pa.RecordBatch.from_arrays(
                    [whole(block["vec_id"]), whole(block["label"]), *(rows_of(v.reshape(1, -1)) for v in listed)],
                    ["vec_ids", "labels", "points", *trees._fields],
                )

    ids, labels = type_of(kept, "vec_id"), type_of(kept, "label")
    return kept.select("vec_id", "label", "vector").mapInArrow(plant, f"vec_ids array<{ids}>, labels array<{labels}>, points array<int>, {TREES}")


def unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[dict, np.ndarray, balls.Balls]]:
    """Each block's row, its points and its trees."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch[name][i].values for name in batch.schema.names}
            trees = balls.Balls(*(row[f].to_numpy() for f in balls.Balls._fields))
            yield row, row["points"].to_numpy().reshape(-1, width).astype(np.int64), trees._replace(sums=trees.sums.reshape(-1, width))


def moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean of its points, rounded down."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, points, trees in unpacked(batches, books.shape[2]):
            for whole, part in zip((count, sums), balls.totals(points, trees, books)):
                whole += part
        yield sum_rows(count.ravel(), sums.reshape(-1, books.shape[2]))

    return averaged(blocks.drop("vec_ids", "labels").mapInArrow(totals, SUMS), books.reshape(-1, books.shape[2])).reshape(books.shape)


def coded(blocks: DataFrame, books: np.ndarray, id_type: str, label_type: str) -> DataFrame:
    """One row per vector: ``vec_id``, ``label``, ``code`` and ``error``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, trees in unpacked(batches, books.shape[2]):
            entry, error = (found.reshape(len(books), -1) for found in balls.owners(points, trees, books))
            n = entry.shape[1]
            digits = entry.T.astype(np.uint8).tobytes().hex().encode()
            ends = np.arange(n + 1, dtype=np.int32) * 2 * len(books)
            codes = pa.StringArray.from_buffers(n, pa.py_buffer(ends), pa.py_buffer(digits))
            yield pa.RecordBatch.from_arrays([row["vec_ids"], row["labels"], codes, pa.array(error.sum(0))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(code, f"vec_id {id_type}, label {label_type}, code string, error bigint")


def encode_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    dims: int = DIMS,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and ``error``, and the codebooks.

    ``error`` is the squared distance between the vector and what its code stands for. Codebooks start as the parts
    of the vectors with the smallest ids.
    """
    whole = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), whole_numbers(F.col(embedding)).alias("vector"))
    kept = whole.where(F.size("vector") == dims)
    first = kept.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    books = np.array([row.vector for row in first], np.int64).reshape(-1, parts, dims // parts).swapaxes(0, 1)
    without = whole.where(F.col("vector").isNotNull() & (F.size("vector") != dims)).selectExpr("vec_id", "label", "CAST(NULL AS string) AS code", "CAST(NULL AS bigint) AS error")
    if not len(first):
        return without, books
    blocks = stored(blocks_with_trees(kept, dims, parts), "trees")
    for _ in range(rounds):
        books = moved(blocks, books)
    return coded(blocks, books, type_of(kept, "vec_id"), type_of(kept, "label")).union(without), books


def codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its error, the error summed over its label, and a digest of the codebooks."""
    found, books = encode_vectors(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "codes")
    labels = stored(found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(broadcast_if_small(labels), found["label"].eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
