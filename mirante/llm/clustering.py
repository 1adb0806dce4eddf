"""Clusters of vectors around centroids, exact to the last unit.

Vectors are whole numbers (see ``vectors``). They are rotated onto their
principal axes once, and each is stored with its leading coordinates there, as
many as hold ``SHARE`` of the variance, and the length of what these leave out.
The squared distance between two such short vectors never exceeds that between
the full ones, so it rules out most centroids; only the others are compared in
full, in integers.

Each round sums the vectors of every cluster inside the tasks; only one sum for
each cluster, task and component is shuffled, however large a cluster is.

Vectors that are null, have another number of components than ``dims``, or have
a component that is null, infinite or no number are left out. Repeated rows
give repeated results. If fewer than ``k`` vectors are left, each of them starts
a cluster; without any, the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.vectors import SUMS, averaged, matrix, rows_of, sum_rows, whole_numbers
from mirante.session import stored
from mirante.sources.tables import read_table

DIMS = 64
CLUSTERS = 40
ROUNDS = 5
SHARE = 0.8
SEED = "2:"
#: Vectors compared at once: bounds the memory of a task.
SLICE = 1_024


def principal_axes(points: DataFrame, dims: int, share: float) -> np.ndarray:
    """The directions in which the vectors vary most, as orthonormal columns: as many as hold ``share`` of their variance."""
    if points.limit(2).count() < 2:
        return np.eye(dims)[:, :1]
    model = PCA(k=dims, inputCol="point", outputCol="turned").fit(points.select(array_to_vector("vector").alias("point")))
    leading = 1 + int(np.searchsorted(np.cumsum(model.explainedVariance.toArray()), share))
    return model.pc.toArray()[:, :leading]


def shortened(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each vector's coordinates along ``axes`` and the length of its remainder."""
    along = vectors @ axes
    rest = (vectors.astype(np.float64) ** 2).sum(1) - (along**2).sum(1)
    return np.column_stack([along, np.sqrt(np.maximum(rest, 0))])


def rotated(points: DataFrame, axes: np.ndarray) -> DataFrame:
    """``points`` with their shortened vectors as ``short``."""

    @F.arrow_udf("array<double>")
    def shorten(vectors: pa.Array) -> pa.Array:
        return rows_of(shortened(matrix(vectors, len(axes)), axes))

    return points.withColumn("short", shorten("vector"))


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The number of the nearest centroid of each vector (of several the smallest), its squared distance, and how many distances that took."""
    own = shortened(centroids, axes)
    lengths = (short**2).sum(1)[:, None] + (own**2).sum(1)
    # The margin covers the rounding of floating-point numbers.
    bound = lengths - 2 * short @ own.T - 1e-9 * lengths - 1e-6
    rows = np.arange(len(vectors))
    guess = bound.argmin(1)
    reached = ((vectors - centroids[guess]) ** 2).sum(1)
    point, centroid = np.nonzero(bound <= reached[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[point, centroid] = ((vectors[point] - centroids[centroid]) ** 2).sum(1)
    cluster = distance.argmin(1)
    return cluster, distance[rows, cluster], len(point) + len(rows)


def slices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            part = batch.slice(start, SLICE)
            short = part["short"]
            yield part, matrix(part["vector"], dims), matrix(short, len(short[0]))


def moved(points: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down; those without vectors stay."""
    k, dims = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, vectors, short in slices(batches, dims):
            cluster = nearest(vectors, short, centroids, axes)[0]
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, vectors)
        yield sum_rows(counts, sums)

    return averaged(points.select("vector", "short").mapInArrow(totals, SUMS), centroids)


def assigned(points: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    """One row per vector: ``vec_id``, its ``cluster`` and the squared ``distance`` to its centroid."""
    id_type = points.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors, short in slices(batches, centroids.shape[1]):
            cluster, distance, _ = nearest(vectors, short, centroids, axes)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    dims: int = DIMS,
    k: int = CLUSTERS,
    rounds: int = ROUNDS,
    share: float = SHARE,
    seed: str = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``vec_id``, ``cluster`` and ``distance``, and the centroids that these refer to.

    The first centroids are the ``k`` vectors with the smallest hash of ``seed`` and their id.
    """
    points = vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(embedding)).alias("vector")).where(F.size("vector") == dims)
    draw = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = points.select(draw.alias("draw"), "vector").orderBy(F.asc_nulls_last("draw"), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dims)
    if not len(first):
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids
    axes = principal_axes(points, dims, share)
    points = stored(rotated(points, axes), "rotated")
    for _ in range(rounds):
        centroids = moved(points, centroids, axes)
    return assigned(points, centroids, axes), centroids


def clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over its cluster and over all, and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "clusters")
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(i, sums[i], sum(sums.values()), digests[i]) for i in sums]
    # One row per cluster.
    about = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
