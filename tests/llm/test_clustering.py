"""Clusters are compared with a plain search of every centroid, in Python's integers."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from mirante.llm import clustering
from mirante.llm.vectors import matrix
from mirante.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, short string, cluster int"


def plain_clusters(rows, dims, k, rounds):
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(points, key=lambda p: (p[0] is None, hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = np.array([v for _, v in order[:k]], object)
    vectors = np.array([v for _, v in points], object)

    def assign():
        distances = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1).astype(np.int64)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        cluster, _ = assign()
        for c in set(cluster.tolist()):
            own = vectors[cluster == c]
            centroids[c] = own.sum(0) // len(own)
    cluster, distance = assign()
    return sorted(((i, int(c), int(d)) for (i, _), c, d in zip(points, cluster, distance)), key=str), centroids.tolist()


def test_all_embeddings(spark, tables_dir):
    given = read_table(spark, tables_dir, "embeddings")
    expected, centroids = plain_clusters([(r.vec_id, r.embedding) for r in given.collect()], 64, 40, 5)
    result = clustering.clusters_job(spark, tables_dir).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in result), key=str) == expected
    for r in result:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [float(i % 5), i / 7, -1.0, 0.5]) for i in range(40)] + [(None, [0.0, 0.0, 0.0, 0.0])]
    bad = [(50, None), (51, []), (52, [1.0]), (53, [1.0, None, 0.0, 0.0]), (54, [nan, 0.0, 0.0, 0.0]), (55, [0.0, 0.0, -inf, 0.0])]
    rows = good + good[:9] + good[:1] * 30 + bad
    vectors = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    found, centroids = clustering.cluster_vectors(vectors, dims=4, k=6, rounds=3)
    expected, plain = plain_clusters(rows, 4, 6, 3)
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected
    assert centroids.tolist() == plain


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.5], "x", 3), (2, None, "x", 3)], SCHEMA)
    assert [tuple(r) for r in clustering.cluster_vectors(one, dims=2)[0].collect()] == [(1, 0, 0)]
    assert clustering.cluster_vectors(one.where("vec_id > 1"), dims=2)[0].collect() == []


def test_short_vectors_rule_out_most_centroids(spark, tables_dir):
    given = read_table(spark, tables_dir, "embeddings").select(clustering.whole_numbers(F.col("embedding")).alias("vector"))
    axes = clustering.principal_axes(given, 64, clustering.SHARE)
    vectors = matrix(given.toArrow()["vector"].combine_chunks(), 64)
    found = clustering.nearest(vectors, clustering.shortened(vectors, axes), vectors[:40], axes)
    assert found[2] < 0.5 * 40 * len(vectors)
