"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirante.session import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``component``) reachable from each ``node``, from edges (``node``, ``to``).

    Nodes with no edge to another node are left out. Each round ties every
    node's larger neighbours, then its smaller ones, to the smallest node that
    it knows, until every component is a star around its smallest node. The
    number of edges never grows, and no node's neighbours are gathered.
    """
    stars = stored(
        edges.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct(), "edges"
    )
    before, now = None, _state(stars)
    while now != before:
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        stars = stored(smaller.union(least).distinct(), "edges")
        before, now = now, _state(stars)
    return stars.select("node", F.col("to").alias("component"))
