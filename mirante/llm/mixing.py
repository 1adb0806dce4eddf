"""A training mix in which every source has its target number of words.

Each source gets a share of the mix by its weight, but at most ``MOST`` times
its own words. How often a document enters the mix is found by entropy
balancing: of all rates that give a source its target, take those closest to 1
in relative entropy. They are ``exp(tilt * size)``, at most ``MOST``, and the
tilt solves a convex problem by Newton's method. Documents of one source are
balanced in classes of similar length, each with its share of the target;
otherwise a source that must shrink would lose its long documents first.

Rates depend only on source and size, so all steps but the first and the last
work on counts of documents by source and size, however large a source is.
Rates become whole copies from the longest documents to the shortest, each size
making up for what the longer ones took too much or too little.

Null and empty texts have no words and are never taken. Documents without a
source are a source of their own, the last one. Ids may be null; repeated rows
count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.joins import broadcast_if_small
from mirante.operators.ranking import global_rank
from mirante.session import stored
from mirante.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most copies of one document.
MOST = 2
#: How near the rates come to a class's target.
TOLERANCE = 1e-9


def weighed(sources: DataFrame, weights: Sequence[int]) -> DataFrame:
    """``sources`` with the ``weight`` of each by its place in code point order, null last."""
    ranked = global_rank(sources, [F.asc_nulls_last("source")])
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).drop("rank")


def with_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """``sources`` (``source_size`` and ``weight``) with the ``target`` of each.

    Targets stand in the ratio of the weights; what goes beyond ``most`` times a source's size is shared
    among the others, until no target does.
    """
    cap, level, before = most * F.col("source_size"), 0.0, -1.0
    while level != before:
        full = F.col("weight") * level > cap
        row = sources.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(full, cap)).alias("held"), F.sum(F.when(~full, F.col("weight"))).alias("free")
        ).first()
        before, level = level, (share * (row.words or 0) - (row.held or 0)) / row.free if row.free else float("inf")
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def tilted(cells: DataFrame, most: int) -> DataFrame:
    """``cells`` (documents of one source and size) with the ``rate`` at which they enter the mix.

    Each round of Newton's method improves the tilts of all classes at once; a step that leaves the range known
    to hold the solution is replaced by the middle of that range.
    """
    # Sizes of a class lie between a power of two and the next, so a document's tilt is 1 to 2 times its class's.
    length = F.col("size") / F.pow(F.lit(2.0), F.col("class"))
    words = F.col("n") * F.col("size")
    rate = F.least(F.lit(float(most)), F.exp(F.col("tilt") * length))
    ratio = F.ln(F.col("ratio"))
    classes = cells.groupBy("place", "class", "ratio").agg(F.sum(words).alias("words"))
    state = stored(
        classes.select("place", "class", (F.col("words") * F.col("ratio")).alias("wanted"), F.least(ratio, ratio / 2).alias("low"), F.greatest(ratio, ratio / 2).alias("high"), ratio.alias("tilt")),
        "tilts",
    )
    while True:
        taken = cells.join(state, ["place", "class"]).groupBy("place", "class", "wanted", "low", "high", "tilt").agg(
            F.sum(words * rate).alias("taken"), F.sum(F.when(rate < most, words * rate * length)).alias("slope")
        )
        excess = F.col("taken") - F.col("wanted")
        taken = taken.withColumns({"error": F.abs(excess) / F.col("wanted"), "low": F.when(excess <= 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(excess >= 0, F.col("tilt")).otherwise(F.col("high"))})
        step = F.col("tilt") - excess / F.col("slope")
        better = F.when(F.col("error") <= TOLERANCE, F.col("tilt")).when(step.between(F.col("low"), F.col("high")), step).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(taken.select("place", "class", "wanted", "low", "high", better.alias("tilt"), "error"), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0) <= TOLERANCE:
            # Rounding makes the rates independent of the order in which sums were added up.
            return cells.join(state.select("place", "class", "tilt"), ["place", "class"]).select("place", "size", "n", F.round(rate, 7).alias("rate"))


def whole_copies(rates: DataFrame, most: int) -> DataFrame:
    """For the documents of each source and size the number of ``copies`` that all of them together have in the mix.

    A source comes as one group with a row for each size. As sizes add up to its words, a source of 10 ** 12 words
    has at most 1.5 million of them.
    """

    def deal(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending")])
        sizes, counts = (group[c].to_numpy() for c in ("size", "n"))
        due, copies = 0.0, np.zeros(len(sizes), np.int64)
        for i, (size, n, wanted) in enumerate(zip(sizes.tolist(), counts.tolist(), (counts * group["rate"].to_numpy()).tolist())):
            due += wanted * size
            copies[i] = min(max(round(due / size), 0), most * n)
            due -= int(copies[i]) * size
        return pa.table({"place": group["place"], "size": group["size"], "copies": copies})

    return rates.groupBy("place").applyInArrow(deal, "place bigint, size bigint, copies bigint")


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[int] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST,
) -> DataFrame:
    """One row per document: ``doc_id``, its ``size`` in words, ``source_size``, its source's ``target``, and its ``copies`` in the mix."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size")), "sizes")
    # Documents of one source and size stand together, in the order of a hash.
    ranked = stored(global_rank(sized, [F.asc_nulls_last("source"), F.desc("size"), F.xxhash64("doc_id"), F.col("doc_id")]), "ranked")
    cells = stored(ranked.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("rank").alias("first")), "cells")

    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.min("first").alias("place"))
    sources = stored(with_targets(weighed(sources, weights), share, most), "targets")
    known = sources.select("place", "source_size", "target", F.col("source").alias("name"))
    cells = stored(cells.join(broadcast_if_small(known), F.col("source").eqNullSafe(F.col("name"))).drop("name"), "cells")

    full = cells.where("size > 0").select("place", "size", "n", (F.col("target") / F.col("source_size")).alias("ratio"), F.floor(F.log2("size")).alias("class"))
    copies = whole_copies(tilted(stored(full, "classes"), most), most)
    dealt = cells.join(copies, ["place", "size"], "left").select(
        F.col("source").alias("of"), F.col("size").alias("sized"), "n", "first", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("all_copies")
    )
    one = F.expr("all_copies DIV n") + F.when(F.col("rank") - F.col("first") < F.col("all_copies") % F.col("n"), 1).otherwise(0)
    return ranked.join(broadcast_if_small(stored(dealt, "copies")), F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("sized"))).select(
        "doc_id", "size", "source_size", "target", one.alias("copies")
    )


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
