"""Benchmark items quoted in documents, found by SimHash over item-sized windows.

A window has as many words as an item. Windows are laid where a document
repeats one of the item's pivot words (the longest word of each of its
segments), so that the two line up. Segments are short enough that a quote with
every pivot word changed falls below the threshold. Every window and item gets a
63-bit SimHash of its words, cut into ``BLOCKS`` blocks. Of two fingerprints
within ``RADIUS`` bits at least one block differs in no more than ``NEAR`` bits,
so a join of the windows' blocks with all blocks near the items' finds every
such pair. Candidates are verified exactly: the shingles that window and item
share must carry at least ``threshold`` of the weight of all their shingles,
with a shingle's length in characters as weight.

Words are runs of letters and digits in lower case, so changed punctuation or
case hides nothing. Null and empty texts match nothing. Repeated rows give one
result per document id and item; items with equal texts are all reported.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.joins import broadcast_if_small
from mirante.llm.spans import let
from mirante.session import stored
from mirante.sources.tables import read_table

BREAK = r"[^\p{L}\p{N}]+"
#: An item has at least this many segments, and one for each ``SEGMENT`` words. A changed word takes five shingles
#: with it, so at most one word in 45 can change alone within the threshold.
SEGMENTS = 4
SEGMENT = 40
SHINGLE = 5
THRESHOLD = 0.8
#: A window that keeps 0.8 of an item's shingles differs from it in 8 bits on average, and rarely in more than 16.
BLOCKS = 6
NEAR = 2
RADIUS = BLOCKS * (NEAR + 1) - 1
EDGES = [i * 63 // BLOCKS for i in range(BLOCKS + 1)]
#: Counters of 21 bits, three in a 63-bit number: numbers of up to a million words fit.
LANES = 21
LANE_MASK = 1 | 1 << LANES | 1 << 2 * LANES
#: Pivots up to this many are broadcast to the documents' words.
MAX_PIVOTS = 1_000_000
#: Windows up to this many are broadcast to their texts; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAK), "")


def fingerprints(said: DataFrame, *keys: str) -> DataFrame:
    """For each group of ``word`` by ``keys`` 63 bits as ``print``, each set if it is set in the hashes of more than half of the words."""
    hashed = said.select(*keys, F.xxhash64("word").alias("hash"))
    lanes = hashed.groupBy(*keys).agg(
        F.count("*").alias("said"), *(F.sum(F.shiftright("hash", k).bitwiseAND(LANE_MASK)).alias(f"lane_{k}") for k in range(LANES))
    )
    seen = lambda b: F.shiftright(f"lane_{b % LANES}", b // LANES * LANES).bitwiseAND((1 << LANES) - 1)
    bits = (F.when(2 * seen(b) > F.col("said"), F.lit(1 << b)).otherwise(F.lit(0)).cast("bigint") for b in range(3 * LANES))
    return lanes.select(*keys, reduce(Column.bitwiseOR, bits).alias("print"))


def blocks(fingerprint: Column) -> Column:
    """Each block's bits, with the block's number above them."""
    return F.array(*(F.shiftright(fingerprint, a).bitwiseAND((1 << b - a) - 1) + (i << 16) for i, (a, b) in enumerate(zip(EDGES, EDGES[1:]))))


def nearby_blocks(fingerprint: Column) -> Column:
    """The blocks of all fingerprints that differ in up to ``NEAR`` bits of one block."""
    flips = [[sum(1 << bit for bit in chosen) for k in range(NEAR + 1) for chosen in combinations(range(b - a), k)] for a, b in zip(EDGES, EDGES[1:])]
    flipped = lambda i, block: F.transform(F.array(*map(F.lit, flips[i])), lambda flip: block.bitwiseXOR(flip))
    return let(blocks(fingerprint), lambda block: F.flatten(F.array(*(flipped(i, block[i]) for i in range(BLOCKS)))))


def shingles(word: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(word) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(word, i, SHINGLE), " ")))


def weight(shingle: Column) -> Column:
    return F.aggregate(shingle, F.lit(0).cast("bigint"), lambda total, x: total + F.length(x))


def similarity(one: Column, other: Column) -> Column:
    """Weight of the shingles in both lists over the weight of those in either."""
    shares = F.struct(weight(one).alias("one"), weight(other).alias("other"), weight(F.array_intersect(one, other)).alias("both"))
    return let(shares, lambda s: s["both"] / F.greatest(s["one"] + s["other"] - s["both"], F.lit(1)))


def pivots(items: DataFrame) -> DataFrame:
    """The longest word of each segment of each item: ``word``, its ``offset`` in the item and the item's length ``n``."""
    placed = items.select("item_id", "n", F.posexplode("words").alias("offset", "word"))
    segment = F.floor(F.col("offset") * F.greatest(F.lit(SEGMENTS), F.ceil(F.col("n") / SEGMENT)) / F.col("n"))
    return (
        placed.groupBy("item_id", "n", segment.alias("segment"))
        .agg(F.max(F.struct(F.length("word").alias("chars"), (-F.col("offset")).alias("back"), F.col("word"))).alias("p"))
        .select("p.word", (-F.col("p.back")).alias("offset"), "n")
        .distinct()
    )


def cut(docs: DataFrame, windows: DataFrame, *more: str) -> DataFrame:
    """The ``words`` of each window (``key``, ``start``, ``n`` and the columns ``more``) in every document with its key."""
    lists = stored(windows.groupBy("key").agg(F.collect_list(F.struct("start", "n", *more)).alias("windows")), "windows")
    total = lists.agg(F.sum(F.size("windows"))).first()[0] or 0
    texts = docs.join(F.broadcast(lists) if total <= BROADCAST_WINDOWS else lists, "key")
    slices = let(words(F.col("text")), lambda word: F.transform("windows", lambda w: F.struct(w.alias("at"), F.slice(word, w["start"] + 1, w["n"]).alias("words"))))
    return texts.select("doc_id", "key", F.explode(slices).alias("w")).select("doc_id", "key", "w.at.*", "w.words")


def quotes(docs: DataFrame, items: DataFrame, threshold: float, *ids: str) -> DataFrame:
    """One row per text with the columns ``ids`` and item quoted in it: ``item_id``, ``similarity`` and ``first_word``."""
    items = items.select("item_id", words(F.col("text")).alias("words")).select("*", F.size("words").alias("n")).where("n > 0")
    items = stored(items.withColumn("row", F.monotonically_increasing_id()), "benchmark")
    places = stored(pivots(items), "pivots")
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")
    if places.count() <= MAX_PIVOTS:
        # Windows are cut while their text is at hand, so texts aren't shuffled.
        said = docs.select("key", words(F.col("text")).alias("words")).select("key", "words", F.posexplode("words").alias("at", "word"))
        met = said.join(F.broadcast(places), "word").select("key", "words", start, "n")
        windows = met.select("key", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("words"))
    else:
        said = docs.select("key", F.posexplode(words(F.col("text"))).alias("at", "word"))
        windows = cut(docs, said.join(places, "word").select("key", start, "n").distinct())

    # Copies of a text share its windows, so each window gets a number of its own.
    spoken = windows.withColumn("row", F.monotonically_increasing_id()).select("key", "start", "n", "row", F.explode("words").alias("word"))
    printed = fingerprints(spoken, "key", "start", "n", "row").select("key", "start", "n", "print", F.explode(blocks(F.col("print"))).alias("block"))
    marked = fingerprints(items.select("row", F.explode("words").alias("word")), "row").withColumnRenamed("print", "item_print")
    keyed = items.join(marked, "row").select("row", "n", "item_print", F.explode(nearby_blocks(F.col("item_print"))).alias("block"))
    near = printed.join(broadcast_if_small(stored(keyed, "blocks")), ["n", "block"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)

    pairs = cut(docs, near.select("key", "start", "n", "row").distinct(), "row")
    known = broadcast_if_small(items.select("row", "item_id", shingles(F.col("words")).alias("item_shingles")))
    alike = let(shingles(F.col("words")), lambda own: similarity(own, F.col("item_shingles")))
    return (
        pairs.join(known, "row")
        .groupBy(*ids, "item_id")
        .agg(F.max(F.struct(alike.alias("similarity"), (-F.col("start")).alias("back"))).alias("best"))
        .where(F.col("best.similarity") >= threshold)
        .select(*ids, "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document and benchmark item quoted in it: ids, ``similarity`` and the quote's ``first_word`` (from 0)."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    return quotes(docs, items, threshold, "doc_id")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that quote a benchmark item. Documents are told apart by their texts, so ids may be null or repeated."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    leaked = stored(quotes(keyed, benchmark.select("item_id", "text"), THRESHOLD, "key").select(F.col("key").alias("leaked")).distinct(), "leaked")
    return docs.join(broadcast_if_small(leaked), F.xxhash64(docs["text"]) == F.col("leaked"), "left_anti")


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents quote."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
