"""Near-duplicate documents: a Jaccard join on word shingles by banded MinHash.

Documents with equal shingle sets form one class first, so copies are never
compared. MinHash signatures of the classes are cut into bands; band and row
counts follow from the threshold and the wanted recall. Classes that agree on a
band meet in a bucket, by a shuffle on the band's hash, where pairs are
verified on their full shingle sets.

Buckets with the same members in several bands are kept once, and a pair that
shares several bands is verified in the first of them only. Large buckets are
dealt out in blocks, one task for each pair of blocks. Links are counted where
they are found instead of being written out, and only a tree of them leaves a
task, so the tables between steps grow with the documents, not with the pairs.

Null and empty texts, and rows with a null id, have no links; repeated rows
count as copies. Ids are integers, each of one text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.batches import balanced
from mirante.llm.components import connected_components
from mirante.llm.joins import broadcast_if_small
from mirante.llm.shingles import mixed, shingle_hashes
from mirante.session import stored
from mirante.sources.tables import read_table

THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 128
#: What one block of a bucket holds at most; a task compares two blocks.
BLOCK_MEMBERS = 4_000
BLOCK_SHINGLES = 1_000_000


def band_shape(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows for which pairs at ``threshold`` meet with probability ``recall``.

    More rows make chance meetings rarer; two sets agree on a band of r rows with probability J^r.
    """
    for rows in range(max_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no band shape reaches this recall with so few hashes")


def sets_of(texts: pa.Array) -> list[np.ndarray]:
    hashes, at = shingle_hashes(texts)
    return [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]


def signatures(docs: DataFrame, doc_id: str, text: str, bands: int, rows: int) -> DataFrame:
    """Id, number of shingles, a digest of the shingle set and the band hashes of every document."""
    rng = np.random.default_rng(23)
    factors = (rng.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, bands * rows, np.uint32))

    @F.arrow_udf("struct<size:int,digest:bigint,check:bigint,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for part in balanced(texts):
            sets = sets_of(part)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys, sums = np.zeros((len(sets), bands), np.uint64), np.zeros((2, len(sets)), np.uint64)
            if len(full):
                values, starts = np.concatenate(sets), np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for k, salt in enumerate((1, 2)):
                    sums[k, full] = np.add.reduceat(mixed(values + np.uint64(salt)), starts)
                low = (values >> np.uint64(16)).astype(np.uint32)
                for i, (a, b) in enumerate(zip(*factors)):
                    least = np.minimum.reduceat(low * a + b, starts).astype(np.uint64)
                    keys[full, i // rows] = mixed(keys[full, i // rows] * np.uint64(31) + least + np.uint64(1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel()))
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int32()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), lists], ["size", "digest", "check", "bands"]
            ))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("size", pa.int32()), ("digest", pa.int64()), ("check", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return docs.select(F.col(doc_id).cast("bigint").alias("id"), sign(F.col(text)).alias("s")).select("id", "s.*")


def shingle_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        found = [s for part in balanced(texts) for s in sets_of(part)]
        offsets = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))

    return docs.select(F.col(doc_id).cast("bigint").alias("id"), sets(F.col(text)).alias("shingles"))


def verify(threshold: float):
    """A function that compares the members of two blocks (or one with itself) of a bucket."""

    def root(parent: list[int], i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("block", "ascending"), ("id", "ascending")])
        ids, copies, blocks = (group[c].to_numpy() for c in ("id", "copies", "block"))
        band, across = group["band"][0].as_py(), group["left"][0].as_py() != group["right"][0].as_py()
        bands = np.stack(group["bands"].to_numpy())
        lists = group["shingles"].chunk(0)
        sizes = lists.value_lengths().to_numpy()
        codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
        at = np.concatenate(([0], np.cumsum(sizes)))
        marked = np.zeros(codes.max() + 1, np.int32)
        links, parent = np.zeros(len(ids), np.int64), list(range(len(ids)))
        for x in range(len(ids) - 1):
            begin = int(np.searchsorted(blocks, blocks[x], side="right")) if across else x + 1
            if begin >= len(ids):
                break
            small, large = np.minimum(sizes[begin:], sizes[x]), np.maximum(sizes[begin:], sizes[x])
            met = (bands[begin:, :band] == bands[x, :band]).any(axis=1)
            new = np.flatnonzero(~met & (small >= threshold * large)) + begin
            if not len(new):
                continue
            own = codes[at[x] : at[x + 1]]
            marked[own] = 1
            if len(new) * 8 < len(ids) - begin:
                shared = np.array([marked[codes[at[y] : at[y + 1]]].sum() for y in new])
            else:
                shared = np.add.reduceat(marked[codes[at[begin] :]], at[begin:-1] - at[begin])[new - begin]
            marked[own] = 0
            alike = new[shared >= threshold * (sizes[x] + sizes[new] - shared)]
            links[x] += copies[alike].sum()
            links[alike] += copies[x]
            for y in alike.tolist():
                a, b = sorted((root(parent, x), root(parent, y)))
                parent[b] = a
        linked = np.flatnonzero(links)
        to = ids[[root(parent, i) for i in linked.tolist()]] if len(linked) else ids[:0]
        return pa.table({"node": ids[linked], "to": to, "links": links[linked]})

    return compare


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id linked to it, over any number of links) and ``n_links``.

    ``n_links`` counts the other documents whose similarity to this one reaches ``threshold``, copies included.
    """
    bands, rows = band_shape(threshold, recall)
    signed = stored(signatures(docs, doc_id, text, bands, rows), "signatures")
    same_set = ["size", "digest", "check"]
    classes = stored(
        signed.where("size > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("first_id", "size", F.posexplode("bands").alias("band", "key"))
    member = F.xxhash64("first_id")
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.count("*").alias("members"), F.sum("size").alias("shingles"), F.bit_xor(member).alias("x"), F.bit_xor(F.xxhash64(member, F.lit(1))).alias("y"))
        .where("members > 1")
        .groupBy("members", "shingles", "x", "y")
        .agg(F.min(F.struct("band", "key")).alias("b"))
        .select("b.*", F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    met = stored(banded.drop("size").join(buckets, ["band", "key"]), "buckets")
    candidates = broadcast_if_small(stored(met.select(F.col("first_id").alias("id")).distinct(), "candidates"))
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text")).join(candidates, "id", "left_semi").dropDuplicates(["id"])
    full = shingle_sets(texts, "id", "text").join(classes.select(F.col("first_id").alias("id"), "copies", "bands"), "id")
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    tiled = (
        met.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", "key", F.col("first_id").alias("id"), "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )
    found = stored(
        tiled.join(full, "id").groupBy("band", "key", "left", "right").applyInArrow(verify(threshold), "node bigint, to bigint, links bigint"), "links"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classified = (
        classes.join(links, F.col("first_id") == F.col("node"), "left").drop("node")
        .join(connected_components(found.select("node", "to")), F.col("first_id") == F.col("node"), "left")
        .select(*same_set, F.coalesce("component", "first_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("id", *(F.when(F.col("id").isNotNull(), F.col(c)).alias(c) for c in same_set)).join(classified, same_set, "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id. Rows with a null id stay."""
    found = stored(near_duplicates(docs).where("doc_id is not null"), "near-duplicates")
    extra = broadcast_if_small(stored(found.where("doc_id <> class_id").select(F.col("doc_id").alias("extra_id")).distinct(), "extra-copies"))
    kept = docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
    repeated = found.groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).union(kept.where("doc_id is null"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and how many documents are alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
