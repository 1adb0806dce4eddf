"""Planted quotes are found, also when changed a little, and other documents are left alone."""

import random

from pyspark.sql import functions as F

from mirante.llm import decontaminate
from mirante.llm.decontaminate import RADIUS, blocks, find_leaks, fingerprints, nearby_blocks, pivots, without_leaks, words
from mirante.sources.tables import read_table


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 11))) for _ in range(n))


def test_planted_quotes(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, n)) for i, n in enumerate([12, 20, 35, 60, 120, 300])] + [(90, None), (91, ""), (92, "!?")]
    rows, planted = [(0, None), (1, ""), (2, prose(rng, 3))], set()
    for item, text in items[:6]:
        for _ in range(10):
            quote = text.split()
            if len(quote) > 100:
                quote[rng.randrange(len(quote))] = "changed"
            quote = [w.upper() + rng.choice(["", ",", "%%%"]) for w in quote]
            rows.append((len(rows), " ".join([prose(rng, rng.randrange(200)), *quote, prose(rng, rng.randrange(200))])))
            planted.add((rows[-1][0], item))
        rows.append((len(rows), prose(rng, 100) + " " + " ".join(text.split()[: len(text.split()) // 2])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == planted
    assert without_leaks(docs, benchmark).count() == len(rows) - len(planted)
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_verbatim_items_in_documents(spark, tables_dir):
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    plain = lambda text: " ".join(w for w in "".join(c if c.isalnum() else " " for c in text.lower()).split())
    texts = {r.doc_id: plain(r.text) for r in docs.collect()}
    quoted = {(d, r.item_id) for r in items.collect() for d, t in texts.items() if plain(r.text) in t}
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert quoted and quoted <= found and len(found) <= 1.1 * len(quoted)


def test_quotes_changed_at_an_end_up_to_the_threshold(spark, tables_dir):
    """The changed words are made up for the test."""
    def alike(one, other):
        one, other = ({" ".join(w[i : i + 5]) for i in range(len(w) - 4)} for w in (one, other))
        return sum(map(len, one & other)) / sum(map(len, one | other))

    rng, rows, planted = random.Random(8), [], set()
    items = read_table(spark, tables_dir, "benchmark").select("item_id", words(F.col("text")).alias("words")).where(F.size("words") >= 12)
    for item in items.orderBy("item_id").collect():
        for end in (0, 1) * 3:
            other = prose(rng, len(item.words)).split()
            edited = lambda k: other[:k] + item.words[k:] if end == 0 else item.words[: len(item.words) - k] + other[len(item.words) - k :]
            most = max(k for k in range(len(other)) if alike(item.words, edited(k)) >= 0.8)
            rows.append((len(rows), " ".join(edited(most))))
            planted.add((rows[-1][0], item.item_id))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert planted <= {(r.doc_id, r.item_id) for r in find_leaks(docs, read_table(spark, tables_dir, "benchmark")).collect()}


def test_close_fingerprints_share_a_block(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(200):
        a = rng.getrandbits(63)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(63), RADIUS))))
    frame = spark.createDataFrame(pairs, "a long, b long")
    assert frame.where(~F.arrays_overlap(blocks(F.col("a")), nearby_blocks(F.col("b")))).count() == 0


def test_fingerprint_is_the_majority_of_word_hashes(spark):
    said = spark.createDataFrame([(1, w) for w in "one two three four four".split()], "id long, word string")
    hashes = [r.h for r in said.select(F.xxhash64("word").alias("h")).collect()]
    assert fingerprints(said, "id").first().print == sum(1 << b for b in range(63) if sum(h >> b & 1 for h in hashes) * 2 > 5)


def test_quotes_with_changed_pivot_words(spark):
    """Of a long item each pivot word but one is changed, a pair of them at a time as far as the threshold allows. Made up for the test."""
    rng = random.Random(5)
    item = prose(rng, 300).split()
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    offsets = sorted(r.offset for r in pivots(items.select("item_id", words(F.col("text")).alias("words"), F.lit(300).alias("n"))).collect())
    assert len(offsets) == 8
    rows = []
    for first in range(8):
        quote = list(item)
        for k in range(4):
            quote[offsets[(first + k) % 8]] = "changed"
        rows.append((first, prose(rng, 30) + " " + " ".join(quote) + " " + prose(rng, 30)))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id for r in found} == set(range(8))


def test_null_ids_and_copies(spark):
    """One quoting document without an id takes no other with it; copies go together."""
    rng = random.Random(6)
    item = prose(rng, 30)
    rows = [(None, item), (None, "clean " * 40), (None, None), (3, "a " + item), (3, "a " + item), (3, "also clean"), (4, "a " + item)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    kept = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([rows[1], rows[2], rows[5]], key=str)


def test_many_pivots_give_the_same_quotes(spark, small_tables_dir, monkeypatch):
    found = {tuple(r) for r in decontaminate.leaks_job(spark, small_tables_dir).collect()}
    monkeypatch.setattr(decontaminate, "MAX_PIVOTS", 0)
    assert found and found == {tuple(r) for r in decontaminate.leaks_job(spark, small_tables_dir).collect()}
