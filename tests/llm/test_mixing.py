"""Targets are compared with a plain sharing of the excess; what is taken must come near them."""

import re
from collections import defaultdict

import pytest

from mirante.llm import mixing
from mirante.sources.tables import read_table


def plain_targets(sizes, share=1.5, most=2):
    """``sizes``: words by source. Hands out the mix again until no source has more than its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), share * sum(sizes.values()), list(order)
    while left > 1e-6 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in order)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = [s for s in free if target[s] < most * sizes[s]]
    return target


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_every_source_comes_near_its_target(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = {r.doc_id: r for r in read_table(spark, tables, "documents").collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    by_source, taken = defaultdict(int), defaultdict(int)
    for i, r in docs.items():
        by_source[r.source] += size[i]
    targets = plain_targets(by_source)
    rows = mixing.mix_job(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[source])
        assert r.target == pytest.approx(targets[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    assert sorted(mixing.mix_job(spark, tables).collect()) == sorted(rows)


def test_long_documents_keep_their_share(spark):
    """Of a source that shrinks, long and short documents are kept alike."""
    docs = spark.createDataFrame([(i, "a " * (1_000 if i % 10 == 0 else 10), s) for i, s in enumerate(["x", "y", "z"] * 400)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).where("doc_id % 3 = 2").collect()
    rate = rows[0].target / rows[0].source_size
    for size in (10, 1_000):
        own = [r.copies for r in rows if r.size == size]
        # The short ones also make up for what the long ones took too much or too little.
        assert rate < 0.9 and sum(own) == pytest.approx(rate * len(own), rel=0.2)


def test_odd_rows(spark):
    rows = [(1, None, "a", 1), (2, "", None, 1), (3, " \n", "b", 1), (4, "one two", None, 1), (None, "one", None, 1), (5, "x y z", "b", 1)] + [(6, "w " * 50_000, "c", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(docs).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 2), (5, 3), (6, 50_000), (6, 50_000), (6, 50_000)]
    assert all(0 <= r.copies <= 2 for r in found) and all(r.copies == 0 for r in found if r.size == 0)
    assert {r.source_size for r in found} == {0, 3, 150_000}
    assert mixing.mix_sources(docs.where("false")).collect() == []
    assert [r.copies for r in mixing.mix_sources(docs.where("doc_id < 4")).collect()] == [0, 0, 0]
