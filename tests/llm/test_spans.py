"""Spans are compared with Python's regular expressions, on texts with many matches."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from mirante.llm.spans import apart, find_spans, replace_spans, running


def test_running_totals(spark):
    rows = [(list(range(n)),) for n in (0, 1, 2, 3, 8, 1_000)]
    frame = spark.createDataFrame(rows, "v array<bigint>").select("v", running(F.col("v"), lambda a, b: a + b).alias("total"))
    assert all(r.total == [sum(r.v[: i + 1]) for i in range(len(r.v))] for r in frame.collect())


@pytest.mark.parametrize("n", [3, 2_000])
def test_find_and_replace(spark, n):
    rng = random.Random(n)
    text = "".join(rng.choice(["é😀 ", "x" * rng.randrange(3_000 // n + 2), "\n"]) + rng.choice(["ab12", "99", "-"]) for _ in range(n))
    frame = spark.createDataFrame([(text,), ("",), ("none",)], "text string")
    one, two = (find_spans(F.col("text"), p, k) for p, k in (("[a-z]?[0-9]+", "one"), ("b1|9", "two")))
    found = frame.select("text", one.alias("one"), two.alias("two"), apart(one, two).alias("apart"), replace_spans(F.col("text"), F.concat(one, two), lambda s: F.lit("#")).alias("clean"))
    for r in found.collect():
        plain = [(m.start(), m.end()) for m in re.finditer("[a-z]?[0-9]+", r.text)]
        others = [(m.start(), m.end()) for m in re.finditer("b1|9", r.text)]
        assert [(s.start, s.end) for s in r.one] == plain and [(s.start, s.end) for s in r.two] == others
        assert [(s.start, s.end) for s in r.apart] == [p for p in plain if not any(o[0] < p[1] and p[0] < o[1] for o in others)]
        assert r.clean == re.sub("[a-z]?[0-9]+", "#", r.text)


def test_a_long_list_of_matches_takes_seconds(spark):
    text = " ".join(f"user{i}@example.org" for i in range(100_000))
    frame = spark.createDataFrame([(text,)], "text string")
    spans = find_spans(F.col("text"), r"[a-z0-9]+@example\.org", "email")
    start = time.perf_counter()
    row = frame.select(F.size(spans).alias("n"), F.length(replace_spans(F.col("text"), spans, lambda s: F.lit("#"))).alias("left"), F.size(apart(spans, spans)).alias("apart")).first()
    assert (row.n, row.left, row.apart) == (100_000, 199_999, 0)
    assert time.perf_counter() - start < 60
