"""Bounds and predicates of the database readers (no database is started in tests)."""

import datetime as dt

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirante.sources.databases import load_db_shards, range_predicates, resolve_since, staged_shards, window_predicate


def test_resolve_since():
    as_of = dt.datetime(2024, 3, 1, 12, 0)
    assert [resolve_since(s, as_of) for s in ("D-1", "M-0", "M-3", "Y-1", "2023-05-06")] == [
        dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2023, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 5, 6)]
    assert window_predicate("created_at", dt.date(2024, 2, 29), as_of) == (
        "created_at BETWEEN '2024-02-29 00:00:00' AND '2024-03-01 12:00:00'")


@given(st.integers(-1000, 1000), st.integers(0, 5000), st.integers(1, 700))
def test_ranges_cover_exactly_once(low, width, batch):
    high = low + width
    preds = range_predicates("id", low, high, batch)
    covered = []
    for p in preds:
        lo = int(p.split(">= ")[1].split(" AND")[0])
        hi = int(p.split("<= ")[1])
        assert hi - lo + 1 <= batch
        covered.extend(range(lo, hi + 1))
    assert covered == list(range(low, high + 1))


def test_empty_range():
    assert range_predicates("id", 5, 4, 10) == []


def test_a_failing_shard_does_not_stop_the_others(spark, tmp_path):
    """One site cannot be opened, another fails while it is read."""
    def missing():
        raise ConnectionError("no such database")

    rows = spark.range(10)
    shards = {
        "11": lambda: rows.withColumn("Nome Social", F.lit("x")),
        "12": missing,
        "13": lambda: rows.withColumn("v", F.when(F.col("id") == 7, F.raise_error(F.lit("lost connection")).cast("string"))),
        "14": lambda: rows.limit(0),
        "15": lambda: rows,
    }
    for _ in range(2):
        outcomes = {r.cnes: r for r in load_db_shards(shards, str(tmp_path), "day 1", spark).collect()}
        assert {k: r.status for k, r in outcomes.items()} == {"11": "success", "12": "failed", "13": "failed", "14": "empty", "15": "success"}
        assert outcomes["11"].table_rows == 10 and "no such database" in outcomes["12"].error_message and "lost connection" in outcomes["13"].error_message
        staged = staged_shards(spark, str(tmp_path)).groupBy("_cnes").agg(F.count("*").alias("n"), F.count("Nome_Social").alias("named")).collect()
        assert {(str(r._cnes), r.n, r.named) for r in staged} == {("11", 10, 10), ("15", 10, 0)}
