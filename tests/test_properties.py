"""Property tests: clean names, stable keys and date slices."""

import datetime as dt
import re
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirante.functions.keys import uuid5
from mirante.operators.conform import sanitize_name, unique_names
from mirante.plans.loads import date_slices
from mirante.plans.remote import date_slice_list

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20)


@given(TEXT)
def test_clean_names_are_safe_and_stable(name):
    out = sanitize_name(name)
    if out is None:
        return
    assert re.fullmatch(r"[a-z0-9_]+", out)
    assert "___" not in out
    assert not out.endswith("_")
    assert not out.startswith("_") or out[1:].isdigit()
    assert sanitize_name(out) == out or out[1:].isdigit()


@given(st.lists(st.sampled_from(["a", "a_1", "b", "a_2", "b_1"]), max_size=12))
def test_unique_names_are_unique(names):
    out = unique_names(names)
    assert len(set(out)) == len(out) == len(names)
    assert all(o == n or o.startswith(n + "_") for o, n in zip(out, names))


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_uuid5_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.u for r in df.select(uuid5(F.col("n")).alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


@given(st.dates(dt.date(2000, 1, 1), dt.date(2030, 1, 1)), st.integers(0, 400), st.integers(1, 31))
def test_slices_cover_range_once(start, width, days):
    end = start + dt.timedelta(days=width)
    slices = date_slice_list(start, end, days)
    covered = []
    for s, e in slices:
        s, e = dt.date.fromisoformat(s), dt.date.fromisoformat(e)
        assert (e - s).days + 1 <= days
        covered.extend(s + dt.timedelta(days=i) for i in range((e - s).days + 1))
    assert covered == [start + dt.timedelta(days=i) for i in range(width + 1)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(2020, 1, 1), dt.date(2025, 1, 1)), st.integers(0, 90)), min_size=1,
                max_size=5), st.integers(1, 10))
def test_spark_slices_match(spark, ranges, days):
    rows = [(f"s{i}", s, s + dt.timedelta(days=w)) for i, (s, w) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "source string, start date, `end` date")
    got = sorted((r.source, r.slice_index, r.slice_start.isoformat(), r.slice_end.isoformat())
                 for r in date_slices(df, days).collect())
    expected = sorted((src, i, s, e) for src, a, b in rows for i, (s, e) in enumerate(date_slice_list(a, b, days)))
    assert got == expected
