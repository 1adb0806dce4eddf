import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirante.plans import loads
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (loads.latest_load_status_job, loads.LATEST_LOAD_STATUS_SQL),
        (loads.load_summary_job, loads.LOAD_SUMMARY_SQL),
        (loads.load_durations_job, loads.LOAD_DURATIONS_SQL),
        (loads.date_slices_job, loads.date_slices_sql()),
        (loads.month_periods_job, loads.month_periods_sql()),
        (loads.closing_period_job, loads.closing_period_sql()),
    ],
)
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_family_status(spark, tables_dir):
    log = loads.load_log(spark, tables_dir)
    day = loads.latest_reference_date(log)
    assert_same(loads.source_family_status(log, day), tables_dir, loads.source_family_status_sql(day))
    # A day with no statuses: every family is present and not ok.
    empty = loads.source_family_status(log, "1999-01-01").collect()
    assert sorted((r.family, r.ok, r.statuses) for r in empty) == [
        ("gazeta_federal", False, 0), ("gazeta_municipal", False, 0)]


def test_stale_tables(spark, tables_dir):
    log = loads.load_log(spark, tables_dir)
    as_of = loads.latest_update(log)
    assert_same(loads.stale_tables(log, as_of), tables_dir, loads.stale_tables_sql(as_of))


def test_audit_append_twice_gives_two_copies(spark, tables_dir, tmp_path):
    path = str(tmp_path / "audit")
    first = loads.audit_log_append_job(spark, tables_dir, run_id="r1", as_of="2024-07-01 00:00:00", audit_path=path)
    assert_same(first, tables_dir, loads.audit_log_append_sql("historico_site", "r1", "2024-07-01 00:00:00"))
    n = first.count()
    loads.audit_log_append_job(spark, tables_dir, run_id="r1", as_of="2024-07-01 00:00:00", audit_path=path)
    assert spark.read.parquet(path).count() == 2 * n


def test_date_slices_example(spark):
    r = spark.createDataFrame([("s", dt.date(2024, 1, 1), dt.date(2024, 1, 12))], "source string, start date, `end` date")
    out = loads.date_slices(r, 5).orderBy("slice_index").collect()
    assert [(x.slice_start.day, x.slice_end.day) for x in out] == [(1, 5), (6, 10), (11, 12)]


def test_duration_labels(spark):
    from mirante.functions.labels import duration_label

    df = spark.createDataFrame([(0,), (10,), (1000,), (1_000_000,), (116_923_010,)], "ms long")
    out = [r.l for r in df.select(duration_label(F.col("ms")).alias("l")).collect()]
    assert out == ["0ms", "10ms", "1s", "16min 40s", "1d 8h 28min 43s 10ms"]


def test_closing_period_examples(spark):
    from mirante.functions.dates import closing_period_start

    df = spark.createDataFrame([(dt.date(2024, 3, 7),), (dt.date(2024, 3, 8),), (dt.date(2024, 1, 5),)], "d date")
    out = [r.p for r in df.select(closing_period_start(F.col("d"), 7).alias("p")).collect()]
    assert out == [dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2023, 12, 1)]


def test_reconcile(spark, tables_dir):
    out = loads.reconcile_site_counts_job(spark, tables_dir)
    assert_same(out, tables_dir, loads.reconcile_site_counts_sql())


def test_reconcile_examples(spark):
    log = spark.createDataFrame(
        [("historico_site", "a", True, 100), ("historico_site", "b", True, 100), ("historico_site", "c", True, 0)],
        "source string, cnes string, success boolean, table_rows long")
    recs = spark.createDataFrame([("a",)] * 95 + [("b",)] * 94, "cnes string")
    out = {r.cnes: r.passed for r in loads.reconcile_counts(log, recs).collect()}
    assert out == {"a": True, "b": False, "c": True}
    import pytest as _pytest

    with _pytest.raises(loads.ReconciliationError):
        loads.enforce_reconciliation(loads.reconcile_counts(log, recs))


def test_load_gaps(spark, tables_dir):
    assert_same(loads.load_gaps_job(spark, tables_dir), tables_dir, loads.LOAD_GAPS_SQL)


def test_load_gaps_example(spark):
    rows = [("s", "a", dt.date(2024, 1, d), ok) for d, ok in [(1, True), (2, False), (4, True), (4, None)]]
    rows += [("s", None, dt.date(2024, 1, 1), True), ("s", None, dt.date(2024, 1, 3), True)]
    log = spark.createDataFrame(rows, "source string, cnes string, reference_date date, success boolean")
    got = sorted(((r.cnes or ""), r.missing_date.day) for r in loads.load_gaps(log).collect())
    assert got == [("", 2), ("a", 2), ("a", 3)]


def test_stale_table_projects(spark, tables_dir):
    for as_of in ("2024-06-20 12:00:00", "2030-01-01 00:00:00"):
        out = loads.stale_table_projects_job(spark, tables_dir, as_of=as_of)
        assert_same(out, tables_dir, loads.stale_table_projects_sql(as_of))
