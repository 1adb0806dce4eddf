import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirante.plans import incidents as inc
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (inc.patient_ages_job, inc.PATIENT_AGES_SQL),
        (inc.person_labels_job, inc.PERSON_LABELS_SQL),
        (inc.episode_code_groups_job, inc.EPISODE_CODE_GROUPS_SQL),
        (inc.clean_code_labels_job, inc.CLEAN_CODE_LABELS_SQL),
        (inc.incident_summary_job, inc.INCIDENT_SUMMARY_SQL),
        (inc.best_code_label_job, inc.BEST_CODE_LABEL_SQL),
        (inc.code_group_edges_job, inc.CODE_GROUP_EDGES_SQL),
    ],
)
def test_matches_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_listing_matches_sql(spark, tables_dir):
    ep = inc.episodes(spark, tables_dir)
    day = inc.latest_day(ep)
    assert_same(inc.incident_listing(ep, day), tables_dir, inc.incident_listing_sql(day.isoformat()))


def test_ages_examples(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 10, 9)), (2, dt.date(2024, 10, 8)), (3, dt.date(2000, 12, 31)), (4, None)],
        "id int, b date",
    )
    from mirante.functions.dates import completed_years

    out = df.select("id", completed_years(F.col("b"), F.lit(dt.date(2025, 10, 8))).alias("a")).orderBy("id").collect()
    assert [r.a for r in out] == [0, 1, 24, None]
    leap = spark.range(1).select(
        completed_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2001, 2, 28))).alias("x"),
        completed_years(F.lit(dt.date(2000, 2, 29)), F.lit(dt.date(2001, 3, 1))).alias("y"),
    ).first()
    assert (leap.x, leap.y) == (0, 1)


def test_code_group_examples(spark):
    df = spark.createDataFrame([("Y891",), ("X99",), ("Z00",), (None,), ("w20",)], "c string")
    out = [r.g for r in df.select(inc.code_group(F.upper(F.col("c"))).alias("g")).collect()]
    assert out == ["Y85–Y89", "X85–Y09", "?", "?", "W20–W49"]


def test_report_carries_the_counts_of_its_day(spark, tables_dir):
    rows = inc.incident_report_job(spark, tables_dir).collect()
    assert {r.day_visits for r in rows} == {len(rows)}
    assert {r.day_distinct_codes for r in rows} == {len({r.cid_id for r in rows} - {None})}
