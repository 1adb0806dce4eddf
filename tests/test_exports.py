"""Loads of exports and stored API pages; the small feeds here are made up for the tests."""

import datetime

from mirante.plans import api
from tests.oracle import assert_same

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
NOON = datetime.datetime(2024, 3, 5, 15)


def files(spark, **contents):
    return spark.createDataFrame([(f"gs://feeds/{n}.csv", NOON, len(t), bytearray(t.encode())) for n, t in contents.items()], SCHEMA)


def test_backfill_plan_equals_sql(spark, tables_dir):
    assert_same(api.request_backfill_plan_job(spark, tables_dir), tables_dir, api.REQUEST_BACKFILL_PLAN_SQL)
