"""Streams run to completion and compared with the batch computation; a rerun adds nothing."""

from mirante.plans.api import REQUEST_OUTCOME_STREAM_SQL
from mirante.streaming import jobs
from tests.oracle import assert_same, duck


def test_usage_stream(spark, tables_dir, tmp_path):
    root = str(tmp_path / "u")
    out = jobs.usage_stream_job(spark, tables_dir, root)
    assert_same(out, tables_dir, jobs.USAGE_STREAM_SQL)
    again = jobs.usage_stream_job(spark, tables_dir, root)
    assert_same(again, tables_dir, jobs.USAGE_STREAM_SQL)


def test_request_outcome_stream(spark, tables_dir, tmp_path):
    root = str(tmp_path / "r")
    out = jobs.request_outcome_stream_job(spark, tables_dir, root)
    assert_same(out, tables_dir, REQUEST_OUTCOME_STREAM_SQL)
    assert_same(jobs.request_outcome_stream_job(spark, tables_dir, root), tables_dir, REQUEST_OUTCOME_STREAM_SQL)


def test_incremental_land(spark, tables_dir, tmp_path):
    root = str(tmp_path / "l")
    out = jobs.hospital_db_incremental_land_job(spark, tables_dir, root)
    sql = "SELECT *, CAST(created_at AS DATE) AS data_particao FROM visit_records"
    assert_same(out, tables_dir, sql)
    assert_same(jobs.hospital_db_incremental_land_job(spark, tables_dir, root), tables_dir, sql)


def test_landing_takes_only_new_files(spark, tables_dir, tmp_path):
    records = spark.read.parquet(f"{tables_dir}/visit_records.parquet")
    inbox = str(tmp_path / "inbox")
    first, second = records.randomSplit([0.6, 0.4], seed=7)
    first.repartition(3).write.parquet(inbox)
    out, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    landed = jobs.land_stream(jobs.parquet_stream(spark, inbox, max_files=1), out, ckpt)
    n_first = first.count()
    assert landed.count() == n_first
    second.repartition(2).write.mode("append").parquet(inbox)
    landed = jobs.land_stream(jobs.parquet_stream(spark, inbox, max_files=1, schema=records.schema), out, ckpt)
    assert landed.count() == n_first + second.count()
    assert landed.drop("data_particao").exceptAll(records).count() == 0
    assert records.exceptAll(landed.drop("data_particao")).count() == 0


def _inbox(spark, tables_dir, table, tmp_path, parts=4):
    rows = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    path = str(tmp_path / f"{table}_inbox")
    rows.repartition(parts).write.parquet(path)
    return path, rows.schema


def test_usage_windows_over_many_batches(spark, tables_dir, tmp_path):
    path, schema = _inbox(spark, tables_dir, "usage_events", tmp_path)
    stream = jobs.parquet_stream(spark, path, max_files=1, schema=schema)
    out = jobs.usage_windows_stream(stream, str(tmp_path / "uw"), str(tmp_path / "uw_ckpt"))
    assert_same(out, tables_dir, jobs.USAGE_STREAM_SQL)
    batches = spark.read.parquet(str(tmp_path / "uw")).select("batch_id").distinct().count()
    assert batches >= 2


def test_outcome_rates_over_many_batches(spark, tables_dir, tmp_path):
    path, schema = _inbox(spark, tables_dir, "request_log", tmp_path)
    stream = jobs.parquet_stream(spark, path, max_files=1, schema=schema)
    out = jobs.outcome_rates_stream(stream, str(tmp_path / "ro"), str(tmp_path / "ro_ckpt"))
    assert_same(out, tables_dir, REQUEST_OUTCOME_STREAM_SQL)


def test_reads_start_from_compacted_rows(spark, tables_dir, tmp_path):
    path, schema = _inbox(spark, tables_dir, "usage_events", tmp_path, parts=5)
    stream = jobs.parquet_stream(spark, path, max_files=1, schema=schema)
    out = jobs.usage_windows_stream(stream, str(tmp_path / "c"), str(tmp_path / "c_ckpt"), compact_every=2)
    assert_same(out, tables_dir, jobs.USAGE_STREAM_SQL)
    assert sorted(p.name for p in (tmp_path / "c/_compacted").iterdir()) == ["upto=1", "upto=3"]
    read = {f.rsplit("/", 2)[1] for f in jobs.current_groups(spark, str(tmp_path / "c"), jobs.USAGE_KEYS).selectExpr("window_start").inputFiles()}
    assert "upto=3" in read and "upto=1" not in read
    # A crash before a compaction is logged leaves a folder that readers pass over.
    (tmp_path / "c/_compacted/upto=9").mkdir()
    assert_same(jobs.current_groups(spark, str(tmp_path / "c"), jobs.USAGE_KEYS), tables_dir, jobs.USAGE_STREAM_SQL)
