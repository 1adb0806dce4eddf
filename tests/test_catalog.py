from mirante.sinks.catalog import clone_tables, table_clone_job
from tests.oracle import assert_same


def test_clone_twice(spark, tables_dir, tmp_path):
    loc = str(tmp_path / "cat")
    first = clone_tables(spark, tables_dir, "raw", "same_db", location=loc + "/a")
    assert first == {"sites": "same_db.sites", "exchange_rates": "same_db.exchange_rates"}
    clone_tables(spark, tables_dir, "raw", "same_db", location=loc + "/a")
    assert_same(spark.table("same_db.sites"), tables_dir, "SELECT * FROM sites")
    named = clone_tables(spark, tables_dir, "lake", "lake", tables=("sites",), location=loc + "/b")
    assert named == {"sites": "lake.sites_cloned"}


def test_job(spark, tables_dir):
    assert_same(table_clone_job(spark, tables_dir), tables_dir, "SELECT * FROM sites")
