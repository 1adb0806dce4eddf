"""Copying tables between catalog databases."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from mirante.session import scratch_path
from mirante.sources.tables import read_table

DEFAULT_CLONE_TABLES = ("sites", "exchange_rates")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def clone_tables(spark: SparkSession, tables_dir: str, source_db: str, dest_db: str, tables=DEFAULT_CLONE_TABLES,
                 location: str | None = None) -> dict[str, str]:
    """Replace copies of ``tables`` in ``dest_db`` (created when absent); returns source -> copy name.

    A copy keeps the table's name, or gets ``_cloned`` appended when both
    databases have the same name. Copies are external tables under
    ``location`` (default: a folder under the checkpoint folder), so a second
    run overwrites them in place.
    """
    for name in (source_db, dest_db, *tables):
        if not _NAME.match(name):
            raise ValueError(f"not a plain identifier: {name!r}")
    root = location or scratch_path(spark, f"catalog_{dest_db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dest_db} LOCATION '{root}'")
    suffix = "_cloned" if source_db == dest_db else ""
    copies = {}
    for name in tables:
        target = f"{name}{suffix}"
        read_table(spark, tables_dir, name).write.mode("overwrite").option("path", f"{root}/{target}").saveAsTable(
            f"{dest_db}.{target}")
        copies[name] = f"{dest_db}.{target}"
    return copies


def table_clone_job(spark: SparkSession, tables_dir: str, source_db: str = "raw", dest_db: str = "raw_copy",
                    tables=DEFAULT_CLONE_TABLES) -> DataFrame:
    copies = clone_tables(spark, tables_dir, source_db, dest_db, tables)
    return spark.table(copies["sites"]) if "sites" in copies else spark.table(next(iter(copies.values())))
