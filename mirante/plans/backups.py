"""Tables inside archives: hospital backups (tar.gz) and monthly database exports (ZIP)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirante.functions.dates import local_wall_clock
from mirante.functions.paths import file_name_of
from mirante.operators.conform import sanitize_name
from mirante.plans.landing import HOSPITAL_BACKUP_NAME, latest_backups, month_in_name
from mirante.session import scratch_path, stored
from mirante.sinks.staging import write_date_partitioned
from mirante.sources.archives import archive_members, csv_columns, csv_table_rows
from mirante.sources.dumps import insert_rows
from mirante.sources.files import fixed_width_records
from mirante.sources.tables import read_table

TABLES = ("atendimento", "paciente", "prescricao", "alta_clinica", "triagem", "cen02")
#: Parts an archive's path from a member's name where both stand in one path.
INSIDE = "!/"


def backup_tables(files: DataFrame, tables: tuple[str, ...] = TABLES) -> tuple[DataFrame, DataFrame]:
    """(rows of the wanted tables in each site's newest backups, what could not be read).

    Rows are ``cnes``, ``base_type``, ``table_name``, ``data`` (JSON text) and ``source_file``. Other tables'
    record files are left in the archive. Problems are ``source_file``, ``table_name`` and ``reason``: unreadable
    archives, rejected statements and short last records.
    """
    # One row per site and kind of backup.
    newest = F.broadcast(latest_backups(files)[0].select("path"))
    names = "|".join(map(re.escape, tables))
    members = stored(archive_members(files.join(newest, "path", "left_semi"), rf"(^|/)(hospub\.sql|({names})\._Sd?)$"), "backup-members")
    kind = F.regexp_extract(file_name_of(F.col("path")), HOSPITAL_BACKUP_NAME, 3)
    inner = members.where("error is null").select(F.concat("path", F.lit(INSIDE), "member").alias("path"), kind.alias("kind"), "content")
    archive = F.regexp_extract("path", rf"^(.*?\.tar\.gz){INSIDE}", 1).alias("source_file")
    table = F.regexp_extract("path", r"([^/]*)\._S$", 1).alias("table_name")

    inserted, rejected = insert_rows(inner.where("kind = 'sql'").where(F.col("path").endswith(".sql")))
    fields = fixed_width_records(inner.where("kind = 'openbase'"))
    entries = F.transform(F.sort_array(F.collect_list(F.struct("field_index", "field_name", "value"))), lambda f: F.struct(f["field_name"], f["value"]))
    records = fields.where("field_index >= 0").groupBy("path", "record_index").agg(F.map_from_entries(entries).alias("row_values"))
    rows = (
        inserted.where(F.col("table_name").isin(*tables)).select(archive, F.lit("postgres").alias("base_type"), "table_name", "row_values")
        .union(records.select(archive, F.lit("openbase"), table, "row_values"))
        .select(
            F.regexp_extract(file_name_of(F.col("source_file")), HOSPITAL_BACKUP_NAME, 2).alias("cnes"),
            "base_type", "table_name", F.to_json("row_values", {"ignoreNullFields": "false"}).alias("data"), "source_file",
        )
    )
    problems = (
        members.where("error is not null").select(F.col("path").alias("source_file"), F.lit(None).cast("string").alias("table_name"), F.col("error").alias("reason"))
        .union(rejected.select(archive, "table_name", "reason"))
        .union(fields.where("field_index < 0").select(archive, table, F.lit("short last record")))
    )
    return rows, problems


def backup_archive_load_job(spark: SparkSession, tables_dir: str, as_of: str | None = None, path: str | None = None) -> DataFrame:
    """Append the rows of the newest backups by load day, and list what could not be read."""
    files = read_table(spark, tables_dir, "source_exports")
    as_of = as_of or str(files.agg(local_wall_clock(F.max("modification_time"))).first()[0])
    rows, problems = backup_tables(files)
    rows = stored(rows, "backup-rows")
    root = path or scratch_path(spark, "backup_tables")
    loaded = F.lit(as_of).cast("timestamp_ntz")
    write_date_partitioned(rows.withColumn("loaded_at", loaded).withColumn("load_date", F.to_date(loaded)), f"{root}/rows", partition_cols=["load_date"])
    problems.withColumn("loaded_at", loaded).write.mode("append").parquet(f"{root}/problems")
    return rows


# ---------------------------------------------------------------- monthly database exports

FIELD_CATALOGUE = "RDB$RELATION_FIELDS"


def exported_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(CSV members of the export archives with ``table_name`` and ``month``, archives that can't be read).

    The field catalogue is no table of the database. ``month`` is null if the archive's name gives none.
    """
    members = stored(archive_members(files.where(F.lower("path").endswith(".zip")), r"(?i)\.csv$"), "exported-tables")
    clean = F.udf(lambda name: sanitize_name(name, lowercase=False))
    stem = F.regexp_extract("member", r"([^/]*)\.[^.]*$", 1)
    tables = members.where("error is null").where((stem != FIELD_CATALOGUE) & (F.octet_length("content") > 0))
    return tables.select("*", clean(stem).alias("table_name"), month_in_name(F.col("path")).alias("month")), members.where("error is not null").select("path", "error")


def firebird_export_load_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stage every table of the monthly exports as JSON rows, by table and month; each run replaces what it loads.

    Archives whose name gives no month count for the month in which they were written.
    """
    files = read_table(spark, tables_dir, "source_exports")
    tables, unreadable = exported_tables(files)
    written = files.select("path", F.to_date(F.date_trunc("month", local_wall_clock(F.col("modification_time")))).alias("written"))
    names = tables.select("path", "member", "table_name", "month").join(written, "path")
    rows = csv_table_rows(tables).join(names, ["path", "member"]).select(
        "table_name", F.coalesce("month", "written").alias("reference_month"), "row_index",
        F.to_json("values", {"ignoreNullFields": "false"}).alias("data"), F.col("path").alias("source_file"),
    )
    rows = stored(rows, "exported-rows")
    root = path or scratch_path(spark, "database_exports")
    write_date_partitioned(rows, f"{root}/rows", mode="replace", partition_cols=["table_name", "reference_month"])
    unreadable.write.mode("overwrite").parquet(f"{root}/unreadable")
    return rows


def schema_changes(tables: DataFrame) -> DataFrame:
    """Columns that a table gained or lost since the latest earlier month that has it.

    ``tables`` has ``table_name``, ``month`` and ``columns``; several rows of one month count together.
    """
    monthly = tables.where("month is not null and columns is not null").groupBy("table_name", "month").agg(
        F.array_distinct(F.flatten(F.collect_set("columns"))).alias("columns"))
    earlier = Window.partitionBy("table_name").orderBy("month")
    compared = monthly.select("*", F.lag("month").over(earlier).alias("previous_month"), F.lag("columns").over(earlier).alias("before"))
    changes = lambda kind, names: F.transform(names, lambda n: F.struct(n.alias("column_name"), F.lit(kind).alias("change")))
    both = F.concat(changes("added", F.array_except("columns", "before")), changes("removed", F.array_except("before", "columns")))
    return compared.where("previous_month is not null").select("table_name", "month", "previous_month", F.explode(both).alias("c")).select(
        "table_name", "month", "c.column_name", "previous_month", "c.change")


def export_schema_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, _ = exported_tables(read_table(spark, tables_dir, "source_exports"))
    return schema_changes(tables.select("table_name", "month", csv_columns("content").alias("columns")))
