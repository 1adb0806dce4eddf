"""Writers for staged tables, date-partitioned tables and audit logs.

Staged tables hold text columns so that column drift or odd values in a
source can never break a load; readers type them back. Date partitions use
``ano_particao=YYYY/mes_particao=MM/data_particao=YYYY-MM-DD`` folders, month
always zero padded. Writes go through Spark's commit protocol, so a lost
executor only re-runs its tasks and never leaves partial files visible.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["ano_particao", "mes_particao", "data_particao"]

_MODES = {"append": "append", "replace": "overwrite", "create": "errorifexists", "skip": "ignore"}


def write_staging(df: DataFrame, path: str, mode: str, fmt: str = "parquet", sep: str = ",") -> bool:
    """Create, append to or replace a staged table. An empty frame writes nothing, even under replace.

    ``mode`` is required: ``append``, ``replace``, ``create`` (fail if present) or
    ``skip`` (leave an existing table alone). Returns whether anything was written.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {sorted(_MODES)}")
    if df.isEmpty():
        return False
    writer = df.write.mode(_MODES[mode])
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).csv(path)
    else:
        writer.option("compression", "zstd").parquet(path)
    return True


def with_date_partitions(df: DataFrame, date_col) -> DataFrame:
    """Add the year / month / day partition text columns derived from a date or timestamp column."""
    d = F.to_date(date_col)
    return df.withColumns(
        {
            "ano_particao": F.date_format(d, "yyyy"),
            "mes_particao": F.date_format(d, "MM"),
            "data_particao": F.date_format(d, "yyyy-MM-dd"),
        }
    )


def run_folder(path: str, run_id: str) -> str:
    """Where the rows of one run lie in a table: in a partition ``run_id``, without characters that paths can't hold."""
    return f"{path}/run_id={re.sub(r'[^0-9A-Za-z._-]+', '-', run_id)}"


def write_date_partitioned(df: DataFrame, path: str, mode: str = "append", partition_cols=PARTITION_COLUMNS, run_id: str | None = None) -> None:
    """Write with one folder per partition value; the partition columns live only in folder names.

    Rows are clustered by partition value with a rebalance, so each task
    writes few files, while adaptive execution splits a partition value that
    holds a large share of the rows (a busy day) over several tasks and merges
    small ones. ``replace`` overwrites only the partitions present in ``df``;
    an empty frame therefore adds or replaces no partition, without a separate
    emptiness check (which would compute ``df`` twice).

    With a ``run_id`` the rows become those of that run: a run that is started
    again replaces what it wrote before, all of it, and leaves other runs alone.
    """
    clustered = df.hint("rebalance", *partition_cols)
    (
        clustered.write.mode(_MODES.get(mode, mode) if run_id is None else "overwrite")
        .option("partitionOverwriteMode", "dynamic" if run_id is None else "static")
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path if run_id is None else run_folder(path, run_id))
    )


def append_audit_log(rows: DataFrame, path: str, time_col: str = "event_time", run_id: str | None = None) -> None:
    """Append outcome rows to an audit log partitioned by the event's date; with a ``run_id`` they replace that run's."""
    dated = rows.withColumn("event_date", F.to_date(F.col(time_col)))
    write_date_partitioned(dated, path, partition_cols=["event_date"], run_id=run_id)


class MissingFileDateError(ValueError):
    """A file name holds no date and no override was given."""


def partition_by_file_date(df: DataFrame, path_col: str = "_source_file", level: str = "day",
                           override: str | None = None, check: bool = True) -> DataFrame:
    """Add partition columns from the first date (``YYYYMMDD`` or ``YYYY-MM-DD``) in each row's file name.

    ``level`` is ``day`` (year / month / day folders) or ``month`` (year /
    month). A given ``override`` date wins. A file without a date is an error.
    """
    name = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    written = F.regexp_extract_all(name, F.lit(r"\d{4}-\d{2}-\d{2}|\d{8}"), F.lit(0))
    dates = F.transform(written, lambda w: F.try_to_date(F.replace(w, F.lit("-"), F.lit("")), "yyyyMMdd"))
    found = F.get(F.filter(dates, F.isnotnull), 0)
    d = F.lit(override).cast("date") if override else found
    dated = df.withColumn("__d", d)
    if check and override is None and dated.where(F.col("__d").isNull()).limit(1).count():
        raise MissingFileDateError("a file name holds no date")
    cols = {"ano_particao": F.date_format("__d", "yyyy"), "mes_particao": F.date_format("__d", "MM")}
    if level == "day":
        cols["data_particao"] = F.date_format("__d", "yyyy-MM-dd")
    return dated.withColumns(cols).drop("__d")
