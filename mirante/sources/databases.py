"""Relational database sources over JDBC.

Windows are pushed to the database as WHERE predicates, and large tables are
read in parallel as disjoint key ranges, one Spark partition per range, so
no row is skipped or read twice (offset paging without an order can do both).
Per-site databases are read as shards; each shard reports its own outcome
and a failing shard does not stop the others.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.operators.conform import sanitize_columns, stringify
from mirante.sinks.staging import run_folder

_SYSTEM_SCHEMAS = ("information_schema", "pg_catalog", "sys", "SYS", "SYSIBM", "SYSCAT", "SYSCS_DIAG", "SYSSTAT")


def resolve_since(spec: str, as_of: dt.datetime) -> dt.date:
    """``D-N``, ``M-N``, ``Y-N`` or an ISO date, resolved against ``as_of``'s date."""
    d = as_of.date()
    if len(spec) > 2 and spec[1] == "-" and spec[0] in "DMY" and spec[2:].isdigit():
        n = int(spec[2:])
        if spec[0] == "D":
            return d - dt.timedelta(days=n)
        if spec[0] == "M":
            months = d.year * 12 + d.month - 1 - n
            return dt.date(months // 12, months % 12 + 1, 1)
        return dt.date(d.year - n, 1, 1)
    return dt.date.fromisoformat(spec)


def window_predicate(ts_col: str, since: dt.date, as_of: dt.datetime) -> str:
    """Closed window from 00:00 of ``since`` to ``as_of``, as SQL text for the source database."""
    return f"{ts_col} BETWEEN '{since.isoformat()} 00:00:00' AND '{as_of.isoformat(sep=' ')}'"


def read_db_window(spark: SparkSession, url: str, table: str, ts_col: str | None, since: str | None,
                   as_of: dt.datetime, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole table, or its rows with ``ts_col`` between a relative start date and ``as_of``."""
    props = dict(properties or {})
    if since is None or ts_col is None:
        return spark.read.jdbc(url, table, properties=props)
    query = f"(SELECT * FROM {table} WHERE {window_predicate(ts_col, resolve_since(since, as_of), as_of)}) AS w"
    return spark.read.jdbc(url, query, properties=props)


def range_predicates(column: str, low: int, high: int, batch_size: int) -> list[str]:
    """Disjoint, covering ``[low, high]`` ranges of at most ``batch_size`` keys each."""
    if high < low:
        return []
    n = max(1, math.ceil((high - low + 1) / batch_size))
    step = math.ceil((high - low + 1) / n)
    out = []
    for i in range(n):
        lo = low + i * step
        hi = min(high, lo + step - 1)
        if lo > high:
            break
        out.append(f"{column} >= {lo} AND {column} <= {hi}")
    return out


def read_db_batches(spark: SparkSession, url: str, table: str, key: str, ts_col: str, start: dt.datetime,
                    end: dt.datetime, batch_size: int = 10_000, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a time window, read in parallel key ranges; the ``id`` column is renamed ``gid``.

    The key bounds of the window come from one small query on the source; each
    range becomes one partition, so the database sees several short reads.
    """
    props = dict(properties or {})
    where = f"{ts_col} BETWEEN '{start.isoformat(sep=' ')}' AND '{end.isoformat(sep=' ')}'"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {table} WHERE {where}) AS b",
                             properties=props).first()
    if bounds is None or bounds.n == 0:
        return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) AS e", properties=props)
    preds = [f"({where}) AND {p}" for p in range_predicates(key, int(bounds.lo), int(bounds.hi), batch_size)]
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.withColumnRenamed("id", "gid") if "id" in df.columns else df


def load_db_shards(shards: Mapping[str, Callable[[], DataFrame]], path: str, run_id: str, spark: SparkSession, parallel: int = 4) -> DataFrame:
    """Stage one table from many per-site databases, and return one outcome row per site.

    ``shards`` gives for each site a function that opens its table, such as
    ``partial(spark.read.jdbc, url, table)``. Every site is read and committed by
    a write of its own, ``parallel`` at a time. So one that cannot be opened, or
    fails half way, is reported as failed while the others load, and a repeated
    run replaces what it staged before. Columns may differ between sites;
    ``staged_shards`` reads them together.
    """

    def load(site: str) -> tuple:
        try:
            rows = stringify(sanitize_columns(shards[site]()))
            folder = run_folder(f"{path}/_cnes={site}", run_id)
            rows.write.mode("overwrite").option("compression", "zstd").parquet(folder)
            n = spark.read.schema(rows.schema).parquet(folder).count()
            return site, "success" if n else "empty", n, None
        except Exception as error:
            return site, "failed", None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(parallel) as pool:
        outcomes = list(pool.map(load, shards))
    return spark.createDataFrame(outcomes, "cnes string, status string, table_rows bigint, error_message string")


def staged_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all sites that ``load_db_shards`` staged, by column name; a column that a site lacks is null."""
    return spark.read.option("mergeSchema", "true").option("basePath", path).parquet(f"{path}/_cnes=*")


def snapshot_database(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                      skip_schemas: Iterable[str] = _SYSTEM_SCHEMAS) -> tuple[list[str], DataFrame]:
    """User tables (views and system schemas left out) and the field catalogue of a database."""
    props = dict(properties or {})
    cat = spark.read.jdbc(url, "(SELECT table_schema, table_name, table_type FROM information_schema.tables) AS t",
                          properties=props)
    user = cat.where((F.upper("table_type") == "BASE TABLE") & ~F.col("table_schema").isin(*skip_schemas))
    names = [f"{r.table_schema}.{r.table_name}" for r in user.select("table_schema", "table_name").collect()]
    fields = spark.read.jdbc(
        url, "(SELECT table_schema, table_name, column_name, data_type FROM information_schema.columns) AS c",
        properties=props).join(user.select("table_schema", "table_name"), ["table_schema", "table_name"])
    return names, fields
