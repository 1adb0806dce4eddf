"""Loads from remote paged services: the referral search index and the medication API.

Slices and periods are computed with Spark (date slices per source range,
monthly periods counting back from a year) and collected as the small list of
input partitions; fetching runs on executors through the injected transport.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.dates import local_date
from mirante.operators.conform import sanitize_columns
from mirante.sinks.staging import write_date_partitioned, write_staging
from mirante.sources.paged import read_paged_api, read_search_slices


class CountMismatchError(RuntimeError):
    """A slice loaded a number of hits too far from what the index reported."""


def date_slice_list(start: dt.date, end: dt.date, days: int = 5) -> list[tuple[str, str]]:
    """Closed slices of ``days`` days from ``start`` to ``end``, the last cut short."""
    if start > end:
        raise ValueError("start after end")
    out, s = [], start
    while s <= end:
        e = min(s + dt.timedelta(days=days - 1), end)
        out.append((s.isoformat(), e.isoformat()))
        s = e + dt.timedelta(days=1)
    return out


def reconcile_slices(hits: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Loaded against reported hits per slice; ``passed`` within ``tolerance`` of the reported count."""
    agg = hits.groupBy("slice_start", "slice_end").agg(
        F.count("hit").alias("loaded"), F.max("reported").alias("reported"))
    ok = F.when(F.col("reported") == 0, F.col("loaded") == 0).otherwise(
        F.abs(F.col("loaded") - F.col("reported")) <= F.lit(tolerance) * F.col("reported"))
    return agg.withColumn("passed", F.coalesce(ok, F.lit(False)))


def referral_index_load(spark: SparkSession, transport, start: dt.date, end: dt.date, path: str, loaded_at: str,
                        date_field: str = "data_solicitacao", days: int = 5, page_size: int = 5000,
                        tolerance: float = 0.05, fail_on_mismatch: bool = False) -> DataFrame:
    """Scroll the index per slice, reconcile counts per slice, and stage the hits by local month."""
    hits = read_search_slices(spark, transport, date_slice_list(start, end, days), page_size)
    report = reconcile_slices(hits, tolerance)
    hits = hits.where(F.col("hit").isNotNull())
    write_staging(report, f"{path}/reconciliation", mode="append")
    if fail_on_mismatch and report.where(~F.col("passed")).limit(1).count():
        raise CountMismatchError("a slice's loaded hits differ from the reported count")
    when = F.get_json_object("hit", f"$.{date_field}")
    month = F.coalesce(F.trunc(F.to_date(F.substring(when, 1, 10)), "month"),
                       F.trunc(local_date(F.lit(loaded_at).cast("timestamp")), "month"))
    staged = hits.select("slice_start", "slice_end", "hit", month.alias("month_start"),
                         F.lit(loaded_at).alias("_loaded_at"))
    write_date_partitioned(staged, f"{path}/hits", mode="append", partition_cols=["month_start"])
    return staged


def month_period_list(year: int, years: int = 2) -> list[str]:
    return [f"{m:02d}/{y}" for y in range(year, year - years, -1) for m in range(1, 13)]


def medication_api_load(spark: SparkSession, transport, year: int, path: str, years: int = 2) -> DataFrame:
    """Read every monthly period, keep distinct items with clean column names, and stage them."""
    pages = read_paged_api(spark, transport, month_period_list(year, years))
    pages.where(F.col("failed")).select("period", "error").write.mode("append").parquet(f"{path}/failed_periods")
    items = pages.where(~F.col("failed")).select("period", F.from_json("item", "map<string,string>").alias("m"))
    keys = sorted({k for r in items.select(F.explode(F.map_keys("m"))).distinct().collect() for k in r})
    flat = items.select("period", *[F.col("m")[k].alias(k) for k in keys]).distinct()
    table = sanitize_columns(flat)
    write_staging(table, f"{path}/items", mode="replace")
    return table
