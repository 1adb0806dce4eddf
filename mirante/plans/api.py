"""Primary-care API requests over ``request_log``.

Outcome rates overall and per health area, a follow-up list of failed
requests, and the load that turns stored JSON responses into one record row
per returned item. Responses are already stored once in the log, so splitting
records from outcomes never calls an API again, even when Spark re-runs a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.operators.ranking import global_rank
from mirante.session import scratch_path
from mirante.sinks.staging import write_date_partitioned
from mirante.sources.tables import read_table


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def outcome_flags(df: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("success"), F.lit(False))
    res = F.coalesce(F.col("result"), F.lit(""))
    return df.select(
        "ap",
        "target_date",
        ok.alias("ok"),
        (~ok & res.contains("404")).alias("delayed"),
        (~ok & res.contains("503") & ~res.contains("404")).alias("unavailable"),
    )


def rate_columns(n, ok_n, delayed_n, unavailable_n) -> list:
    """Percentages of a group; all 0 for an empty group; ``other`` is the rest, at least 0."""
    def pct(x):
        return F.when(n > 0, x * F.lit(100.0) / n).otherwise(F.lit(0.0))

    s, d, u = pct(ok_n), pct(delayed_n), pct(unavailable_n)
    other = F.when(n > 0, F.greatest(F.lit(100.0) - s - d - u, F.lit(0.0))).otherwise(F.lit(0.0))
    return [s.alias("success_pct"), d.alias("delayed_pct"), u.alias("unavailable_pct"), other.alias("other_pct")]


def outcome_rates(log: DataFrame) -> DataFrame:
    """Per area plus one overall row (``is_total``), from a single rollup aggregation."""
    flags = outcome_flags(log)
    agg = flags.rollup("ap").agg(
        F.grouping("ap").alias("g"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ok").alias("ok_n"),
        F.count_if("delayed").alias("delayed_n"),
        F.count_if("unavailable").alias("unavailable_n"),
    )
    return agg.select(
        "ap",
        (F.col("g") == 1).alias("is_total"),
        "requests",
        *rate_columns(F.col("requests"), F.col("ok_n"), F.col("delayed_n"), F.col("unavailable_n")),
    )


_FLAGS_SQL = """
SELECT ap, target_date, coalesce(success, false) AS ok,
  NOT coalesce(success, false) AND contains(coalesce(result, ''), '404') AS delayed,
  NOT coalesce(success, false) AND contains(coalesce(result, ''), '503') AND NOT contains(coalesce(result, ''), '404') AS unav
FROM request_log
"""


def _rates_sql(n: str) -> str:
    s = f"CAST(count(*) FILTER (WHERE ok) AS DOUBLE) * 100.0 / {n}"
    d = f"CAST(count(*) FILTER (WHERE delayed) AS DOUBLE) * 100.0 / {n}"
    u = f"CAST(count(*) FILTER (WHERE unav) AS DOUBLE) * 100.0 / {n}"
    return f"{s} AS success_pct, {d} AS delayed_pct, {u} AS unavailable_pct, greatest(100.0 - ({s}) - ({d}) - ({u}), 0.0) AS other_pct"


API_OUTCOME_RATES_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT ap, false AS is_total, count(*) AS requests, {_rates_sql("count(*)")} FROM f GROUP BY ap
UNION ALL
SELECT NULL, true, count(*), {_rates_sql("count(*)")} FROM f
"""

REQUEST_OUTCOME_STREAM_SQL = f"""
WITH f AS ({_FLAGS_SQL})
SELECT ap, target_date, count(*) AS requests, {_rates_sql("count(*)")} FROM f GROUP BY ap, target_date
"""


def failed_requests(log: DataFrame) -> DataFrame:
    failed = log.where(~F.coalesce(F.col("success"), F.lit(False))).select(
        "ap", "cnes", "target_date", "endpoint_name", "datetime", "result"
    )
    order = [
        F.col(c).asc_nulls_last() for c in ("ap", "datetime", "cnes", "endpoint_name", "target_date", "result")
    ]
    return global_rank(failed, order).select("rank", *failed.columns)


FAILED_REQUESTS_SQL = """
SELECT row_number() OVER (ORDER BY ap NULLS LAST, datetime NULLS LAST, cnes NULLS LAST, endpoint_name NULLS LAST,
       target_date NULLS LAST, result NULLS LAST) AS rank, ap, cnes, target_date, endpoint_name, datetime, result
FROM request_log WHERE NOT coalesce(success, false)
"""


def _json_items(text):
    """The elements of a JSON array, each as JSON text; null unless the whole text is one array."""
    # Within brackets, anything that follows the array is an error or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    items = F.when(F.size(whole) == 1, F.get(whole, F.lit(0)).try_cast("array<variant>"))
    return F.transform(items, lambda i: F.coalesce(F.to_json(i), F.lit("null")))


def api_records(log: DataFrame) -> DataFrame:
    """One row per element of successful JSON-array responses, elements kept as JSON text."""
    ok = log.where(F.col("success") & F.ltrim(F.col("result")).startswith("["))
    parsed = ok.select(
        "ap", "cnes", "endpoint_name", "target_date", F.col("datetime").alias("requested_at"),
        _json_items(F.col("result")).alias("items"),
    )
    return parsed.select(
        "ap", "cnes", "endpoint_name", "target_date", "requested_at",
        F.posexplode("items").alias("element_index", "record"),
    ).withColumn("element_index", F.col("element_index").cast("int"))


def request_outcomes(log: DataFrame) -> DataFrame:
    res = F.coalesce(F.col("result"), F.lit(""))
    status = (
        F.when(F.col("success"), "success")
        .when(F.lower(res).contains("timeout") | F.lower(res).contains("timed out"), "timeout")
        .otherwise(F.coalesce(F.regexp_extract(res, r"\b([45]\d\d)\b", 1), F.lit("")))
    )
    return log.select(
        "ap", "cnes", "target_date", "endpoint_name", "datetime",
        F.when(status == "", "other").otherwise(status).alias("outcome"),
    )


# ---------------------------------------------------------------- jobs


def api_outcome_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outcome_rates(request_log(spark, tables_dir))


def failed_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_requests(request_log(spark, tables_dir))


def primary_care_api_load_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write records partitioned by target date and request outcomes to a log table; return the records."""
    log = request_log(spark, tables_dir)
    root = path or scratch_path(spark, "primary_care_api")
    records = api_records(log)
    write_date_partitioned(records, f"{root}/records", mode="append", partition_cols=["target_date"])
    request_outcomes(log).write.mode("append").parquet(f"{root}/outcomes")
    return records


def request_backfill_plan(log: DataFrame) -> DataFrame:
    """Requests to send again: site, endpoint and day combinations that never succeeded, with their last attempt."""
    last = F.max(F.struct("datetime", "result", "ap", "endpoint_url"))
    failed = log.distinct().groupBy("cnes", "endpoint_name", "target_date").agg(
        last.alias("last"), F.count("*").alias("attempts"), F.bool_or(F.coalesce("success", F.lit(False))).alias("succeeded"))
    error = F.col("last.result")
    return failed.where("not succeeded").select(
        "cnes", "endpoint_name", "target_date", "last.ap", "last.endpoint_url", "attempts", F.col("last.datetime").alias("last_attempt"),
        error.alias("last_error"), F.when(error.contains("404"), "delayed").when(error.contains("503"), "unavailable").otherwise("other").alias("error_class"))


REQUEST_BACKFILL_PLAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM request_log),
r AS (SELECT *, count(*) OVER w AS attempts, bool_or(coalesce(success, false)) OVER w AS succeeded,
        row_number() OVER (PARTITION BY cnes, endpoint_name, target_date
          ORDER BY datetime DESC NULLS LAST, result DESC NULLS LAST, ap DESC NULLS LAST, endpoint_url DESC NULLS LAST) AS n
      FROM d WINDOW w AS (PARTITION BY cnes, endpoint_name, target_date))
SELECT cnes, endpoint_name, target_date, ap, endpoint_url, attempts, datetime AS last_attempt, result AS last_error,
  CASE WHEN contains(result, '404') THEN 'delayed' WHEN contains(result, '503') THEN 'unavailable' ELSE 'other' END AS error_class
FROM r WHERE n = 1 AND NOT succeeded
"""


def request_backfill_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_backfill_plan(read_table(spark, tables_dir, "request_log"))
