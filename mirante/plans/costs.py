"""Warehouse cost reports over ``query_jobs`` and ``exchange_rates``.

Charges are converted to reais with the official USD/BRL rate of the day
before, else the latest secondary rate up to that day, else a default rate.
Rates are resolved once per distinct calendar day (a table of at most a few
hundred rows per year) and joined to jobs by day, so the conversion never
multiplies the job table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirante.functions.dates import instant, local_date, sql_time
from mirante.operators.ranking import global_rank
from mirante.operators.reshape import keep_matching
from mirante.sources.tables import read_table

PRICE_PER_TIB_USD = 6.25
MODEL_MULTIPLIER = 50
TRANSFORM_TAG = '/* {"app": "dbt",'
SERVICE_PREFIX = "prefect"


class MissingRateError(ValueError):
    """A charge has no exchange rate and no default was given."""


def query_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "query_jobs")


def day_rates(days: DataFrame, rates: DataFrame, default_rate: float | None = None) -> DataFrame:
    """``(day, rate)`` for each distinct day: official rate of day - 1, else the newest secondary
    rate dated up to day - 1 (then newest published), else ``default_rate``.

    The secondary look-up is an as-of match done with a running ``last`` over
    the days and rates sorted together; both inputs are calendar-sized.
    """
    d = days.select(F.col("day")).distinct().withColumn("ref", F.date_sub("day", 1))
    official = rates.where(F.col("source") == "official").select(
        F.col("rate_date").alias("ref"), F.col("rate").alias("official_rate")
    )
    secondary = rates.where(F.col("source") == "secondary").select(
        F.col("rate_date").alias("ref"), "rate", "published_at"
    )
    events = d.select("ref", "day", F.lit(None).cast("double").alias("rate"),
                      F.lit(None).cast("timestamp").alias("published_at"), F.lit(1).alias("kind")).unionByName(
        secondary.select("ref", F.lit(None).cast("date").alias("day"), "rate", "published_at", F.lit(0).alias("kind"))
    )
    w = Window.orderBy("ref", "kind", "published_at").rowsBetween(Window.unboundedPreceding, 0)
    asof = events.withColumn("secondary_rate", F.last("rate", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    joined = asof.select("day", "ref", "secondary_rate").join(official, "ref", "left")
    rate = F.coalesce("official_rate", "secondary_rate")
    if default_rate is not None:
        rate = F.coalesce(rate, F.lit(float(default_rate)))
    return joined.select("day", rate.alias("rate"))


def _rates_sql(days_sql: str, default_rate: float | None = None) -> str:
    dflt = "NULL" if default_rate is None else str(float(default_rate))
    return f"""
SELECT d.day, coalesce(
  (SELECT rate FROM exchange_rates WHERE source = 'official' AND rate_date = d.day - 1),
  (SELECT rate FROM exchange_rates WHERE source = 'secondary' AND rate_date <= d.day - 1
     ORDER BY rate_date DESC, published_at DESC LIMIT 1), {dflt}) AS rate
FROM ({days_sql}) d
"""


def rate_for_day_sql(day: str) -> str:
    """SQL for the rate of one day: official of day - 1, else the newest secondary up to day - 1."""
    return f"""coalesce(
  (SELECT rate FROM exchange_rates WHERE source = 'official' AND rate_date = {day} - 1),
  (SELECT rate FROM exchange_rates WHERE source = 'secondary' AND rate_date <= {day} - 1
     ORDER BY rate_date DESC, published_at DESC LIMIT 1))"""


def local_day_sql(instant_sql: str) -> str:
    return f"CAST(timezone('America/Sao_Paulo', {instant_sql}) AS DATE)"


def job_costs_brl(jobs: DataFrame, rates: DataFrame, default_rate: float | None = None, check: bool = True) -> DataFrame:
    dated = jobs.select("job_id", local_date(F.col("creation_time")).alias("day"),
                        F.col("billing_estimated_charge_in_usd").alias("charge_usd"))
    out = dated.join(day_rates(dated, rates, default_rate), "day", "left").select(
        "job_id", "day", "charge_usd", "rate", (F.col("charge_usd") * F.col("rate")).alias("cost_brl")
    )
    if check and out.where(F.col("charge_usd").isNotNull() & F.col("rate").isNull()).limit(1).count():
        raise MissingRateError("a job has a charge but no exchange rate")
    return out


JOB_COST_BRL_SQL = f"""
WITH j AS (SELECT job_id, CAST(timezone('America/Sao_Paulo', creation_time) AS DATE) AS day,
                  billing_estimated_charge_in_usd AS charge_usd FROM query_jobs),
r AS ({_rates_sql("SELECT DISTINCT day FROM j")})
SELECT j.job_id, j.day, j.charge_usd, r.rate, j.charge_usd * r.rate AS cost_brl FROM j LEFT JOIN r ON r.day = j.day
"""


def rate_for_day(spark: SparkSession, rates: DataFrame, day: str, default_rate: float | None = None) -> float:
    row = day_rates(spark.createDataFrame([(day,)], "d string").select(F.to_date("d").alias("day")), rates,
                    default_rate).first()
    if row is None or row.rate is None:
        raise MissingRateError(f"no exchange rate for {day}")
    return float(row.rate)


def job_cost_usd(statement_type, bytes_billed):
    tib = bytes_billed.cast("double") / F.lit(float(1024**4))
    return (
        F.when(bytes_billed.isNull(), F.lit(0.0))
        .when(statement_type == "SCRIPT", F.lit(0.0))
        .when(statement_type == "CREATE_MODEL", F.lit(MODEL_MULTIPLIER * PRICE_PER_TIB_USD) * tib)
        .otherwise(F.lit(PRICE_PER_TIB_USD) * tib)
    )


def transform_run_cost(spark: SparkSession, jobs: DataFrame, rates: DataFrame, start: str, end: str,
                       datasets=None, day: str | None = None, default_rate: float | None = None) -> DataFrame:
    """Cost of one transformation run's tagged jobs inside [start, end], in USD and BRL.

    ``datasets`` (a table with ``dataset_id``, or a list) keeps only the jobs that wrote to them.
    """
    tagged = jobs.where(
        F.col("query").startswith(TRANSFORM_TAG) & F.col("creation_time").between(instant(start), instant(end))
    )
    if datasets is not None:
        if not isinstance(datasets, DataFrame):
            datasets = spark.createDataFrame([(d,) for d in datasets], "dataset_id string")
        tagged = keep_matching(tagged, datasets, "destination.dataset_id", "dataset_id")
    day = day or str(spark.range(1).select(local_date(instant(end))).first()[0])
    rate = rate_for_day(spark, rates, day, default_rate)
    cost = job_cost_usd(F.col("statement_type"), F.col("total_bytes_billed"))
    agg = tagged.agg(F.count(F.lit(1)).alias("job_count"), F.coalesce(F.sum(cost), F.lit(0.0)).alias("total_usd"))
    return agg.select("job_count", "total_usd", F.lit(rate).alias("rate"), (F.col("total_usd") * F.lit(rate)).alias("total_brl"))


def transform_run_cost_sql(start: str, end: str, rate: float) -> str:
    return f"""
WITH t AS (SELECT * FROM query_jobs WHERE starts_with(query, '{TRANSFORM_TAG}')
           AND creation_time BETWEEN {sql_time(start, tz=True)} AND {sql_time(end, tz=True)}),
c AS (SELECT CASE WHEN total_bytes_billed IS NULL THEN 0.0 WHEN statement_type = 'SCRIPT' THEN 0.0
                  WHEN statement_type = 'CREATE_MODEL' THEN {MODEL_MULTIPLIER * PRICE_PER_TIB_USD} * (total_bytes_billed / {float(1024**4)})
                  ELSE {PRICE_PER_TIB_USD} * (total_bytes_billed / {float(1024**4)}) END AS usd FROM t)
SELECT count(*) AS job_count, coalesce(sum(usd), 0.0) AS total_usd, {rate} AS rate,
       coalesce(sum(usd), 0.0) * {rate} AS total_brl FROM c
"""


def expensive_jobs(spark: SparkSession, jobs: DataFrame, rates: DataFrame, as_of: str, threshold: float = 0.5,
                   hours: int = 24, k: int | None = None, default_rate: float | None = None) -> DataFrame:
    """Jobs of the last ``hours`` costing over ``threshold`` USD, dearest first; service accounts left out."""
    recent = jobs.where(
        (F.col("creation_time") >= instant(as_of) - F.expr(f"INTERVAL {hours} HOURS"))
        & (F.col("billing_estimated_charge_in_usd") > threshold)
        & ~F.col("user.email").startswith(SERVICE_PREFIX)
    )
    day = str(spark.range(1).select(local_date(instant(as_of))).first()[0])
    rate = rate_for_day(spark, rates, day, default_rate)
    ds, tbl = F.col("destination.dataset_id"), F.col("destination.table_id")
    target = F.when(F.length(F.trim(ds)) > 0, F.concat(ds, F.lit("."), tbl)).otherwise(tbl)
    destino = F.when(F.length(target) > 20, F.concat(F.substring(target, 1, 20), F.lit("..."))).otherwise(target)
    base = recent.select(
        "job_id",
        "creation_time",
        F.concat(F.substring_index("user.email", "@", 1), F.lit("@...")).alias("user_masked"),
        F.col("user.name").alias("user_name"),
        destino.alias("destino"),
        F.col("billing_estimated_charge_in_usd").alias("charge_usd"),
    )
    ranked = global_rank(base, [F.col("charge_usd").desc(), F.col("job_id").asc()])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    cost = F.col("charge_usd") * F.lit(rate)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "job_id", "creation_time", "user_masked", "user_name", "destino",
        "charge_usd", cost.alias("cost_brl"), (cost > 5).alias("alto"),
    )


def expensive_jobs_sql(as_of: str, rate: float, threshold: float = 0.5, hours: int = 24) -> str:
    return f"""
WITH r AS (SELECT * FROM query_jobs WHERE creation_time >= {sql_time(as_of, tz=True)} - INTERVAL {hours} HOUR
           AND billing_estimated_charge_in_usd > {threshold} AND NOT starts_with("user".email, '{SERVICE_PREFIX}')),
t AS (SELECT *, CASE WHEN length(trim(destination.dataset_id)) > 0 THEN destination.dataset_id || '.' || destination.table_id
                     ELSE destination.table_id END AS tgt FROM r)
SELECT CAST(row_number() OVER (ORDER BY billing_estimated_charge_in_usd DESC, job_id) AS INTEGER) AS rank, job_id,
  creation_time, split_part("user".email, '@', 1) || '@...' AS user_masked, "user".name AS user_name,
  CASE WHEN length(tgt) > 20 THEN substr(tgt, 1, 20) || '...' ELSE tgt END AS destino,
  billing_estimated_charge_in_usd AS charge_usd, billing_estimated_charge_in_usd * {rate} AS cost_brl,
  billing_estimated_charge_in_usd * {rate} > 5 AS alto
FROM t
"""


def event_month_buckets(jobs: DataFrame, as_of: str) -> DataFrame:
    month = F.trunc(local_date(F.col("creation_time")), "month")
    fallback = F.trunc(local_date(instant(as_of)), "month")
    return jobs.select("job_id", "creation_time", F.coalesce(month, fallback).alias("month_start"))


EVENT_MONTH_BUCKETS_SQL = """
SELECT job_id, creation_time,
  CAST(date_trunc('month', CAST(timezone('America/Sao_Paulo', creation_time) AS DATE)) AS DATE) AS month_start
FROM query_jobs
"""


# ---------------------------------------------------------------- jobs


def newest_job_time(jobs: DataFrame) -> str:
    """Default report instant: the newest job (one scalar, as UTC ISO text)."""
    t = jobs.agg(F.date_format(F.max("creation_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0]
    return t


def job_cost_brl_job(spark: SparkSession, tables_dir: str, default_rate: float | None = None) -> DataFrame:
    return job_costs_brl(query_jobs(spark, tables_dir), read_table(spark, tables_dir, "exchange_rates"), default_rate)


def transform_run_cost_job(spark: SparkSession, tables_dir: str, start=None, end=None, datasets=None, day=None,
                           default_rate: float | None = None) -> DataFrame:
    """Default run window: the 24 hours up to the newest tagged job; default datasets: all."""
    jobs = query_jobs(spark, tables_dir)
    if end is None:
        end = newest_job_time(jobs.where(F.col("query").startswith(TRANSFORM_TAG)))
    if start is None:
        start = str(spark.range(1).select(
            F.date_format(instant(end) - F.expr("INTERVAL 24 HOURS"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")).first()[0])
    return transform_run_cost(spark, jobs, read_table(spark, tables_dir, "exchange_rates"), start, end, datasets, day,
                              default_rate)


def expensive_jobs_job(spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 0.5, hours: int = 24,
                       k: int | None = None, default_rate: float | None = None) -> DataFrame:
    jobs = query_jobs(spark, tables_dir)
    return expensive_jobs(spark, jobs, read_table(spark, tables_dir, "exchange_rates"), as_of or newest_job_time(jobs),
                          threshold, hours, k, default_rate)


def event_month_buckets_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    jobs = query_jobs(spark, tables_dir)
    return event_month_buckets(jobs, as_of or newest_job_time(jobs))
