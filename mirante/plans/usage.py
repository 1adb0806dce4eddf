"""Usage monitoring of the clinical web app over ``usage_events``.

Counts per event, status and page for the latest window and as a 7-day
average per window, exact and sketch-based active users, and alerts. The
recent window is 30 minutes during working hours (07:45 to 19:15) with a
7-day divisor of 126 windows, and 1 hour with 63 otherwise.

Both periods come out of one scan and one aggregation: each event is tagged
with the periods it falls in, so no second pass and no self-join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.dates import ntz, sql_time
from mirante.sources.tables import read_table

ACCESS_PREFIXES = ("Login", "Termos", "Dados do usuário")
USE_PREFIXES = ("Busca", "Consulta")
DAY_START, DAY_END = dt.time(7, 45), dt.time(19, 15)
SKETCH_LG_K = 14


def usage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "usage_events")


def window_for(as_of: str) -> tuple[int, int]:
    """(window minutes, 7-day divisor) for a local report time."""
    t = dt.datetime.fromisoformat(as_of).time()
    return (30, 126) if DAY_START <= t <= DAY_END else (60, 63)


def page_number(params):
    """``params[0].page`` of the JSON text as an integer; null when absent or not a number."""
    return F.get_json_object(params, "$.params[0].page").try_cast("int")


def section(tipo):
    access = F.lit(False)
    for p in ACCESS_PREFIXES:
        access = access | tipo.startswith(p)
    use = F.lit(False)
    for p in USE_PREFIXES:
        use = use | tipo.startswith(p)
    return F.when(access, "access").when(use, "use").otherwise("other")


def _bounds(as_of: str):
    minutes, divisor = window_for(as_of)
    end = ntz(as_of)
    return end - F.expr(f"INTERVAL {minutes} MINUTES"), end - F.expr("INTERVAL 7 DAYS"), end, divisor


def _tagged(events: DataFrame, as_of: str) -> tuple[DataFrame, int]:
    recent_start, week_start, end, divisor = _bounds(as_of)
    in_week = events.where(F.col("created_at").between(week_start, end))
    return in_week.select(
        "tipo_evento",
        "resultado",
        page_number(F.col("parametros_adicionais")).alias("pagina"),
        F.col("created_at").between(recent_start, end).alias("is_recent"),
    ), divisor


def usage_counts(events: DataFrame, as_of: str) -> DataFrame:
    tagged, divisor = _tagged(events, as_of)
    periods = F.filter(F.array(F.when(F.col("is_recent"), F.lit("recent")), F.lit("7d")), lambda p: p.isNotNull())
    exploded = tagged.select(F.explode(periods).alias("period"), "tipo_evento", "resultado", "pagina")
    agg = exploded.groupBy("period", "tipo_evento", "resultado", "pagina").agg(F.count(F.lit(1)).alias("events"))
    qtd = F.when(F.col("period") == "recent", F.col("events").cast("double")).otherwise(F.col("events") / F.lit(divisor))
    return agg.withColumn("qtd", qtd)


def _sql_window(as_of: str) -> tuple[str, str]:
    """(SQL start of the recent window, SQL 7-day divisor) for a literal or SQL report time."""
    t = sql_time(as_of)
    day = f"CAST({t} AS TIME) BETWEEN TIME '{DAY_START}' AND TIME '{DAY_END}'"
    return f"{t} - INTERVAL (CASE WHEN {day} THEN 30 ELSE 60 END) MINUTE", f"(CASE WHEN {day} THEN 126 ELSE 63 END)"


_PAGE_SQL = "TRY_CAST(json_extract_string(CASE WHEN json_valid(parametros_adicionais) THEN parametros_adicionais END, '$.params[0].page') AS INTEGER)"


def usage_counts_sql(as_of: str) -> str:
    start, divisor = _sql_window(as_of)
    return f"""
WITH e AS (SELECT tipo_evento, resultado, {_PAGE_SQL} AS pagina, created_at FROM usage_events
           WHERE created_at BETWEEN {sql_time(as_of)} - INTERVAL 7 DAY AND {sql_time(as_of)})
SELECT 'recent' AS period, tipo_evento, resultado, pagina, count(*) AS events, CAST(count(*) AS DOUBLE) AS qtd
FROM e WHERE created_at >= {start} GROUP BY ALL
UNION ALL
SELECT '7d', tipo_evento, resultado, pagina, count(*), count(*) / {divisor} FROM e GROUP BY ALL
"""


def usage_vs_baseline(events: DataFrame, as_of: str) -> DataFrame:
    """Each recent (event, status, page) count beside its 7-day average per window.

    The recent window lies inside the 7-day one, so both counts come from the
    same group; a recent key always has its 7-day match.
    """
    tagged, divisor = _tagged(events, as_of)
    agg = tagged.groupBy("tipo_evento", "resultado", "pagina").agg(
        F.count_if("is_recent").alias("recent_n"), F.count(F.lit(1)).alias("week_n")
    )
    return agg.where(F.col("recent_n") > 0).select(
        "tipo_evento",
        "resultado",
        "pagina",
        section(F.col("tipo_evento")).alias("section"),
        F.col("recent_n").cast("double").alias("qtd"),
        F.coalesce(F.col("week_n") / F.lit(divisor), F.lit(0.0)).alias("average"),
    )


def usage_vs_baseline_sql(as_of: str) -> str:
    return f"""
WITH c AS ({usage_counts_sql(as_of)}),
r AS (SELECT * FROM c WHERE period = 'recent'), w AS (SELECT * FROM c WHERE period = '7d')
SELECT r.tipo_evento, r.resultado, r.pagina,
  CASE WHEN starts_with(r.tipo_evento, 'Login') OR starts_with(r.tipo_evento, 'Termos')
         OR starts_with(r.tipo_evento, 'Dados do usuário') THEN 'access'
       WHEN starts_with(r.tipo_evento, 'Busca') OR starts_with(r.tipo_evento, 'Consulta') THEN 'use'
       ELSE 'other' END AS section,
  r.qtd, coalesce(w.qtd, 0) AS average
FROM r LEFT JOIN w ON r.tipo_evento IS NOT DISTINCT FROM w.tipo_evento
  AND r.resultado IS NOT DISTINCT FROM w.resultado AND r.pagina IS NOT DISTINCT FROM w.pagina
"""


def active_users(events: DataFrame, as_of: str) -> DataFrame:
    recent_start, _, end, _ = _bounds(as_of)
    window = events.where(F.col("created_at").between(recent_start, end))
    return window.agg(F.count_distinct("autor_cpf").alias("users")).select(
        recent_start.alias("window_start"), end.alias("window_end"), "users"
    )


def active_users_sql(as_of: str) -> str:
    start, _ = _sql_window(as_of)
    return f"""
SELECT {start} AS window_start, {sql_time(as_of)} AS window_end, count(DISTINCT autor_cpf) AS users
FROM usage_events WHERE created_at BETWEEN {start} AND {sql_time(as_of)}
"""


def daily_active_users_estimate(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Distinct users per local day from mergeable HLL sketches.

    A sketch per day is a few kilobytes whatever the traffic, combines
    partially on each executor, and is exact while a day has few users (the
    sketch keeps its distinct hashes until it fills up).
    """
    return events.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("autor_cpf", lg_k)).cast("double").alias("users_estimate"),
    )


def usage_monitor_alerts(events: DataFrame, as_of: str, environment: str = "prod") -> DataFrame:
    recent_start, _, end, _ = _bounds(as_of)
    window = events.where(F.col("created_at").between(recent_start, end)).select("tipo_evento", "resultado")
    tipo = F.col("tipo_evento")
    access = F.lit(False)
    for p in ACCESS_PREFIXES:
        access = access | tipo.startswith(p)
    dev_login = access & tipo.contains("desenvolvimento") & F.lit(environment != "dev")
    server_error = (F.col("resultado") == "500") & ~tipo.startswith("(")
    lookup_ok = (F.col("resultado") == "200") & F.lower(tipo).startswith("consulta")
    kinds = F.filter(
        F.array(F.when(dev_login, F.lit("dev_login")), F.when(server_error, F.lit("http_500"))), lambda k: k.isNotNull()
    )
    per_event = window.select(F.explode(kinds).alias("alert_kind"), "tipo_evento").distinct()
    no_usage = window.agg(F.count_if(lookup_ok).alias("n")).where(F.col("n") == 0).select(
        F.lit("no_usage").alias("alert_kind"), F.lit(None).cast("string").alias("tipo_evento")
    )
    return per_event.unionByName(no_usage)


def usage_monitor_alerts_sql(as_of: str, environment: str = "prod") -> str:
    start, _ = _sql_window(as_of)
    dev = "" if environment == "dev" else """
SELECT DISTINCT 'dev_login' AS alert_kind, tipo_evento FROM w
WHERE (starts_with(tipo_evento, 'Login') OR starts_with(tipo_evento, 'Termos') OR starts_with(tipo_evento, 'Dados do usuário'))
  AND contains(tipo_evento, 'desenvolvimento')
UNION ALL"""
    return f"""
WITH w AS (SELECT * FROM usage_events WHERE created_at BETWEEN {start} AND {sql_time(as_of)})
{dev}
SELECT DISTINCT 'http_500' AS alert_kind, tipo_evento FROM w WHERE resultado = '500' AND NOT starts_with(tipo_evento, '(')
UNION ALL
SELECT 'no_usage', NULL FROM (SELECT count(*) FILTER (WHERE resultado = '200' AND starts_with(lower(tipo_evento), 'consulta')) AS n FROM w) WHERE n = 0
"""


# ---------------------------------------------------------------- jobs


def newest_event(events: DataFrame) -> str:
    """Default report time: the newest event (one scalar to the driver)."""
    return str(events.agg(F.max("created_at")).first()[0])


def usage_counts_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ev = usage_events(spark, tables_dir)
    return usage_counts(ev, as_of or newest_event(ev))


def usage_vs_baseline_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ev = usage_events(spark, tables_dir)
    return usage_vs_baseline(ev, as_of or newest_event(ev))


def active_users_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    ev = usage_events(spark, tables_dir)
    return active_users(ev, as_of or newest_event(ev))


def active_users_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_active_users_estimate(usage_events(spark, tables_dir))


def usage_monitor_alerts_job(spark: SparkSession, tables_dir: str, as_of=None, environment: str = "prod") -> DataFrame:
    ev = usage_events(spark, tables_dir)
    return usage_monitor_alerts(ev, as_of or newest_event(ev), environment)


# ---------------------------------------------------------------- sessions


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Working sessions: a user's events of which each comes at most ``gap`` after the one before.

    Events without a user are left out. Sessions are merged while rows stream through the sorted partition, so a
    shared account with a large share of all events is never held in memory.
    """
    kind = F.lower("tipo_evento")
    return (
        events.where(F.trim("autor_cpf") != "")
        .groupBy("autor_cpf", F.session_window("created_at", gap).alias("session"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_if(kind.startswith("busca") | kind.startswith("consulta")).alias("lookups"),
            F.count_if(F.coalesce(F.col("resultado") != "200", F.lit(True))).alias("errors"),
        )
        .drop("session")
    )


USER_SESSIONS_SQL = """
WITH e AS (SELECT *, created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE AS gap FROM usage_events
           WHERE trim(autor_cpf) <> '' WINDOW w AS (PARTITION BY autor_cpf ORDER BY created_at, id)),
s AS (SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY autor_cpf ORDER BY created_at, id) AS session FROM e)
SELECT autor_cpf, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
  count(*) FILTER (WHERE regexp_matches(lower(tipo_evento), '^(busca|consulta)')) AS lookups,
  count(*) FILTER (WHERE resultado IS DISTINCT FROM '200') AS errors
FROM s GROUP BY autor_cpf, session
"""


def user_sessions_job(spark: SparkSession, tables_dir: str, gap: str = "30 minutes") -> DataFrame:
    return user_sessions(read_table(spark, tables_dir, "usage_events"), gap)
