"""Load monitoring over the append-only ``load_log``.

Current status per source and day, family health, outcome counts by error
class, staleness of destination tables, durations, extraction calendars and
the audit-log append used by every loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.dates import closing_period_start, month_year_text, ntz, sql_date, sql_time
from mirante.functions.labels import duration_label
from mirante.session import scratch_path, stored
from mirante.sinks.staging import append_audit_log
from mirante.sources.tables import read_table

DEFAULT_FAMILIES = ("gazeta_municipal", "gazeta_federal")

# Error classes of failed loads, tried in order; matching ignores case.
ERROR_CLASSES = [
    ("Invalid object name", "missing_table"),
    ("Cannot open database", "missing_database"),
    ("Login failed", "login"),
    ("Partial load", "partial_load"),
]


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_log")


# ---------------------------------------------------------------- current status


def latest_load_status(log: DataFrame) -> DataFrame:
    """Newest row per (source, reference_date): greatest updated_at, then log_id, then finished_at.

    ``max_by`` over a struct ordering is an ordinary aggregate: it combines
    partially before the shuffle, so repeated statuses of a busy source are
    reduced locally first.
    """
    order = F.struct("updated_at", "log_id", "finished_at")
    winner = F.max_by(F.struct("log_id", "status", "success", "error_message", "updated_at"), order)
    agg = log.groupBy("source", "reference_date").agg(winner.alias("w"))
    return agg.select("source", "reference_date", "w.*")


LATEST_LOAD_STATUS_SQL = """
SELECT source, reference_date, log_id, status, success, error_message, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source, reference_date
            ORDER BY updated_at DESC, log_id DESC, finished_at DESC NULLS LAST) AS rn
  FROM load_log) WHERE rn = 1
"""


def source_family_status(log: DataFrame, day, families=DEFAULT_FAMILIES) -> DataFrame:
    """Per family: ``ok`` only with some success and no failure among the day's current statuses.

    Families match by source prefix. Each current row is tagged with the
    families it belongs to (a short, parameter-sized array), so no join
    against the family list is needed.
    """
    current = latest_load_status(log.where(F.col("reference_date") == F.lit(day).cast("date")))
    fam = F.array(*[F.lit(f) for f in families])
    tagged = current.select(
        F.explode(F.filter(fam, lambda f: F.col("source").startswith(f))).alias("family"),
        F.col("success"),
        F.lit(1).alias("row"),
    )
    all_families = current.sparkSession.createDataFrame([(f,) for f in families], "family string").select(
        "family", F.lit(None).cast("boolean").alias("success"), F.lit(0).alias("row")
    )
    agg = tagged.unionByName(all_families).groupBy("family").agg(
        F.count_if(F.col("success")).alias("ok_n"),
        F.count_if(~F.col("success")).alias("bad_n"),
        F.sum("row").cast("long").alias("statuses"),
    )
    return agg.select("family", ((F.col("ok_n") > 0) & (F.col("bad_n") == 0)).alias("ok"), "statuses")


def source_family_status_sql(day: str, families=DEFAULT_FAMILIES) -> str:
    fams = " UNION ALL ".join(f"SELECT '{f}' AS family" for f in families)
    return f"""
WITH cur AS ({LATEST_LOAD_STATUS_SQL}), d AS (SELECT * FROM cur WHERE reference_date = {sql_date(day)}),
fam AS ({fams})
SELECT fam.family,
  coalesce(count(*) FILTER (WHERE d.success) > 0 AND count(*) FILTER (WHERE NOT d.success) = 0, false) AS ok,
  count(d.source) AS statuses
FROM fam LEFT JOIN d ON starts_with(d.source, fam.family)
GROUP BY fam.family
"""


# ---------------------------------------------------------------- summaries


def error_class(message):
    lowered = F.lower(message)
    expr = F.when(message.isNull(), F.lit(None).cast("string"))
    for needle, label in ERROR_CLASSES:
        expr = expr.when(lowered.contains(needle.lower()), F.lit(label))
    return expr.otherwise(F.lit("other"))


def load_summary(log: DataFrame) -> DataFrame:
    return (
        log.select(
            "source",
            F.lower(F.trim("status")).alias("status"),
            error_class(F.col("error_message")).alias("error_class"),
        )
        .groupBy("source", "status", "error_class")
        .agg(F.count(F.lit(1)).alias("loads"))
    )


LOAD_SUMMARY_SQL = """
SELECT source, lower(trim(status)) AS status,
  CASE WHEN error_message IS NULL THEN NULL
       WHEN contains(lower(error_message), 'invalid object name') THEN 'missing_table'
       WHEN contains(lower(error_message), 'cannot open database') THEN 'missing_database'
       WHEN contains(lower(error_message), 'login failed') THEN 'login'
       WHEN contains(lower(error_message), 'partial load') THEN 'partial_load'
       ELSE 'other' END AS error_class,
  count(*) AS loads
FROM load_log GROUP BY 1, 2, 3
"""


def stale_tables(log: DataFrame, as_of) -> DataFrame:
    """Per destination table: the last successful load time and whether it was on as_of's day."""
    loaded = F.when(F.col("success"), F.coalesce("finished_at", "started_at"))
    agg = log.where(F.col("destination_table").isNotNull()).groupBy("destination_table").agg(
        F.max(loaded).alias("last_updated")
    )
    today = F.to_date(ntz(as_of))
    return agg.select(
        "destination_table",
        "last_updated",
        F.coalesce(F.to_date("last_updated") == today, F.lit(False)).alias("updated_today"),
    )


def stale_tables_sql(as_of: str) -> str:
    return f"""
SELECT destination_table,
  max(CASE WHEN success THEN coalesce(finished_at, started_at) END) AS last_updated,
  coalesce(CAST(max(CASE WHEN success THEN coalesce(finished_at, started_at) END) AS DATE)
           = CAST({sql_time(as_of)} AS DATE), false) AS updated_today
FROM load_log WHERE destination_table IS NOT NULL GROUP BY destination_table
"""


#: The tables that each project reads.
CONSUMERS = {
    "historico_clinico": ("atendimento_historico", "paciente_historico"),
    "farmacia": ("estoque_movimento_historico", "prescricao_historico"),
    "vacinacao": ("vacina_historico", "paciente_historico"),
    "gazeta": ("diario_materias",),
}


def stale_table_projects(log: DataFrame, as_of, consumers: dict[str, tuple[str, ...]] = CONSUMERS) -> DataFrame:
    """Projects that use a table not loaded on ``as_of``'s day, with these tables and the least of their last load times.

    A table that the log doesn't know counts as never loaded; then ``waiting_since`` is null.
    """
    uses = [(p, t) for p, tables in consumers.items() for t in tables]
    wanted = log.sparkSession.createDataFrame(uses, "project string, destination_table string")
    waiting = wanted.join(stale_tables(log, as_of), "destination_table", "left").where(~F.coalesce("updated_today", F.lit(False)))
    since = F.when(F.bool_and(F.col("last_updated").isNotNull()), F.min("last_updated"))
    return waiting.groupBy("project").agg(F.array_sort(F.collect_set("destination_table")).alias("tables"), since.alias("waiting_since"))


def stale_table_projects_sql(as_of: str) -> str:
    uses = ", ".join(f"('{p}', '{t}')" for p, tables in CONSUMERS.items() for t in tables)
    return f"""
WITH s AS ({stale_tables_sql(as_of)}), u(project, t) AS (VALUES {uses})
SELECT project, list_sort(list(DISTINCT t)) AS tables,
  CASE WHEN bool_and(last_updated IS NOT NULL) THEN min(last_updated) END AS waiting_since
FROM u LEFT JOIN s ON s.destination_table = u.t WHERE NOT coalesce(updated_today, false) GROUP BY project
"""


def load_durations(log: DataFrame) -> DataFrame:
    done = log.where(
        F.col("finished_at").isNotNull() & F.col("started_at").isNotNull() & (F.col("finished_at") >= F.col("started_at"))
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at"))
    ms = F.floor(micros / F.lit(1000)).cast("long")
    return done.select("log_id", ms.alias("ms")).withColumn("duration_label", duration_label(F.col("ms")))


LOAD_DURATIONS_SQL = """
WITH d AS (
  SELECT log_id, CAST(floor(date_diff('microsecond', started_at, finished_at) / 1000) AS BIGINT) AS ms
  FROM load_log WHERE finished_at IS NOT NULL AND started_at IS NOT NULL AND finished_at >= started_at
), p AS (
  SELECT log_id, ms, ms // 86400000 AS d, (ms % 86400000) // 3600000 AS h, (ms % 3600000) // 60000 AS mi,
         (ms % 60000) // 1000 AS s, ms % 1000 AS x FROM d
)
SELECT log_id, ms, CASE WHEN ms = 0 THEN '0ms' ELSE concat_ws(' ',
  CASE WHEN d > 0 THEN d || 'd' END, CASE WHEN h > 0 THEN h || 'h' END, CASE WHEN mi > 0 THEN mi || 'min' END,
  CASE WHEN s > 0 THEN s || 's' END, CASE WHEN x > 0 THEN x || 'ms' END) END AS duration_label
FROM p
"""


# ---------------------------------------------------------------- calendars


def date_slices(ranges: DataFrame, days: int = 5) -> DataFrame:
    """Closed slices of ``days`` days covering each (source, start, end) range exactly once."""
    bad = ranges.where(F.col("start") > F.col("end")).limit(1).count()
    if bad:
        raise ValueError("a range starts after its end")
    n = F.floor(F.datediff("end", "start") / F.lit(days)).cast("int")
    exploded = ranges.select("source", "start", "end", F.explode(F.sequence(F.lit(0), n)).alias("slice_index"))
    slice_start = F.date_add("start", F.col("slice_index") * days)
    return exploded.select(
        "source",
        F.col("slice_index").cast("int").alias("slice_index"),
        slice_start.alias("slice_start"),
        F.least(F.date_add(slice_start, days - 1), F.col("end")).alias("slice_end"),
    )


def source_date_ranges(log: DataFrame) -> DataFrame:
    return (
        log.groupBy("source")
        .agg(F.min("reference_date").alias("start"), F.max("reference_date").alias("end"))
        .where(F.col("start").isNotNull())
    )


def date_slices_sql(days: int = 5) -> str:
    return f"""
WITH r AS (SELECT source, min(reference_date) AS s, max(reference_date) AS e FROM load_log
           GROUP BY source HAVING min(reference_date) IS NOT NULL)
SELECT source, CAST(i AS INTEGER) AS slice_index, CAST(s + INTERVAL (i * {days}) DAY AS DATE) AS slice_start,
  least(CAST(s + INTERVAL (i * {days} + {days} - 1) DAY AS DATE), e) AS slice_end
FROM r, range(0, CAST(floor((e - s) / {days}) AS BIGINT) + 1) t(i)
"""


def month_periods(years_by_source: DataFrame, years: int = 2) -> DataFrame:
    """Twelve ``MM/YYYY`` periods per year, for ``years`` years back from each source's year."""
    ys = years_by_source.select(
        "source", F.explode(F.sequence(F.col("year") - (years - 1), F.col("year"))).alias("y")
    )
    ms = ys.select("source", "y", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    start = F.make_date("y", "m", F.lit(1))
    return ms.select("source", month_year_text(start).alias("period"), start.alias("period_start"))


def month_periods_sql(years: int = 2) -> str:
    return f"""
WITH s AS (SELECT source, year(max(reference_date)) AS y FROM load_log GROUP BY source
           HAVING max(reference_date) IS NOT NULL)
SELECT source, strftime(make_date(CAST(yy AS INTEGER), CAST(m AS INTEGER), 1), '%m/%Y') AS period,
       make_date(CAST(yy AS INTEGER), CAST(m AS INTEGER), 1) AS period_start
FROM s, range(s.y - {years - 1}, s.y + 1) a(yy), range(1, 13) b(m)
"""


def closing_periods(run_dates: DataFrame, grace_days: int = 7) -> DataFrame:
    start = closing_period_start(F.col("run_date"), grace_days)
    return run_dates.select("run_date", start.alias("period_start"), month_year_text(start).alias("period"))


def closing_period_sql(grace_days: int = 7) -> str:
    return f"""
WITH r AS (SELECT DISTINCT reference_date AS run_date FROM load_log WHERE reference_date IS NOT NULL),
p AS (SELECT run_date, CASE WHEN day(run_date) <= {grace_days}
        THEN CAST(date_trunc('month', run_date) - INTERVAL 1 MONTH AS DATE)
        ELSE CAST(date_trunc('month', run_date) AS DATE) END AS period_start FROM r)
SELECT run_date, period_start, strftime(period_start, '%m/%Y') AS period FROM p
"""


# ---------------------------------------------------------------- audit log


def load_outcomes(log: DataFrame, source: str) -> DataFrame:
    return log.where(F.col("source") == source)


def audit_rows(outcomes: DataFrame, run_id: str, as_of: str) -> DataFrame:
    return outcomes.select(
        F.lit(run_id).alias("run_id"),
        "cnes",
        "source_table",
        "destination_table",
        F.lower(F.trim("status")).alias("status"),
        "error_message",
        "table_rows",
        F.coalesce(F.col("finished_at"), ntz(as_of)).alias("event_time"),
    )


def audit_log_append_sql(source: str, run_id: str, as_of: str) -> str:
    return f"""
SELECT '{run_id}' AS run_id, cnes, source_table, destination_table, lower(trim(status)) AS status,
  error_message, table_rows, coalesce(finished_at, {sql_time(as_of)}) AS event_time
FROM load_log WHERE source = '{source}'
"""


# ---------------------------------------------------------------- jobs


def latest_update(log: DataFrame) -> str:
    """Default report time: the newest ``updated_at`` in the log (one scalar to the driver)."""
    return str(log.agg(F.max("updated_at")).first()[0])


def latest_reference_date(log: DataFrame) -> str:
    return str(log.agg(F.max("reference_date")).first()[0])


def latest_load_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_load_status(load_log(spark, tables_dir))


def source_family_status_job(spark: SparkSession, tables_dir: str, day=None, families=DEFAULT_FAMILIES) -> DataFrame:
    log = load_log(spark, tables_dir)
    return source_family_status(log, day or latest_reference_date(log), families)


def load_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_summary(load_log(spark, tables_dir))


def stale_tables_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    log = load_log(spark, tables_dir)
    return stale_tables(log, as_of or latest_update(log))


def stale_table_projects_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    log = load_log(spark, tables_dir)
    return stale_table_projects(log, as_of or latest_update(log))


def load_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_durations(load_log(spark, tables_dir))


def date_slices_job(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    return date_slices(source_date_ranges(load_log(spark, tables_dir)), days)


def month_periods_job(spark: SparkSession, tables_dir: str, years: int = 2) -> DataFrame:
    log = load_log(spark, tables_dir)
    by_source = log.groupBy("source").agg(F.year(F.max("reference_date")).alias("year")).where(F.col("year").isNotNull())
    return month_periods(by_source, years)


def closing_period_job(spark: SparkSession, tables_dir: str, grace_days: int = 7) -> DataFrame:
    log = load_log(spark, tables_dir)
    run_dates = log.where(F.col("reference_date").isNotNull()).select(F.col("reference_date").alias("run_date")).distinct()
    return closing_periods(run_dates, grace_days)


DEFAULT_AUDIT_SOURCE = "historico_site"
DEFAULT_RUN_ID = "run-0001"


def audit_log_append_job(
    spark: SparkSession,
    tables_dir: str,
    source: str = DEFAULT_AUDIT_SOURCE,
    run_id: str = DEFAULT_RUN_ID,
    as_of=None,
    audit_path: str | None = None,
) -> DataFrame:
    """Append one run's outcomes to the audit log (partitioned by event date); return the rows appended."""
    log = load_log(spark, tables_dir)
    rows = stored(audit_rows(load_outcomes(log, source), run_id, as_of or latest_update(log)), "outcomes")
    path = audit_path or scratch_path(spark, "audit_log")
    append_audit_log(rows, path)
    return rows


# ---------------------------------------------------------------- reconciliation


class ReconciliationError(RuntimeError):
    """Some site loaded a row count too far from what its source reported."""


def reconcile_counts(log: DataFrame, records: DataFrame, tolerance: float = 0.05,
                     source: str = DEFAULT_AUDIT_SOURCE) -> DataFrame:
    """Rows loaded per site against the counts its successful loads reported.

    Both sides are reduced to one row per site before the join, so the
    record table is only counted, never shuffled whole.
    """
    reported = (
        log.where((F.col("source") == source) & F.col("cnes").isNotNull() & F.col("success"))
        .distinct()
        .groupBy("cnes")
        .agg(F.sum(F.coalesce("table_rows", F.lit(0))).cast("long").alias("expected"))
    )
    loaded = records.groupBy("cnes").agg(F.count(F.lit(1)).alias("loaded"))
    joined = reported.join(loaded, "cnes", "left").withColumn("loaded", F.coalesce("loaded", F.lit(0)))
    passed = F.when(F.col("expected") == 0, F.col("loaded") == 0).otherwise(
        F.abs(F.col("loaded") - F.col("expected")) <= F.lit(tolerance) * F.col("expected")
    )
    return joined.select("cnes", "expected", "loaded", passed.alias("passed"))


def enforce_reconciliation(report: DataFrame) -> None:
    """Fail the run when any site is outside the tolerance."""
    bad = report.where(~F.col("passed")).select("cnes").limit(20).collect()
    if bad:
        raise ReconciliationError("sites outside tolerance: " + ", ".join(r.cnes for r in bad))


def reconcile_site_counts_sql(tolerance: float = 0.05) -> str:
    return f"""
WITH r AS (SELECT cnes, CAST(sum(coalesce(table_rows, 0)) AS BIGINT) AS expected
           FROM (SELECT DISTINCT * FROM load_log WHERE source = 'historico_site' AND cnes IS NOT NULL AND success)
           GROUP BY cnes),
l AS (SELECT cnes, count(*) AS loaded FROM visit_records GROUP BY cnes)
SELECT r.cnes, r.expected, coalesce(l.loaded, 0) AS loaded,
  CASE WHEN r.expected = 0 THEN coalesce(l.loaded, 0) = 0
       ELSE abs(coalesce(l.loaded, 0) - r.expected) <= {tolerance} * r.expected END AS passed
FROM r LEFT JOIN l ON l.cnes = r.cnes
"""


def reconcile_site_counts_job(spark: SparkSession, tables_dir: str, tolerance: float = 0.05,
                              fail_on_mismatch: bool = False) -> DataFrame:
    report = reconcile_counts(load_log(spark, tables_dir), read_table(spark, tables_dir, "visit_records"), tolerance)
    if fail_on_mismatch:
        enforce_reconciliation(report)
    return report


# ---------------------------------------------------------------- gaps


def load_gaps(log: DataFrame) -> DataFrame:
    """Days with no successful load between a (source, site)'s first and last successful day.

    The calendar of each (source, site) is generated from its own bounds and
    the successful days are removed with an anti join on all three keys, so
    no group is gathered in one place and no pairs are formed.
    """
    ok = log.where(F.col("success") & F.col("reference_date").isNotNull()).select(
        "source", F.coalesce("cnes", F.lit("")).alias("site"), "reference_date").distinct()
    bounds = ok.groupBy("source", "site").agg(F.min("reference_date").alias("first"), F.max("reference_date").alias("last"))
    calendar = bounds.select("source", "site", F.explode(F.sequence("first", "last")).alias("reference_date"))
    missing = calendar.join(ok, ["source", "site", "reference_date"], "left_anti")
    return missing.select("source", F.nullif("site", F.lit("")).alias("cnes"), F.col("reference_date").alias("missing_date"))


LOAD_GAPS_SQL = """
WITH ok AS (SELECT DISTINCT source, coalesce(cnes, '') AS site, reference_date FROM load_log
            WHERE success AND reference_date IS NOT NULL),
b AS (SELECT source, site, min(reference_date) AS f, max(reference_date) AS l FROM ok GROUP BY source, site),
c AS (SELECT source, site, CAST(d AS DATE) AS reference_date FROM b, generate_series(f, l, INTERVAL 1 DAY) t(d))
SELECT source, nullif(site, '') AS cnes, reference_date AS missing_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.source = c.source AND ok.site = c.site AND ok.reference_date = c.reference_date)
"""


def load_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_gaps(load_log(spark, tables_dir))
