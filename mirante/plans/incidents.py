"""External-cause incident report over the ``episodes`` table.

The daily report lists the day's episodes, groups diagnosis codes into
external-cause ranges, picks one readable description per code, computes
ages and patient labels, and sums up visits per day. Every step is a plain
column expression or a single aggregation, so the whole report is one Spark
plan with at most one shuffle per summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirante.functions.dates import completed_years, sql_date
from mirante.functions.text import blank_to_null, format_cpf
from mirante.operators.ranking import global_rank
from mirante.sources.tables import read_table

# External-cause diagnosis code ranges (ICD-10 chapter XX), in the order they
# are tried; a code belongs to the first range that holds it.
CODE_GROUP_RANGES = [
    ("W20", "W49"), ("W50", "W64"), ("X00", "X09"), ("X40", "X49"),
    ("X50", "X57"), ("X58", "X59"), ("X60", "X84"), ("X85", "Y09"),
    ("Y10", "Y34"), ("Y35", "Y36"), ("Y40", "Y84"), ("Y85", "Y89"),
]

UNKNOWN_GROUP = "?"
NO_DESCRIPTION = "(CID sem descrição)"
UNIDENTIFIED = "Paciente não identificado"
# Letters whose presence marks a carefully accented spelling.
ACCENTED_LETTERS = "çãáàéõóíú"


def episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "episodes")


# ---------------------------------------------------------------- ages, labels


def patient_ages(ep: DataFrame) -> DataFrame:
    entry_date = F.to_date("entrada_datahora")
    birth = F.col("paciente.data_nascimento")
    return ep.select(
        "episodio_id",
        birth.alias("data_nascimento"),
        entry_date.alias("entry_date"),
        completed_years(birth, entry_date).alias("age"),
    )


PATIENT_AGES_SQL = """
SELECT episodio_id, paciente.data_nascimento AS data_nascimento,
       CAST(entrada_datahora AS DATE) AS entry_date,
       CASE WHEN paciente.data_nascimento <= CAST(entrada_datahora AS DATE) THEN CAST(
         year(CAST(entrada_datahora AS DATE)) - year(paciente.data_nascimento)
         - CASE WHEN month(CAST(entrada_datahora AS DATE)) < month(paciente.data_nascimento)
                  OR (month(CAST(entrada_datahora AS DATE)) = month(paciente.data_nascimento)
                      AND day(CAST(entrada_datahora AS DATE)) < day(paciente.data_nascimento))
                THEN 1 ELSE 0 END AS INTEGER) END AS age
FROM episodes
"""


def person_label(cpf, nome, nome_social):
    """Display label from social name, name and punctuated id (nulls already applied)."""
    cpf_fmt = format_cpf(cpf)
    empty = F.lit("")
    return (
        F.when(cpf.isNull() & nome.isNull() & nome_social.isNull(), F.lit(UNIDENTIFIED))
        .when(nome.isNull() & nome_social.isNull(), F.concat(F.lit("CPF "), cpf_fmt))
        .when(nome_social.isNull(), F.concat(nome, F.lit(" (CPF "), F.coalesce(cpf_fmt, empty), F.lit(")")))
        .otherwise(
            F.concat(
                nome_social, F.lit(" ("), F.coalesce(nome, empty), F.lit("; CPF "),
                F.coalesce(cpf_fmt, empty), F.lit(")"),
            )
        )
    )


def person_labels(ep: DataFrame) -> DataFrame:
    cpf = blank_to_null(F.col("paciente.cpf"))
    nome = blank_to_null(F.col("paciente.nome"))
    social = blank_to_null(F.col("paciente.nome_social"))
    return ep.select(
        "episodio_id",
        format_cpf(cpf).alias("cpf_fmt"),
        person_label(cpf, nome, social).alias("label"),
    )


PERSON_LABELS_SQL = """
WITH p AS (
  SELECT episodio_id,
         CASE WHEN length(trim(paciente.cpf)) > 0 THEN paciente.cpf END AS cpf,
         CASE WHEN length(trim(paciente.nome)) > 0 THEN paciente.nome END AS nome,
         CASE WHEN length(trim(paciente.nome_social)) > 0 THEN paciente.nome_social END AS ns
  FROM episodes
), f AS (
  SELECT *, CASE WHEN length(cpf) = 11 THEN substr(cpf,1,3)||'.'||substr(cpf,4,3)||'.'||substr(cpf,7,3)||'-'||substr(cpf,10,2)
                 ELSE cpf END AS cpf_fmt FROM p
)
SELECT episodio_id, cpf_fmt,
  CASE WHEN cpf IS NULL AND nome IS NULL AND ns IS NULL THEN 'Paciente não identificado'
       WHEN nome IS NULL AND ns IS NULL THEN 'CPF ' || cpf_fmt
       WHEN ns IS NULL THEN nome || ' (CPF ' || coalesce(cpf_fmt, '') || ')'
       ELSE ns || ' (' || coalesce(nome, '') || '; CPF ' || coalesce(cpf_fmt, '') || ')' END AS label
FROM f
"""


# ---------------------------------------------------------------- code groups


def code_group(code, ranges=CODE_GROUP_RANGES):
    """Group label ``lo–hi`` (with an en dash) of the first range holding ``code``, else ``?``.

    A code is in lo..hi when ``code >= lo`` and its first ``len(hi)`` characters
    are ``<= hi``, so longer codes under the upper bound (``Y891``) are included.
    A chain of comparisons keeps this inside generated code, with no join.
    """
    expr = None
    for lo, hi in ranges:
        cond = (code >= F.lit(lo)) & (F.substring(code, 1, len(hi)) <= F.lit(hi))
        label = F.lit(f"{lo}–{hi}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(code.isNull(), F.lit(UNKNOWN_GROUP)).otherwise(expr.otherwise(F.lit(UNKNOWN_GROUP)))


def episode_code_groups(ep: DataFrame, ranges=CODE_GROUP_RANGES) -> DataFrame:
    code = F.upper(F.trim(F.col("cid.id")))
    return ep.select("episodio_id", F.col("cid.id").alias("cid_id"), code_group(code, ranges).alias("code_group"))


def _code_group_sql(code: str) -> str:
    whens = " ".join(
        f"WHEN {code} >= '{lo}' AND substr({code}, 1, {len(hi)}) <= '{hi}' THEN '{lo}–{hi}'"
        for lo, hi in CODE_GROUP_RANGES
    )
    return f"CASE WHEN {code} IS NULL THEN '?' {whens} ELSE '?' END"


EPISODE_CODE_GROUPS_SQL = f"""
SELECT episodio_id, cid.id AS cid_id, {_code_group_sql("upper(trim(cid.id))")} AS code_group
FROM episodes
"""


def clean_code_label(text):
    """Heading text of a diagnosis description: no pipes, no bracketed notes, ``ü`` to ``u``, single spaces."""
    no_pipes = F.regexp_replace(text, r"\|", "")
    no_notes = F.regexp_replace(no_pipes, r"\[[^\]]+\]", "")
    no_umlaut = F.regexp_replace(no_notes, "ü", "u")
    return F.regexp_replace(no_umlaut, r"(?U)\s{2,}", " ")


def clean_code_labels(ep: DataFrame) -> DataFrame:
    d = ep.select(F.col("cid.descricao").alias("descricao")).where(F.col("descricao").isNotNull()).distinct()
    return d.select("descricao", clean_code_label(F.col("descricao")).alias("label"))


CLEAN_CODE_LABELS_SQL = r"""
SELECT descricao,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(descricao, '\|', '', 'g'),
     '\[[^\]]+\]', '', 'g'), 'ü', 'u', 'g'), '\s{2,}', ' ', 'g') AS label
FROM (SELECT DISTINCT cid.descricao AS descricao FROM episodes WHERE cid.descricao IS NOT NULL)
"""


# ---------------------------------------------------------------- summaries


def incident_summary(ep: DataFrame) -> DataFrame:
    cpf = F.col("paciente.cpf")
    identified = F.when(F.length(F.trim(cpf)) > 0, cpf)
    agg = ep.groupBy("data_particao").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(identified).alias("identified_people"),
        F.count_if(identified.isNull()).alias("unidentified_visits"),
        F.count_distinct(F.col("cid.id")).alias("distinct_codes"),
    )
    return agg.withColumn(
        "visits_per_code",
        F.when(F.col("distinct_codes") > 0, F.col("visits") / F.col("distinct_codes")),
    )


INCIDENT_SUMMARY_SQL = """
SELECT data_particao, count(*) AS visits,
  count(DISTINCT CASE WHEN length(trim(paciente.cpf)) > 0 THEN paciente.cpf END) AS identified_people,
  count(*) FILTER (WHERE paciente.cpf IS NULL OR length(trim(paciente.cpf)) = 0) AS unidentified_visits,
  count(DISTINCT cid.id) AS distinct_codes,
  CASE WHEN count(DISTINCT cid.id) > 0 THEN count(*) / count(DISTINCT cid.id) END AS visits_per_code
FROM episodes GROUP BY data_particao
"""


def accent_score(text):
    """Number of accented letters (ç ã á à é õ ó í ú), ignoring case."""
    return F.regexp_count(F.lower(text), F.lit(f"[{ACCENTED_LETTERS}]"))


def best_code_label(ep: DataFrame) -> DataFrame:
    """One description per code: most accented letters, then the earliest episode.

    ``max_by`` over a struct ordering picks the winner in one aggregation whose
    partial step runs before the shuffle, so a very common code never gathers
    all its rows in one place.
    """
    rows = ep.select(
        F.col("cid.id").alias("cid_id"),
        F.col("cid.descricao").alias("d"),
        "entrada_datahora",
        "episodio_id",
    ).where(F.col("cid_id").isNotNull())
    candidate = F.when(F.col("d").isNotNull() & (F.col("d") != ""), F.col("d"))
    # Larger is better: score up, entry time down, id down.
    order = F.when(
        candidate.isNotNull(),
        F.struct(
            accent_score(candidate).alias("score"),
            (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                F.col("entrada_datahora"))).alias("t"),
            (-F.col("episodio_id")).alias("e"),
        ),
    )
    agg = rows.groupBy("cid_id").agg(
        F.max_by(candidate, order).alias("best"),
        F.count_distinct(candidate).alias("variants"),
    )
    return agg.select("cid_id", F.coalesce("best", F.lit(NO_DESCRIPTION)).alias("label"), "variants")


BEST_CODE_LABEL_SQL = r"""
WITH c AS (
  SELECT cid.id AS cid_id, cid.descricao AS d, entrada_datahora, episodio_id,
         length(regexp_replace(lower(cid.descricao), '[^çãáàéõóíú]', '', 'g')) AS score
  FROM episodes WHERE cid.id IS NOT NULL
), ranked AS (
  SELECT cid_id, d, row_number() OVER (PARTITION BY cid_id ORDER BY
     CASE WHEN d IS NOT NULL AND d <> '' THEN 0 ELSE 1 END, score DESC,
     entrada_datahora ASC NULLS LAST, episodio_id ASC) AS rn
  FROM c
)
SELECT r.cid_id,
  coalesce(CASE WHEN r.d IS NOT NULL AND r.d <> '' THEN r.d END, '(CID sem descrição)') AS label,
  (SELECT count(DISTINCT d) FROM c WHERE c.cid_id = r.cid_id AND d IS NOT NULL AND d <> '') AS variants
FROM ranked r WHERE rn = 1
"""


def incident_listing(ep: DataFrame, day) -> DataFrame:
    """One day's episodes, flattened; ``rank`` orders by code, then social name or name."""
    flat = ep.where(F.col("data_particao") == F.lit(day).cast("date")).select(
        "episodio_id",
        F.col("paciente.cpf").alias("cpf"),
        F.col("paciente.nome").alias("nome"),
        F.col("paciente.nome_social").alias("nome_social"),
        F.col("paciente.data_nascimento").alias("data_nascimento"),
        F.col("entrada_datahora").alias("entrada"),
        F.col("saida_datahora").alias("saida"),
        F.col("estabelecimento.id_cnes").alias("id_cnes"),
        F.col("estabelecimento.nome").alias("estabelecimento"),
        F.col("prontuario.fornecedor").alias("fornecedor"),
        F.col("cid.id").alias("cid_id"),
        F.col("cid.descricao").alias("cid_descricao"),
    )
    ranked = global_rank(
        flat,
        [
            F.col("cid_id").asc_nulls_last(),
            F.coalesce("nome_social", "nome").asc_nulls_last(),
            F.col("episodio_id").asc(),
        ],
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), *flat.columns)


def incident_listing_sql(day: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY cid.id ASC NULLS LAST,
          coalesce(paciente.nome_social, paciente.nome) ASC NULLS LAST, episodio_id) AS INTEGER) AS rank,
  episodio_id, paciente.cpf AS cpf, paciente.nome AS nome, paciente.nome_social AS nome_social,
  paciente.data_nascimento AS data_nascimento, entrada_datahora AS entrada, saida_datahora AS saida,
  estabelecimento.id_cnes AS id_cnes, estabelecimento.nome AS estabelecimento,
  prontuario.fornecedor AS fornecedor, cid.id AS cid_id, cid.descricao AS cid_descricao
FROM episodes WHERE data_particao = {sql_date(day)}
"""


def code_group_edges(ep: DataFrame, ranges=CODE_GROUP_RANGES) -> DataFrame:
    """Per day, the distinct (group, code) pairs with first/last flags inside each group."""
    code = F.upper(F.trim(F.col("cid.id")))
    pairs = (
        ep.where(F.col("cid.id").isNotNull())
        .select("data_particao", F.col("cid.id").alias("cid_id"), code_group(code, ranges).alias("code_group"))
        .groupBy("data_particao", "code_group", "cid_id")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    w = Window.partitionBy("data_particao", "code_group").orderBy("cid_id")
    return pairs.select(
        "data_particao", "code_group", "cid_id", "visits",
        F.lag("cid_id").over(w).isNull().alias("is_first"),
        F.lead("cid_id").over(w).isNull().alias("is_last"),
    )


CODE_GROUP_EDGES_SQL = f"""
WITH p AS (
  SELECT data_particao, {_code_group_sql("upper(trim(cid.id))")} AS code_group, cid.id AS cid_id, count(*) AS visits
  FROM episodes WHERE cid.id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT data_particao, code_group, cid_id, visits,
  row_number() OVER (PARTITION BY data_particao, code_group ORDER BY cid_id) = 1 AS is_first,
  row_number() OVER (PARTITION BY data_particao, code_group ORDER BY cid_id DESC) = 1 AS is_last
FROM p
"""


def incident_report(ep: DataFrame, day) -> DataFrame:
    """The day's listing with code group, best label, age and display label per episode, and the day's counts on every row."""
    listing = incident_listing(ep, day)
    of_day = ep.where(F.col("data_particao") == F.lit(day).cast("date"))
    labels = best_code_label(of_day)
    counts = ["visits", "identified_people", "unidentified_visits", "distinct_codes"]
    summary = incident_summary(of_day).select("data_particao", *(F.col(c).alias(f"day_{c}") for c in counts))
    code = F.upper(F.trim(F.col("cid_id")))
    cpf = blank_to_null(F.col("cpf"))
    report = listing.join(labels.withColumnRenamed("label", "code_label").drop("variants"), "cid_id", "left")
    report = report.withColumn("data_particao", F.lit(day).cast("date")).join(summary, "data_particao", "left")
    return report.select(
        "rank",
        "episodio_id",
        "cid_id",
        code_group(code).alias("code_group"),
        "code_label",
        person_label(cpf, blank_to_null(F.col("nome")), blank_to_null(F.col("nome_social"))).alias("patient"),
        completed_years(F.col("data_nascimento"), F.to_date("entrada")).alias("age"),
        "entrada",
        "saida",
        "id_cnes",
        "estabelecimento",
        "fornecedor",
        *(f"day_{c}" for c in counts),
    )


# ---------------------------------------------------------------- jobs


def latest_day(ep: DataFrame):
    """Default report day: the newest partition date present (one scalar to the driver)."""
    return ep.agg(F.max("data_particao")).first()[0]


def patient_ages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patient_ages(episodes(spark, tables_dir))


def person_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return person_labels(episodes(spark, tables_dir))


def clean_code_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_code_labels(episodes(spark, tables_dir))


def episode_code_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return episode_code_groups(episodes(spark, tables_dir))


def incident_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_summary(episodes(spark, tables_dir))


def best_code_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_code_label(episodes(spark, tables_dir))


def incident_listing_job(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    ep = episodes(spark, tables_dir)
    return incident_listing(ep, day or latest_day(ep))


def code_group_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_group_edges(episodes(spark, tables_dir))


def incident_report_job(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    ep = episodes(spark, tables_dir)
    return incident_report(ep, day or latest_day(ep))
