"""Audit-court case pages over ``web_pages``: labelled fields, decision tables, parties and search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.documents.markup import case_page_udf, fields_udf, record_link_udf, table_rows_udf
from mirante.functions.text import normalize_case_id
from mirante.session import scratch_path
from mirante.sinks.staging import write_staging
from mirante.sources.tables import read_table

DECISIONS_HEADING = "Decisões"
PARTIES_HEADING = "Partes"
DECISION_KIND = "Decisão"
PARTY_ROLES = ("Interessado", "Responsável")
REPRESENTATIVE_ROLES = ("Advogado", "Procurador")
RESTRICTED_NOTICE = "acesso restrito"


def case_pages(spark: SparkSession, tables_dir: str, kind: str = "case") -> DataFrame:
    return read_table(spark, tables_dir, "web_pages").where(F.col("kind") == kind)


def case_fields(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", F.posexplode(fields_udf(F.col("html"))).alias("ordinal", "f")).select(
        "page_id", F.col("ordinal").cast("int").alias("ordinal"), "f.field", "f.value"
    )


def decision_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of each page's decisions table with the latest ruling marked, pages lacking a ruling)."""
    parsed = pages.select("page_id", table_rows_udf(DECISIONS_HEADING)(F.col("html")).alias("t"))
    rows = parsed.select("page_id", F.posexplode("t.rows").alias("row_no", "cells"))
    is_decision = F.coalesce(F.get(F.col("cells"), 1) == DECISION_KIND, F.lit(False))
    first_decision = rows.where(is_decision).groupBy("page_id").agg(F.min("row_no").alias("latest_row"))
    marked = rows.join(first_decision, "page_id", "left").select(
        "page_id", F.col("row_no").cast("int").alias("row_no"), "cells",
        F.coalesce(F.col("row_no") == F.col("latest_row"), F.lit(False)).alias("is_latest"),
    )
    lacking = parsed.join(first_decision, "page_id", "left_anti").select(
        "page_id", F.when(F.col("t.found"), "no decision row").otherwise("no decisions heading").alias("reason")
    )
    return marked, lacking


def _joined_names(rows, roles):
    """``;``-joined names (second cell) whose role (first cell) is in ``roles``, in page order; null if none."""
    picked = F.filter(rows, lambda r: F.get(r, 0).isin(*roles))
    names = F.transform(picked, lambda r: F.get(r, 1))
    return F.when(F.size(picked) > 0, F.array_join(names, ";"))


def _first_field(name: str):
    """Value of the first field with this label on the page."""
    return F.get(F.filter("fields", lambda f: f["field"] == name), 0)["value"]


def audit_court_case_rows(pages: DataFrame) -> DataFrame:
    """One row per case page: processo, assunto, relator, latest ruling, parties and representatives."""
    parsed = pages.select(
        "page_id", "url", "fetched_at", case_page_udf(DECISIONS_HEADING, PARTIES_HEADING)(F.col("html")).alias("c")
    ).select("page_id", "url", "fetched_at", F.col("c.fields").alias("fields"), F.col("c.decisions").alias("dec"),
             F.col("c.parties").alias("par"))
    latest = F.get(F.filter("dec.rows", lambda r: F.get(r, 1) == DECISION_KIND), 0)
    return parsed.select(
        "page_id", "url", "fetched_at",
        normalize_case_id(_first_field("processo")).alias("processo"),
        _first_field("assunto").alias("assunto"),
        _first_field("relator").alias("relator"),
        F.get(latest, 0).alias("ultima_decisao_data"),
        F.get(latest, 1).alias("ultima_decisao_tipo"),
        _joined_names(F.col("par.rows"), PARTY_ROLES).alias("partes"),
        _joined_names(F.col("par.rows"), REPRESENTATIVE_ROLES).alias("representantes"),
    )


CASE_COLUMNS = ["page_id", "processo", "assunto", "relator", "ultima_decisao_data", "ultima_decisao_tipo", "partes",
                "representantes"]


def audit_court_cases(pages: DataFrame) -> DataFrame:
    return audit_court_case_rows(pages)


def search_record_links(pages: DataFrame) -> DataFrame:
    """The first record that each result page links to; comments and other attributes hold no links."""
    base = F.regexp_extract("url", r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
    found = pages.select("page_id", base.alias("base"), record_link_udf(F.col("html")).alias("found"))
    found = found.select(
        "page_id",
        F.col("found.record").try_cast("bigint").alias("record_id"),
        F.concat("base", F.lit("/processo/"), "found.record").alias("record_url"),
        F.lower("found.text").contains(RESTRICTED_NOTICE).alias("restricted"),
    )
    return found.withColumn("document_url", F.when(F.col("restricted"), F.col("record_url")).otherwise(F.concat("record_url", F.lit("/pecas"))))


SEARCH_RECORD_LINKS_SQL = r"""
WITH p AS (
  SELECT page_id, url, html,
    regexp_extract(html, '\shref\s*=\s*["'']?(/processo/(\d+))["''\s>]', 1) AS href,
    regexp_extract(html, '\shref\s*=\s*["'']?/processo/(\d+)["''\s>]', 1) AS rec,
    regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)', 1) AS base,
    contains(lower(regexp_replace(regexp_replace(html, '<[^>]*>', '', 'g'), '(\s|&nbsp;)+', ' ', 'g')), 'acesso restrito') AS restricted
  FROM web_pages WHERE kind = 'search')
SELECT page_id, CASE WHEN rec <> '' THEN TRY_CAST(rec AS BIGINT) END AS record_id,
  CASE WHEN rec <> '' THEN base || regexp_extract(href, '(/processo/\d+)$', 1) END AS record_url, restricted,
  CASE WHEN rec <> '' THEN CASE WHEN restricted THEN base || regexp_extract(href, '(/processo/\d+)$', 1)
       ELSE base || regexp_extract(href, '(/processo/\d+)$', 1) || '/pecas' END END AS document_url
FROM p
"""


# ---------------------------------------------------------------- jobs


def case_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_fields(case_pages(spark, tables_dir))


def case_decision_rows_job(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    rows, lacking = decision_rows(case_pages(spark, tables_dir))
    lacking.write.mode("append").parquet(report_path or scratch_path(spark, "pages_without_ruling"))
    return rows


def audit_court_cases_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    cases = audit_court_cases(case_pages(spark, tables_dir)).select(*CASE_COLUMNS)
    write_staging(cases, path or scratch_path(spark, "audit_court_cases"), mode="replace")
    return cases


def search_record_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_record_links(case_pages(spark, tables_dir, "search"))
