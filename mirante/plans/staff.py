"""Health staff named in the city gazette, to bring appointments and penalties to their sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.paths import file_name_of
from mirante.functions.text import clean_text, fold_accents
from mirante.plans.exports import named_rows
from mirante.plans.gazette import gazette_paragraphs, web_pages
from mirante.session import stored
from mirante.sources.tables import read_table

#: Names are looked up by this many of their first words.
KEY_WORDS = 3


def comparable(text: Column) -> Column:
    return F.upper(fold_accents(clean_text(text)))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def roster_names(rosters: DataFrame) -> DataFrame:
    """``nome`` and sorted ``sites`` of everybody on the rosters; names of one word are left out."""
    rows = rosters.select(comparable(F.col("nome do profissional")).alias("nome"), F.nullif(F.trim("cnes"), F.lit("")).alias("cnes"))
    return rows.where(F.col("nome").contains(" ")).groupBy("nome").agg(F.sort_array(F.collect_set("cnes")).alias("sites"))


def staff_in_gazette(articles: DataFrame, rosters: DataFrame) -> DataFrame:
    """One row per article and name found in it, with the number of paragraphs that hold the name.

    Names and paragraphs meet on the name's first words; only then is the whole name looked for. A name with no
    letter or digit is never found.
    """
    people = stored(roster_names(rosters), "staff-names")
    parsed = gazette_paragraphs(articles, keep=["edition_date"])
    paragraphs = stored(parsed.select("page_id", "edition_date", "position", comparable(F.col("text")).alias("text")), "gazette-text")
    keys = people.select("nome", F.xxhash64(F.slice(_words(F.col("nome")), 1, KEY_WORDS)).alias("key"))
    words = paragraphs.select("page_id", "position", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = F.array_distinct(F.flatten(F.transform(
        "words", lambda _, i: F.array(*(F.xxhash64(F.slice("words", i + 1, n)) for n in range(1, KEY_WORDS + 1))))))
    met = words.select("page_id", "position", F.explode(runs).alias("key")).join(keys, "key").select("page_id", "position", "nome")
    quoted = F.concat(F.lit(r"\Q"), F.replace("nome", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    found = met.join(paragraphs, ["page_id", "position"]).where(F.regexp_like("text", alone))
    return found.groupBy("page_id", "nome").agg(F.max("edition_date").alias("edition_date"), F.count("*").alias("paragraphs")).join(people, "nome").select(
        "page_id", "nome", "edition_date", "paragraphs", "sites")


def staff_in_gazette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    exports = read_table(spark, tables_dir, "source_exports")
    files = exports.where(file_name_of(F.col("path")).rlike(r"^escala_.*\.csv$"))
    return staff_in_gazette(web_pages(spark, tables_dir, "article"), named_rows(files, ["nome do profissional", "cnes"]))
