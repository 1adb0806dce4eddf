"""Staff names in gazette articles; names and articles are made up for the test."""

import re

from pyspark.sql import functions as F

from mirante.plans import staff


def test_names_are_found_whole(spark):
    html = "<p>Nomear JOÃO  da Silva Neto e Ana-Lia (x).</p><p>joao da silva, José</p><p>MARIA JOAO DA SILVANA</p>"
    articles = spark.createDataFrame([(1, "2024-01-02", html), (2, None, "<p></p>")], "page_id bigint, edition_date string, html string").withColumn("edition_date", F.to_date("edition_date"))
    rosters = spark.createDataFrame(
        [("João da Silva", "2"), ("JOAO DA  SILVA", "1"), ("joao da silva", " "), ("João da Silva Neto", None), ("José", "3"), ("Ana Lia", "4"), ("Lia (x)", "5"), (None, "6"), ("- -", "7")],
        "`nome do profissional` string, cnes string")
    found = {(r.page_id, r.nome, r.paragraphs, tuple(r.sites)) for r in staff.staff_in_gazette(articles, rosters).collect()}
    assert found == {(1, "JOAO DA SILVA", 2, ("1", "2")), (1, "JOAO DA SILVA NETO", 1, ()), (1, "LIA (X)", 1, ("5",))}
