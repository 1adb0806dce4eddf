"""Markup jobs on small pages built here (made-up text for the test)."""

import datetime as dt
from mirante.plans import cases


def _articles(spark, html):
    return spark.createDataFrame(
        [(1, "m1", dt.date(2024, 1, 2), html)], "page_id long, materia_id string, edition_date date, html string"
    )


def test_case_page(spark):
    html = ('<div><label for="processo">P</label><p> 40/100420/2019​ </p></div><div><label for="x">X</label></div>'
            '<h5> decisões </h5><div class="row"><table><tr><td>01/01/2024</td><td>Voto</td></tr>'
            '<tr><td>02/01/2024</td><td>Decisão</td></tr><tr><td>03/01/2024</td><td>Decisão</td></tr></table></div>'
            '<h5>Partes</h5><div><table><tr><td>Interessado</td><td>Ana</td></tr><tr><td>Advogado</td><td>Bia</td></tr>'
            '<tr><td>Responsável</td><td>Caio</td></tr></table></div>')
    pages = spark.createDataFrame([(1, "https://h/x", dt.datetime(2024, 1, 1), html)],
                                  "page_id long, url string, fetched_at timestamp_ntz, html string")
    f = [(r.ordinal, r.field, r.value) for r in cases.case_fields(pages).orderBy("ordinal").collect()]
    assert f == [(0, "processo", "40/100420/2019"), (1, "x", None)]
    rows, lacking = cases.decision_rows(pages)
    assert [r.is_latest for r in rows.orderBy("row_no").collect()] == [False, True, False]
    assert lacking.count() == 0
    c = cases.audit_court_cases(pages).first()
    assert (c.processo, c.ultima_decisao_data, c.partes, c.representantes) == ("040/100420/2019", "02/01/2024", "Ana;Caio", "Bia")


def test_search_links(spark):
    pages = spark.createDataFrame(
        [(1, "https://c.gov/busca?q=1", '<a href="/x">x</a><a href="/processo/77">r</a><a href="/processo/88">s</a>'),
         (2, "https://c.gov/busca", '<p>ACESSO RESTRITO</p><a href="https://c.gov/processo/5">r</a>'),
         (3, "https://c.gov/busca", "<p>nada</p>")], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in cases.search_record_links(pages).collect()}
    assert got[1] == (77, "https://c.gov/processo/77", False, "https://c.gov/processo/77/pecas")
    assert got[2] == (None, None, True, None)
    assert got[3] == (None, None, False, None)


def test_search_notice_across_tags_and_other_link_forms(spark):
    pages = spark.createDataFrame(
        [(1, "https://c.gov/b", '<i data-href="/processo/9"></i><p>Acesso <b>restrito</b></p><a class="r" href="/processo/5">r</a>')],
        "page_id long, url string, html string")
    assert tuple(cases.search_record_links(pages).first()) == (1, 5, "https://c.gov/processo/5", True, "https://c.gov/processo/5")


def test_links_in_comments_are_no_links(spark):
    pages = spark.createDataFrame(
        [(1, "https://c.gov/b", '<!-- <a href="/processo/9">x</a> --><a title=\'href="/processo/8"\' href="/processo/7/x">y</a><a href="/processo/0005">r</a>'), (2, "https://c.gov", None)],
        "page_id long, url string, html string")
    assert [tuple(r) for r in cases.search_record_links(pages).orderBy("page_id").collect()] == [
        (1, 5, "https://c.gov/processo/0005", False, "https://c.gov/processo/0005/pecas"), (2, None, None, False, None)]
