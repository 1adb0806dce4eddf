"""Reshaping and routing operators on small rows built here (made-up addresses and values)."""

import datetime as dt

import pytest

from mirante.operators.conform import ColumnNameError
from mirante.operators.reshape import promote_header, read_delimited, zip_series
from mirante.plans import notices


def test_zip_series(spark):
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=h) for h in range(30)]
    df = spark.createDataFrame([("a", times, [float(h) for h in range(30)]), ("b", times[:2], [1.0])],
                               "series string, times array<timestamp_ntz>, `values` array<double>")
    out = zip_series(df, "times", "values", 24, keep=("series",)).collect()
    assert len([r for r in out if r.series == "a"]) == 24
    b = sorted((r.point, r.value) for r in out if r.series == "b")
    assert b == [(0, 1.0), (1, None)]


def test_promote_header(spark):
    grid = spark.createDataFrame([(0, ["Nome", "Ação (R$)", "2024"]), (1, ["a", "1", "x"]), (2, ["b", None, "y"])],
                                 "row_no int, cells array<string>")
    t = promote_header(grid)
    assert t.columns == ["nome", "acao__r", "_2024"]
    assert sorted(tuple(r) for r in t.collect()) == [("a", "1", "x"), ("b", None, "y")]
    clash = spark.createDataFrame([(0, ["a b", "a-b"]), (1, ["1", "2"])], "row_no int, cells array<string>")
    with pytest.raises(ColumnNameError):
        promote_header(clash)


def test_read_delimited(spark):
    text = 'Id;Nome\r\n1;"Ana; Maria"\n2;\n\n'.encode()
    files = spark.createDataFrame([("f.csv", bytearray(text))], "path string, content binary")
    rows = sorted((r.Id, r.Nome) for r in read_delimited(files, sep=";").collect())
    assert rows == [("1", "Ana; Maria"), ("2", "")]


def test_route_recipients(spark):
    rec = spark.createDataFrame(
        [(" a@x.org ; b@x.org", "to", True), ("c@x.org", "CC", False), ("no-at", "bcc", True), ("d@x.org", "bcc", None)],
        "email string, tipo string, recebe_erro boolean")
    r = notices.route_recipients(rec, is_error=False).first()
    assert (r.to, r.cc, r.bcc) == (["a@x.org", "b@x.org"], ["c@x.org"], ["d@x.org"])
    e = notices.route_recipients(rec, is_error=True).first()
    assert (e.to, e.cc, e.bcc) == (["a@x.org", "b@x.org"], [], [])


def test_triage(spark):
    results = spark.createDataFrame([("m1", "FAIL", "x"), ("m2", "warn", "y"), ("m3", "pass", "z")],
                                    "name string, status string, message string")
    owners = spark.createDataFrame([("m1", "ana@x.org")], "name string, owner string")
    kept, failed = notices.triage_results(results, owners, "team@x.org")
    assert failed
    assert sorted(tuple(r) for r in kept.collect()) == [("m1", "fail", "ana@x.org", "x"), ("m2", "warn", "team@x.org", "y")]
    _, ok = notices.triage_results(results.where("status != 'FAIL'"), owners, "team@x.org")
    assert not ok


def test_keep_matching(spark):
    rows, keys = spark.range(6), spark.createDataFrame([(1,), (4,), (4,), (None,), (9,)], "k long")
    from mirante.operators.reshape import keep_matching

    assert [r.id for r in keep_matching(rows, keys, "id", "k").orderBy("id").collect()] == [1, 4]
