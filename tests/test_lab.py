"""Lab split checked against a plain-Python walk of the same JSON batches."""

import json
import uuid

import duckdb
import pytest

from mirante.plans import lab


def _objects(v):
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list):
        return [x for x in v if isinstance(x, dict)]
    return []


def _val(d, k):
    if not isinstance(d, dict) or k not in d:
        return ""
    v = d[k]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _key(*vals):
    return str(uuid.uuid5(uuid.NAMESPACE_DNS, "|".join("None" if v is None else v for v in vals)))


def brute(tables_dir):
    rows = duckdb.sql(f"SELECT batch_id, http_status, payload FROM '{tables_dir}/lab_batches.parquet'").fetchall()
    reqs, exams, results = [], [], []
    for batch_id, status, payload in rows:
        if status != 200:
            continue
        try:
            root = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(root, dict):
            continue
        lote = root.get("lote") if isinstance(root.get("lote"), dict) else None
        sols = lote.get("solicitacoes") if lote else None
        for r in _objects(sols.get("solicitacao") if isinstance(sols, dict) else None):
            pac = r.get("paciente") if isinstance(r.get("paciente"), dict) else None
            f = [_val(r, "codigoLis"), _val(r, "codigoApoio"), _val(r, "dataPedido"), _val(pac, "nome"),
                 _val(r, "codunidade"), _val(r, "origem"), _val(pac, "cpf")]
            rid = _key(*f)
            reqs.append((batch_id, rid, f[0], f[1], f[2], f[4], f[5], f[3], f[6], _val(lote, "status")))
            ex = r.get("exames") if isinstance(r.get("exames"), dict) else None
            for e in _objects(ex.get("exame") if ex else None):
                sol = e.get("solicitante") if isinstance(e.get("solicitante"), dict) else None
                ef = [_val(e, "codigoExame"), _val(e, "codigoApoio"), _val(e, "dataAssinatura")]
                eid = _key(rid, *ef)
                exams.append((rid, eid, *ef, _val(sol, "nome"), _val(sol, "crm")))
                rs = e.get("resultados") if isinstance(e.get("resultados"), dict) else None
                for x in _objects(rs.get("resultado") if rs else None):
                    xf = [_val(x, "codigoApoio"), _val(x, "descricaoApoio")]
                    results.append((eid, _key(xf[0], xf[1], eid), *xf, _val(x, "valor"), _val(x, "unidade")))
    return reqs, exams, results


@pytest.fixture(scope="module")
def expected(tables_dir):
    return brute(tables_dir)


def test_requests(spark, tables_dir, expected, tmp_path):
    got = [tuple(r) for r in lab.lab_results_load_job(spark, tables_dir, path=str(tmp_path / "lab")).collect()]
    assert sorted(got, key=str) == sorted(expected[0], key=str)


def test_exams(spark, tables_dir, expected):
    got = [tuple(r)[:7] for r in lab.lab_exam_rows_job(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected[1], key=str)


def test_results(spark, tables_dir, expected):
    got = [tuple(r)[:6] for r in lab.lab_result_rows_job(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected[2], key=str)


def test_uuid5_matches_python(spark):
    from pyspark.sql import functions as F

    from mirante.functions.keys import uuid5

    names = ["a|b|None", "", "ção|1"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.u for r in df.select(uuid5(F.col("n")).alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


def test_request_dates(spark):
    rows = [(1, "r", x) for x in ["2012-01-05", "05/01/2012", "05-01-2012", "", None, "31/02/2012", "x", " 2012-01-05 "]]
    df = spark.createDataFrame(rows, "batch_id long, request_id string, dataPedido string")
    out = [(str(r.pedido_date), r.source) for r in lab.request_dates(df, "2024-03-01 10:00:00").collect()]
    assert out == [("2012-01-05", "iso"), ("2012-01-05", "day_first"), ("2012-01-05", "day_first"),
                   ("2024-02-29", "default"), ("None", None), ("None", "invalid"), ("None", "invalid"),
                   ("2012-01-05", "iso")]
