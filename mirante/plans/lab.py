"""Lab-result intake: nested batch JSON split into linked request, exam and result tables.

Every level of a batch (requests, exams, results) may arrive as one object or
as an array. Each level is read as JSON text, turned into an array of object
texts, exploded, and read as a ``map<string,string>`` so that a missing key
(empty text) stays different from an explicit JSON null (null). Keys are
UUID v5 of the pipe-joined identifying fields, so a reload of the same
batches yields the same ids and child rows link to parents without lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.dates import ntz, parse_flexible_date
from mirante.functions.keys import pipe_joined, uuid5
from mirante.session import materialize, scratch_path
from mirante.sources.tables import read_table

MAP = "map<string,string>"


def lab_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lab_batches")


def object_list(text: Column) -> Column:
    """JSON text of an object or an array of objects, as an array of object texts (empty when absent)."""
    t = F.ltrim(text)
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(t.startswith("["), F.coalesce(F.from_json(text, "array<string>"), F.array().cast("array<string>")))
        .when(t.startswith("{"), F.array(text))
        .otherwise(F.array().cast("array<string>"))
    )


def field(m: Column, key: str) -> Column:
    """Value of ``key``: empty text when the key is missing, null when it is an explicit JSON null."""
    return F.when(m.isNull() | ~F.map_contains_key(m, key), F.lit("")).otherwise(m[key])


def requests(batches: DataFrame) -> DataFrame:
    ok = batches.where(F.col("http_status") == 200).withColumn("root", F.from_json("payload", MAP)).where(
        F.col("root").isNotNull()
    )
    lote = F.from_json(F.col("root")["lote"], MAP)
    sols = F.from_json(lote["solicitacoes"], MAP)
    exploded = ok.select(
        "batch_id", "fetched_at",
        field(lote, "status").alias("lote_status"),
        F.explode(object_list(sols["solicitacao"])).alias("req_text"),
    ).withColumn("req", F.from_json("req_text", MAP))
    pac = F.from_json(F.col("req")["paciente"], MAP)
    cols = {
        "codigoLis": field(F.col("req"), "codigoLis"),
        "codigoApoio": field(F.col("req"), "codigoApoio"),
        "dataPedido": field(F.col("req"), "dataPedido"),
        "codunidade": field(F.col("req"), "codunidade"),
        "origem": field(F.col("req"), "origem"),
        "paciente_nome": field(pac, "nome"),
        "paciente_cpf": field(pac, "cpf"),
    }
    out = exploded.select("batch_id", "fetched_at", "lote_status", "req", *[v.alias(k) for k, v in cols.items()])
    key = pipe_joined(*[F.col(c) for c in ("codigoLis", "codigoApoio", "dataPedido", "paciente_nome", "codunidade",
                                            "origem", "paciente_cpf")])
    return out.withColumn("request_id", uuid5(key))


REQUEST_COLUMNS = ["batch_id", "request_id", "codigoLis", "codigoApoio", "dataPedido", "codunidade", "origem",
                   "paciente_nome", "paciente_cpf", "lote_status"]


def exams(reqs: DataFrame) -> DataFrame:
    ex = F.from_json(F.col("req")["exames"], MAP)
    exploded = reqs.select("request_id", "fetched_at", F.explode(object_list(ex["exame"])).alias("exam_text")).withColumn(
        "exam", F.from_json("exam_text", MAP)
    )
    sol = F.from_json(F.col("exam")["solicitante"], MAP)
    out = exploded.select(
        "request_id", "fetched_at", "exam",
        field(F.col("exam"), "codigoExame").alias("codigoExame"),
        field(F.col("exam"), "codigoApoio").alias("codigoApoio"),
        field(F.col("exam"), "dataAssinatura").alias("dataAssinatura"),
        field(sol, "nome").alias("solicitante_nome"),
        field(sol, "crm").alias("solicitante_crm"),
    )
    signed = F.try_to_timestamp(F.trim("dataAssinatura"), F.lit("dd/MM/yyyy HH:mm")).cast("timestamp_ntz")
    key = pipe_joined(F.col("request_id"), F.col("codigoExame"), F.col("codigoApoio"), F.col("dataAssinatura"))
    return out.withColumns({"exam_id": uuid5(key), "signed_at": F.when(
        F.trim("dataAssinatura").rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), signed)})


EXAM_COLUMNS = ["request_id", "exam_id", "codigoExame", "codigoApoio", "dataAssinatura", "solicitante_nome",
                "solicitante_crm", "signed_at"]


def results(exs: DataFrame) -> DataFrame:
    rs = F.from_json(F.col("exam")["resultados"], MAP)
    exploded = exs.select("exam_id", "fetched_at", F.explode(object_list(rs["resultado"])).alias("res_text")).withColumn(
        "res", F.from_json("res_text", MAP)
    )
    out = exploded.select(
        "exam_id", "fetched_at",
        *[field(F.col("res"), k).alias(k) for k in ("codigoApoio", "descricaoApoio", "valor", "unidade")],
    )
    number = F.regexp_replace(F.trim("valor"), ",", ".")
    key = pipe_joined(F.col("codigoApoio"), F.col("descricaoApoio"), F.col("exam_id"))
    return out.withColumns({
        "result_id": uuid5(key),
        "valor_num": F.when(number.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), number.try_cast("double")),
    })


RESULT_COLUMNS = ["exam_id", "result_id", "codigoApoio", "descricaoApoio", "valor", "unidade", "valor_num"]


def request_dates(reqs: DataFrame, as_of: str, days_back: int = 1) -> DataFrame:
    raw = F.col("dataPedido")
    parsed, form = parse_flexible_date(raw)
    blank = F.trim(raw) == ""
    default = F.date_sub(F.to_date(ntz(as_of)), days_back)
    return reqs.select(
        "batch_id", "request_id", "dataPedido",
        F.when(raw.isNull(), None).when(blank, default).otherwise(parsed).alias("pedido_date"),
        F.when(raw.isNull(), None).when(blank, "default").otherwise(form).alias("source"),
    )


# ---------------------------------------------------------------- jobs


def newest_fetch(batches: DataFrame) -> str:
    return str(batches.agg(F.max("fetched_at")).first()[0])


def lab_results_load_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Split batches into requests, exams and results; write all three by load day; return requests."""
    reqs = materialize(requests(lab_batches(spark, tables_dir)))
    root = path or scratch_path(spark, "lab_results")
    day = F.to_date("fetched_at").alias("load_date")
    reqs.select(*REQUEST_COLUMNS, day).write.mode("append").partitionBy("load_date").parquet(f"{root}/requests")
    exs = exams(reqs)
    exs.select(*EXAM_COLUMNS, day).write.mode("append").partitionBy("load_date").parquet(f"{root}/exams")
    results(exs).select(*RESULT_COLUMNS, day).write.mode("append").partitionBy("load_date").parquet(f"{root}/results")
    return reqs.select(*REQUEST_COLUMNS)


def lab_exam_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exams(requests(lab_batches(spark, tables_dir))).select(*EXAM_COLUMNS)


def lab_result_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results(exams(requests(lab_batches(spark, tables_dir)))).select(*RESULT_COLUMNS)


def lab_request_dates_job(spark: SparkSession, tables_dir: str, as_of=None, days_back: int = 1) -> DataFrame:
    batches = lab_batches(spark, tables_dir)
    return request_dates(requests(batches), as_of or newest_fetch(batches), days_back)
