"""Fan-out of HTTP-style requests described by a table.

Each partition of the request table calls the injected transport for its
rows (Arrow batches in, Arrow batches out), classifying every response as
success, timeout, an HTTP status code or other, and skipping bodies whose
content type is outside the allow-list. The responses are written to a table
once, and records and outcomes are both read from that table: Spark may
re-run a task, but never re-calls the service to split the two.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_FIELDS = "status string, http_status int, content_type string, body string, error string"
DEFAULT_TYPES = ("application/json",)


def _classify(transport, request: dict, allowed) -> dict:
    try:
        status, content_type, body = transport.fetch(request)
    except TimeoutError as e:
        return {"status": "timeout", "http_status": None, "content_type": None, "body": None, "error": str(e)}
    except Exception as e:
        return {"status": "other", "http_status": None, "content_type": None, "body": None, "error": str(e)}
    base_type = (content_type or "").split(";")[0].strip().lower()
    if status != 200:
        return {"status": str(status), "http_status": status, "content_type": base_type, "body": None, "error": None}
    if base_type not in allowed:
        return {"status": "skipped_content_type", "http_status": status, "content_type": base_type, "body": None,
                "error": None}
    return {"status": "success", "http_status": status, "content_type": base_type, "body": body, "error": None}


def fetch_requests(spark: SparkSession, requests: DataFrame, transport, path: str, partitions: int = 8,
                   allowed_types=DEFAULT_TYPES) -> DataFrame:
    """Call the transport once per request row and store the responses at ``path``; returns the stored table.

    ``partitions`` caps how many requests run at the same time against the
    service (one task per partition).
    """
    allowed = tuple(t.lower() for t in allowed_types)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema.fields) + ", " + RESPONSE_FIELDS

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [_classify(transport, row, allowed) for row in batch.to_dict("records")]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(out, columns=[
                "status", "http_status", "content_type", "body", "error"])], axis=1)

    responses = requests.repartition(partitions).mapInPandas(call, schema)
    responses.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_records(responses: DataFrame, keep) -> DataFrame:
    """One row per element of each successful JSON-array body, as JSON text with its index."""
    ok = responses.where((F.col("status") == "success") & F.ltrim("body").startswith("["))
    return ok.select(*keep, F.posexplode(F.from_json("body", "array<string>")).alias("element_index", "record"))


def outcomes(responses: DataFrame, keep) -> DataFrame:
    return responses.select(*keep, "status", "http_status", "error")


def json_body(items) -> str:
    return json.dumps(items, ensure_ascii=False)
