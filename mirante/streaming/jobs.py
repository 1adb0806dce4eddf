"""Structured Streaming versions of the incremental jobs.

Each stream reads table files as they arrive, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes through a sink that
commits each micro-batch exactly once. Run with ``availableNow`` they
process everything present and stop; run again with the same checkpoint
they add nothing, so a restart at any point never duplicates or loses rows.

Aggregating streams use update mode and upsert each micro-batch's changed
groups into a result table: every batch's rows are written under their
batch id (re-running a failed batch overwrites the same folder), and the
current value of a group is its row from the highest batch id. Every
``COMPACT_EVERY`` batches the current rows are written together, so that a
read opens that one folder and the batches after it, not the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirante.plans.api import outcome_flags, rate_columns
from mirante.plans.usage import page_number
from mirante.session import scratch_path
from mirante.sources.tables import read_or_none, table_path

_EPOCH = "1970-01-01 00:00:00"
COMPACT_EVERY = 50


def parquet_stream(spark: SparkSession, path: str, max_files: int = 100, schema=None) -> DataFrame:
    """Stream of the Parquet files under ``path`` (a folder, or a single file); each file is read once.

    The schema is taken from the files already present unless given.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not os.path.isdir(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def file_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int = 100) -> DataFrame:
    """Stream of one raw table's Parquet files."""
    return parquet_stream(spark, table_path(tables_dir, name), max_files)


def wall_clock_instant(ntz_col):
    """An instant whose UTC reading equals a local wall-clock value (event time for watermarks)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ntz_col)
    return F.timestamp_micros(micros)


def _upsert_batches(root: str, keys: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root))
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys, batch_id)

    return write


def compact(spark: SparkSession, root: str, keys: list[str], batch_id: int) -> None:
    """Write the current rows up to a batch into one folder. Readers use it once it is logged as complete."""
    _newest_rows(spark, root, keys).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/_compacted/upto={batch_id}")
    spark.createDataFrame([(batch_id,)], "upto int").coalesce(1).write.mode("append").parquet(f"{root}/_compactions")


def _newest_rows(spark: SparkSession, root: str, keys) -> DataFrame:
    """Per group the row of the highest batch, from the newest compacted folder and the batches after it."""
    rows = spark.read.parquet(root)
    log = read_or_none(spark, f"{root}/_compactions")
    if log is not None:
        upto = log.agg(F.max("upto")).first()[0]
        rows = rows.where(F.col("batch_id") > upto).unionByName(spark.read.parquet(f"{root}/_compacted/upto={upto}"))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def current_groups(spark: SparkSession, root: str, keys) -> DataFrame:
    """Current rows of an upserted result table: per group, the row of the highest batch."""
    return _newest_rows(spark, root, keys).drop("batch_id")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- usage windows


def usage_window_counts(events: DataFrame, width: str = "30 minutes", lateness: str | None = None) -> DataFrame:
    """Counts per tumbling window of local time, event type, status and page.

    Every event counts, however late. With ``lateness``, events that are later
    than that are dropped and the state of their windows is freed.
    """
    ev = events.select(
        wall_clock_instant(F.col("created_at")).alias("event_time"), "tipo_evento", "resultado",
        page_number(F.col("parametros_adicionais")).alias("pagina"),
    )
    if lateness:
        ev = ev.withWatermark("event_time", lateness)
    return (
        ev.groupBy(F.window("event_time", width).alias("w"), "tipo_evento", "resultado", "pagina")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _window_bounds(df: DataFrame) -> DataFrame:
    def back(c):
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))

    return df.select(
        back(F.col("w.start")).alias("window_start"), back(F.col("w.end")).alias("window_end"),
        "tipo_evento", "resultado", "pagina", "events",
    )


USAGE_KEYS = ["window_start", "tipo_evento", "resultado", "pagina"]


def usage_windows_stream(events: DataFrame, output: str, checkpoint: str, width: str = "30 minutes",
                         lateness: str | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the windowed usage counts over a stream of events until the input is drained; return the result table."""
    counts = _window_bounds(usage_window_counts(events, width, lateness))
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(output, USAGE_KEYS, compact_every)), checkpoint)
    return current_groups(events.sparkSession, output, USAGE_KEYS)


def usage_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str, width: str = "30 minutes",
                 lateness: str | None = None) -> DataFrame:
    return usage_windows_stream(file_stream(spark, tables_dir, "usage_events"), output, checkpoint, width, lateness)


USAGE_STREAM_SQL = """
SELECT time_bucket(INTERVAL 30 MINUTE, created_at) AS window_start,
  time_bucket(INTERVAL 30 MINUTE, created_at) + INTERVAL 30 MINUTE AS window_end,
  tipo_evento, resultado,
  TRY_CAST(json_extract_string(CASE WHEN json_valid(parametros_adicionais) THEN parametros_adicionais END,
           '$.params[0].page') AS INTEGER) AS pagina,
  count(*) AS events
FROM usage_events GROUP BY ALL
"""


# ---------------------------------------------------------------- request outcomes

OUTCOME_KEYS = ["ap", "target_date"]


def request_outcome_counts(log: DataFrame) -> DataFrame:
    flags = outcome_flags(log)
    return flags.groupBy("ap", "target_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ok").alias("ok_n"),
        F.count_if("delayed").alias("delayed_n"),
        F.count_if("unavailable").alias("unavailable_n"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.select(
        "ap", "target_date", "requests",
        *rate_columns(F.col("requests"), F.col("ok_n"), F.col("delayed_n"), F.col("unavailable_n")),
    )


def outcome_rates_stream(log: DataFrame, output: str, checkpoint: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the per-area, per-day outcome counts over a stream of request logs; return rates from the result table."""
    counts = request_outcome_counts(log)
    _run(counts.writeStream.outputMode("update").foreachBatch(_upsert_batches(output, OUTCOME_KEYS, compact_every)), checkpoint)
    return with_rates(current_groups(log.sparkSession, output, OUTCOME_KEYS))


def request_outcome_stream(spark: SparkSession, tables_dir: str, output: str, checkpoint: str) -> DataFrame:
    return outcome_rates_stream(file_stream(spark, tables_dir, "request_log"), output, checkpoint)


# ---------------------------------------------------------------- landing


def land_stream(rows: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Land a stream of records into ``data_particao`` folders through the exactly-once file sink."""
    spark = rows.sparkSession
    rows = rows.withColumn("data_particao", F.to_date("created_at"))
    _run(rows.writeStream.format("parquet").option("path", output).partitionBy("data_particao").outputMode("append"),
         checkpoint)
    return spark.read.parquet(output)


def land_incrementally(spark: SparkSession, tables_dir: str, output: str, checkpoint: str,
                       table: str = "visit_records") -> DataFrame:
    """Land each input row once into ``data_particao`` folders through the exactly-once file sink."""
    return land_stream(file_stream(spark, tables_dir, table), output, checkpoint)


# ---------------------------------------------------------------- jobs


def usage_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "usage_stream")
    return usage_stream(spark, tables_dir, f"{root}/table", f"{root}/checkpoint")


def request_outcome_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "request_outcome_stream")
    return request_outcome_stream(spark, tables_dir, f"{root}/table", f"{root}/checkpoint")


def hospital_db_incremental_land_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "visit_records_landed")
    return land_incrementally(spark, tables_dir, f"{root}/table", f"{root}/checkpoint")
