"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_TZ = "America/Sao_Paulo"


def build_session(master: str | None = None, shuffle_partitions: int = 8, app_name: str = "mirante") -> SparkSession:
    """Return a session tuned for these jobs.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions (one site can hold a large
    share of all rows). The UI stays off: jobs are batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    This is the folder named by ``spark.checkpoint.dir``, or one set on the
    Spark context. A local session without either gets a fresh folder under
    the system temporary directory; on a cluster, whose executors could not
    read such a folder, a missing setting is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not context.getCheckpointDir():
            context.setCheckpointDir(configured)
        return configured
    current = context.getCheckpointDir()
    if current:
        return current
    if not context.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="mirante-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    suffix = uuid.uuid4().hex
    return os.path.join(base, f"{name}-{suffix}")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one parsed input feeds several outputs, so the parse (often a
    Python step) runs once, and a lost executor re-reads the checkpoint
    instead of re-parsing.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Later steps then read the written rows instead of computing them again,
    also after an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
