"""Report plumbing: e-mail recipient routing, forecast points, sheet imports, rosters and result triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirante.operators.conform import sanitize_columns
from mirante.operators.reshape import promote_header, read_delimited, zip_series
from mirante.sinks.staging import write_staging

KINDS = ("to", "cc", "bcc")


class NoRecipientsError(ValueError):
    """Routing left no address at all."""


def route_recipients(recipients: DataFrame, is_error: bool, list_col: str = "email", kind_col: str = "tipo",
                     opt_in_col: str = "recebe_erro") -> DataFrame:
    """One row with sorted ``to``, ``cc`` and ``bcc`` address lists.

    A cell may hold several addresses separated by commas or semicolons;
    each is trimmed and kept only when it contains ``@``. Error notices go
    only to recipients who opted in. Routing to nobody is an error.
    """
    rows = recipients
    if is_error:
        rows = rows.where(F.coalesce(F.col(opt_in_col), F.lit(False)))
    addresses = rows.select(
        F.lower(F.trim(kind_col)).alias("kind"), F.explode(F.split(F.col(list_col), r"[;,]")).alias("address")
    ).select("kind", F.trim("address").alias("address")).where(F.col("address").contains("@"))
    lists = addresses.agg(*[
        F.sort_array(F.collect_set(F.when(F.col("kind") == k, F.col("address")))).alias(k) for k in KINDS
    ])
    row = lists.first()
    if row is None or not any(row[k] for k in KINDS):
        raise NoRecipientsError("no recipient addresses")
    return lists


def forecast_points(series: DataFrame, n: int = 24, keep=("series",)) -> DataFrame:
    """First ``n`` points of each series' parallel ``times`` and ``values`` arrays."""
    return zip_series(series, "times", "values", n, keep=keep)


def import_sheet(grid: DataFrame, path: str) -> DataFrame:
    """Promote the header row to clean lower-case names and replace the staged table at ``path``."""
    table = promote_header(grid)
    write_staging(table, path, mode="replace")
    return table


FAILING = ("fail", "error")
KEPT = ("fail", "error", "warn")


def triage_results(results: DataFrame, owners: DataFrame, default_owner: str) -> tuple[DataFrame, bool]:
    """Failing, erroring and warning results with their owners, and whether the run failed.

    Owners come from a small owner table (joined by model name; adaptive
    execution broadcasts it once measured); a model without an owner goes to
    ``default_owner``. Any fail or error fails the run.
    """
    kept = results.where(F.lower("status").isin(*KEPT))
    joined = kept.join(owners, "name", "left").withColumn("owner", F.coalesce("owner", F.lit(default_owner)))
    failed = kept.where(F.lower("status").isin(*FAILING)).limit(1).count() > 0
    return joined.select("name", F.lower("status").alias("status"), "owner", "message"), failed
