"""Fan-out plans built from the ``sites`` dimension: site lists per area and the lab request grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.functions.dates import ntz, sql_date
from mirante.sources.tables import read_table


class ProviderError(ValueError):
    """An area has no lab provider, or more than one."""


def sites_by_area(sites: DataFrame, system: str = "aps_nuvem") -> DataFrame:
    chosen = sites.where(F.col("prontuario_versao") == system)
    return chosen.groupBy("area_programatica").agg(
        F.sort_array(F.collect_set("cnes")).alias("cnes_list")
    ).withColumn("sites", F.size("cnes_list"))


def sites_by_area_sql(system: str = "aps_nuvem") -> str:
    return f"""
SELECT area_programatica, list_sort(list(DISTINCT cnes)) AS cnes_list, CAST(count(DISTINCT cnes) AS INTEGER) AS sites
FROM sites WHERE prontuario_versao = '{system}' GROUP BY area_programatica
"""


def time_windows(spark: SparkSession, start_date: str, end_date: str, hours: float = 1.5) -> DataFrame:
    """Windows of ``hours`` from ``start_date`` 00:00, each ending 1 s before the next; windows
    ending after ``end_date`` 23:59:59 are dropped."""
    seconds = round(hours * 3600)
    last = ntz(f"{end_date} 23:59:59")
    starts = F.sequence(ntz(f"{start_date} 00:00:00"), last, F.expr(f"INTERVAL {seconds} SECONDS"))
    w = spark.range(1).select(F.explode(starts).alias("window_start"))
    w = w.withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {seconds - 1} SECONDS"))
    return w.where(F.col("window_end") <= last)


def area_providers(sites: DataFrame, areas=None) -> list[tuple[str, str]]:
    """(area, provider) pairs; the area list is small, so it is checked on the driver.

    An area whose sites name no provider, or several, stops the job.
    """
    rows = (
        sites.groupBy("area_programatica")
        .agg(F.sort_array(F.collect_set("lab_provider")).alias("p"))
        .collect()
    )
    providers = {r.area_programatica: r.p for r in rows}
    wanted = sorted(a for a, p in providers.items() if p) if areas is None else list(areas)
    out = []
    for a in wanted:
        p = providers.get(a) or []
        if len(p) != 1:
            raise ProviderError(f"area {a!r} has {len(p)} lab providers")
        out.append((a, p[0]))
    return out


def lab_request_grid(spark: SparkSession, sites: DataFrame, start_date: str, end_date: str, hours: float = 1.5,
                     areas=None) -> DataFrame:
    """Every window paired with every wanted area and its provider.

    The area list is a short literal array exploded per window, so the grid
    is generated in place without a join.
    """
    pairs = area_providers(sites, areas)
    arr = F.array(*[F.struct(F.lit(a).alias("area_programatica"), F.lit(p).alias("provider")) for a, p in pairs])
    windows = time_windows(spark, start_date, end_date, hours)
    if not pairs:
        return windows.select("window_start", "window_end", F.lit(None).cast("string").alias("area_programatica"),
                              F.lit(None).cast("string").alias("provider")).limit(0)
    return windows.select("window_start", "window_end", F.explode(arr).alias("ap")).select(
        "window_start", "window_end", "ap.area_programatica", "ap.provider"
    )


def lab_request_grid_sql(start_date: str, end_date: str, hours: float = 1.5) -> str:
    seconds = round(hours * 3600)
    first = f"CAST({sql_date(start_date)} AS TIMESTAMP)"
    last = f"(CAST({sql_date(end_date)} AS TIMESTAMP) + INTERVAL 86399 SECOND)"
    return f"""
WITH w AS (SELECT ws AS window_start, ws + INTERVAL ({seconds - 1}) SECOND AS window_end
           FROM range({first}, {last} + INTERVAL 1 SECOND,
                      INTERVAL {seconds} SECOND) t(ws)),
a AS (SELECT area_programatica, min(lab_provider) AS provider FROM sites WHERE lab_provider IS NOT NULL
      GROUP BY area_programatica)
SELECT window_start, window_end, area_programatica, provider FROM w, a
WHERE window_end <= {last}
"""


def sites_by_area_job(spark: SparkSession, tables_dir: str, system: str = "aps_nuvem") -> DataFrame:
    return sites_by_area(read_table(spark, tables_dir, "sites"), system)


def lab_request_grid_job(spark: SparkSession, tables_dir: str, start_date=None, end_date=None, hours: float = 1.5,
                         areas=None) -> DataFrame:
    """Default dates: the span of windows already fetched in ``lab_batches`` (two scalars)."""
    if start_date is None or end_date is None:
        b = read_table(spark, tables_dir, "lab_batches").agg(
            F.to_date(F.min("window_start")).alias("s"), F.to_date(F.max("window_end")).alias("e")
        ).first()
        start_date, end_date = start_date or str(b.s), end_date or str(b.e)
    return lab_request_grid(spark, read_table(spark, tables_dir, "sites"), start_date, end_date, hours, areas)
