"""How long the central stock will last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.plans.exports import stock_orders_load_job
from mirante.plans.feeds import stock_feed_load_job

ORDER_DAYS = 30


def latest_positions(positions: DataFrame) -> DataFrame:
    """``sku``, ``position_date`` and ``available`` from the newest file that lists the article."""
    per_file = positions.groupBy(F.trim("sku").alias("sku"), "data_particao", "source_file").agg(F.sum("qtd_dispo").alias("available"))
    newest = F.max_by(F.struct("data_particao", "available"), F.struct("data_particao", "source_file"))
    return per_file.groupBy("sku").agg(newest.alias("p")).select("sku", F.col("p.data_particao").alias("position_date"), "p.available")


def orders_once(orders: DataFrame) -> DataFrame:
    """``sku``, ``day`` and ``pieces`` of every order line; a line that later files send again counts on its first day.

    Lines without an order number can't be told from repeats, so all of them count.
    """
    lines = orders.select("pedido", "cnes_destino", F.trim("sku").alias("sku"), F.col("data_particao").alias("day"), F.col("quantidade_peca").alias("pieces"), "source_file")
    numbered = F.coalesce(F.trim("pedido") != "", F.lit(False))
    first = F.min_by(F.struct("day", "pieces"), F.struct("day", "source_file", -F.col("pieces")))
    once = lines.where(numbered).groupBy("pedido", "cnes_destino", "sku").agg(first.alias("o")).select("sku", "o.day", "o.pieces")
    return once.union(lines.where(~numbered).select("sku", "day", "pieces"))


def stock_cover(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """Days that each article will last at the pace of the orders of the ``ORDER_DAYS`` days up to its latest position."""
    daily = orders_once(orders).groupBy("sku", "day").agg(F.sum("pieces").alias("pieces"))
    recent = F.col("day").between(F.date_sub("position_date", ORDER_DAYS - 1), F.col("position_date"))
    joined = latest_positions(positions).join(daily, "sku", "left").groupBy("sku", "position_date", "available")
    ordered = joined.agg(F.coalesce(F.sum(F.when(recent, F.col("pieces"))), F.lit(0.0)).alias("ordered"))
    return ordered.withColumn("days_left", F.when(F.col("ordered") > 0, F.col("available") / (F.col("ordered") / ORDER_DAYS)))


def stock_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_cover(stock_feed_load_job(spark, tables_dir), stock_orders_load_job(spark, tables_dir))
