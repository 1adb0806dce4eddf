from pyspark.sql import Window
from pyspark.sql import functions as F

from mirante.operators.ranking import global_rank, latest_per_key


def test_global_rank_matches_row_number(spark):
    df = spark.range(20000).select(
        (F.col("id") % 37).alias("a"), F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 11).alias("b"),
        F.col("id"))
    order = [F.col("a").asc(), F.col("b").asc_nulls_last(), F.col("id").desc()]
    got = {r.id: r.rank for r in global_rank(df, order, partitions=7).collect()}
    expected = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == expected


def test_latest_per_key(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("j", 2, "c"), ("k", 2, "d")], "k string, v int, x string")
    out = {r.k: r.x for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert out == {"k": "b", "j": "c"}
