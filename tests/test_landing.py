import pytest
from pyspark.sql import functions as F


def test_size_labels(spark):
    from mirante.functions.labels import size_label

    df = spark.createDataFrame([(0,), (10,), (500_000,), (5_000_000,), (500_000_000_000,), (1023,)], "n long")
    assert [r.l for r in df.select(size_label(F.col("n")).alias("l")).collect()] == [
        "0 B", "10 B", "488.3 KiB", "4.8 MiB", "465.7 GiB", "1.0 KiB"]


def test_modified_label(spark):
    import datetime as dt

    from mirante.functions.dates import local_wall_clock
    from mirante.functions.labels import short_local_time

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 3, 0, tzinfo=dt.timezone.utc),), (dt.datetime(2024, 5, 2, 15, 7, tzinfo=dt.timezone.utc),)],
        "t timestamp")
    out = [r.l for r in df.select(short_local_time(local_wall_clock(F.col("t"))).alias("l")).collect()]
    assert out == ["01/mar", "02/maio 12:07"]
