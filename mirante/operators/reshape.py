"""Reshaping operators: parallel arrays to rows, a header row to column names, and delimited text to tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirante.operators.conform import sanitize_names
from mirante.sources.files import text_lines


def zip_series(df: DataFrame, times: str, values: str, n: int = 24, keep=()) -> DataFrame:
    """Rows of the first ``n`` (time, value) points of two parallel arrays, with the point's index."""
    pairs = F.slice(F.arrays_zip(F.col(times).alias("t"), F.col(values).alias("v")), 1, n)
    return df.select(*keep, F.posexplode(pairs).alias("point", "p")).select(
        *keep, F.col("point").cast("int").alias("point"), F.col("p.t").alias("time"), F.col("p.v").alias("value")
    )


def keep_matching(df: DataFrame, keys: DataFrame, on: str | Column, key: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` occurs in the column ``key`` of ``keys``. Neither side passes through the driver."""
    wanted = keys.select(F.col(key).alias("__key"))
    return df.join(wanted, (F.col(on) if isinstance(on, str) else on) == F.col("__key"), "left_semi")


def promote_header(grid: DataFrame, row_col: str = "row_no", cells_col: str = "cells", lowercase: bool = True,
                   on_repeat: str = "error") -> DataFrame:
    """Use the first row of a grid as column names (cleaned and lower-cased); the rest are the data rows.

    Only the header row is brought to the driver. A name clash after
    cleaning is an error by default, as a spreadsheet's header must name
    each column once.
    """
    first = grid.agg(F.min(row_col)).first()[0]
    if first is None:
        raise ValueError("the sheet is empty")
    header = grid.where(F.col(row_col) == first).select(cells_col).first()[0]
    names = sanitize_names([h or "" for h in header], lowercase=lowercase, on_repeat=on_repeat)
    body = grid.where(F.col(row_col) != first)
    return body.select(*[F.get(F.col(cells_col), i).alias(name) for i, name in enumerate(names)])


def read_delimited(files: DataFrame, sep: str = ",", quote: str = '"', escape: str = "\\") -> DataFrame:
    """All-string table from delimited text files sharing one header (first line of each file).

    Empty fields stay empty text. Rows that fail to parse keep their text in
    ``_corrupt_record``. The header is read from one file only.
    """
    lines = text_lines(files)
    header_line = lines.where(F.col("line_no") == 0).select("line").first()
    if header_line is None:
        raise ValueError("no files to read")
    header = header_line[0].split(sep)
    schema = ", ".join(f"`c{i}` string" for i in range(len(header))) + ", `_corrupt_record` string"
    data = lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
    parsed = data.select("path", F.from_csv(
        "line", schema, {"sep": sep, "quote": quote, "escape": escape, "mode": "PERMISSIVE",
                         "columnNameOfCorruptRecord": "_corrupt_record"}).alias("r"))
    cols = [F.coalesce(F.col(f"r.c{i}"), F.lit("")).alias(h) for i, h in enumerate(header)]
    return parsed.select(F.col("path").alias("_source_file"), *cols, F.col("r._corrupt_record").alias("_corrupt_record"))
