"""Rows of INSERT statements in SQL dump files, extracted without running any SQL.

A dump is cut before every line that starts with ``INSERT INTO``, and the pieces
are spread over all tasks. Within a piece lines are trimmed, blanks and comments
(``--``, ``/*``, ``#``) dropped, and the statement takes the lines (joined by one
space) until one ends in ``;``. Only the split of one statement's value tuples
runs in Python, as a small quote-aware scanner.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirante.session import stored
from mirante.sources.files import decoded_text

_HEAD = re.compile(r"^INSERT\s+INTO\s+([^\s(]+)\s*(\((.*?)\))?\s*VALUES\s*(.*)$", re.I | re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "0": "\0", "b": "\b", "Z": "\x1a"}


class DumpError(ValueError):
    """A statement that cannot give rows (no column list, unbalanced text, wrong value count)."""


def _name(text: str) -> str:
    return text.strip().strip('"`[]')


def _value(raw: str) -> str | None:
    token = raw.strip()
    if token.upper() == "NULL":
        return None
    if len(token) >= 2 and token[0] == "'" and token[-1] == "'":
        body, out, i = token[1:-1], [], 0
        while i < len(body):
            ch = body[i]
            if ch == "\\" and i + 1 < len(body):
                out.append(_ESCAPES.get(body[i + 1], body[i + 1]))
                i += 2
            elif ch == "'" and i + 1 < len(body) and body[i + 1] == "'":
                out.append("'")
                i += 2
            else:
                out.append(ch)
                i += 1
        return "".join(out)
    return token


def split_tuples(values: str) -> list[list[str | None]]:
    """Split ``(a, 'b,c'), (d, f(1, 2))`` into value lists, honouring quotes, escapes and nesting."""
    tuples, current, token = [], None, []
    depth, quoted, i = 0, False, 0
    while i < len(values):
        ch = values[i]
        if quoted:
            token.append(ch)
            if ch == "\\" and i + 1 < len(values):
                token.append(values[i + 1])
                i += 1
            elif ch == "'":
                if i + 1 < len(values) and values[i + 1] == "'":
                    token.append("'")
                    i += 1
                else:
                    quoted = False
        elif ch == "'":
            quoted = True
            token.append(ch)
        elif ch == "(":
            depth += 1
            if depth == 1:
                current, token = [], []
            else:
                token.append(ch)
        elif ch == ")":
            depth -= 1
            if depth < 0:
                raise DumpError("unbalanced parentheses")
            if depth == 0:
                current.append(_value("".join(token)))
                tuples.append(current)
                current, token = None, []
            else:
                token.append(ch)
        elif ch == "," and depth == 1:
            current.append(_value("".join(token)))
            token = []
        elif depth >= 1:
            token.append(ch)
        elif not (ch.isspace() or ch == ","):
            raise DumpError("text outside value tuples")
        i += 1
    if quoted:
        raise DumpError("unbalanced quotes")
    if depth != 0:
        raise DumpError("unbalanced parentheses")
    return tuples


def parse_insert(statement: str) -> tuple[str | None, list[dict], str | None]:
    """(table name, rows as column -> value maps, rejection reason)."""
    text = statement.strip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    m = _HEAD.match(text)
    if not m:
        return None, [], "not an INSERT with VALUES"
    table = _name(m.group(1))
    if table.lower().startswith("public."):
        table = table[len("public."):]
    if m.group(2) is None:
        return table, [], "no column list"
    columns = [_name(c) for c in m.group(3).split(",")]
    try:
        tuples = split_tuples(m.group(4))
    except DumpError as e:
        return table, [], str(e)
    if not tuples:
        return table, [], "no value tuples"
    if any(len(t) != len(columns) for t in tuples):
        return table, [], "value count differs from column count"
    return table, [dict(zip(columns, t)) for t in tuples], None


PARSED_TYPE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    T.StructField("error", T.StringType()),
])


@F.pandas_udf(PARSED_TYPE)
def parse_insert_udf(statements: pd.Series) -> pd.DataFrame:
    parsed = [parse_insert(s) for s in statements]
    return pd.DataFrame({"table_name": [p[0] for p in parsed], "rows": [p[1] for p in parsed],
                         "error": [p[2] for p in parsed]})


def _pieces(text: Column) -> Column:
    """The text cut before every line that starts with INSERT INTO; the first piece is what comes before them all."""
    return F.split(F.concat(F.lit("\n"), text), r"(?i)(?<=\n)(?=[^\S\n]*INSERT INTO)")


def _statement(piece: Column) -> Column:
    """The statement at the start of a piece, on one line."""
    trimmed = F.transform(F.split(piece, r"\r?\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", ""))
    lines = F.filter(trimmed, lambda line: (line != "") & ~line.rlike(r"^(--|/\*|#)"))
    end = F.array_position(F.transform(lines, lambda line: line.endswith(";")), True).cast("int")
    return F.array_join(F.when(end > 0, F.slice(lines, 1, end)).otherwise(lines), " ")


def insert_statements(files: DataFrame) -> DataFrame:
    """(path, statement_index, statement text) of every INSERT statement in a table of dumps."""
    cut = files.select("path", F.posexplode(_pieces(decoded_text(F.col("content")))).alias("n", "piece")).where("n > 0")
    return cut.hint("rebalance").select("path", (F.col("n") - 1).cast("int").alias("statement_index"), _statement(F.col("piece")).alias("statement"))


def stored_statements(spark: SparkSession, folder: str, pattern: str = "*.sql") -> DataFrame:
    """(path, statement_index, statement text) of every INSERT statement in the dumps of a storage folder.

    Tasks read ranges of a file and find the first statement after any offset, so a dump may be larger than
    a task's memory. ``INSERT INTO`` in capitals at the start of a line is where ranges can be cut; other
    spellings are found too, but a stretch of a dump that has no other is read by one task.
    """
    reader = spark.read.option("lineSep", "\nINSERT INTO").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    chunks = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), decoded_text(F.col("value").cast("binary")).alias("text"))
    # A chunk lacks the words that it was cut at, unless it is the first of its file.
    first = chunks.where("block = 0").groupBy("path").agg(F.min("row").alias("row")).withColumn("opens", F.lit(True))
    whole = chunks.join(first, ["path", "row"], "left").withColumn("text", F.when(F.col("opens"), F.col("text")).otherwise(F.concat(F.lit("INSERT INTO"), "text")))
    pieces = stored(whole.select("path", "block", "row", F.posexplode(_pieces(F.col("text"))).alias("n", "piece")).where("n > 0"), "dump-pieces")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("path", "block").agg(F.count("*").alias("held")).select("path", "block", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("path", "block").orderBy("row", "n"))
    return pieces.select("path", "block", "piece", place.alias("place")).join(counts, ["path", "block"]).select(
        "path", (F.col("before") + F.col("place") - 1).cast("int").alias("statement_index"), _statement(F.col("piece")).alias("statement"))


def insert_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``statement_rows`` of a table of dumps."""
    return statement_rows(insert_statements(files))


def statement_rows(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows as (path, statement_index, tuple_index, table_name, row_values), rejected statements with reason)."""
    parsed = statements.withColumn("p", parse_insert_udf(F.col("statement")))
    rows = parsed.where(F.col("p.error").isNull()).select(
        "path", "statement_index", F.col("p.table_name").alias("table_name"),
        F.posexplode("p.rows").alias("tuple_index", "row_values"),
    ).select("path", "statement_index", F.col("tuple_index").cast("int").alias("tuple_index"), "table_name",
             "row_values")
    rejected = parsed.where(F.col("p.error").isNotNull()).select(
        "path", "statement_index", F.col("p.table_name").alias("table_name"), F.col("p.error").alias("reason")
    )
    return rows, rejected
