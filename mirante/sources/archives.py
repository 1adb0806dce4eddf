"""Members of ZIP and tar.gz archives, and the CSV tables among them, read inside Spark tasks.

An archive is read to its end before any member is given out, so a truncated or
damaged one gives no members. Members leave the task one by one.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import struct
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirante.operators.conform import sanitize_name, unique_names

UNREADABLE = (OSError, EOFError, RuntimeError, ValueError, struct.error, zlib.error, zipfile.BadZipFile, tarfile.TarError)
ROWS_PER_BATCH = 1_000


def read_members(content: bytes, wanted: re.Pattern) -> Iterator[tuple[str, bytes]]:
    """Name and content of the files in an archive whose name matches ``wanted``."""
    if content[:2] == b"\x1f\x8b":
        with gzip.open(io.BytesIO(content)) as whole:
            while whole.read(1 << 20):
                pass
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as archive:
            for member in archive:
                if member.isfile() and wanted.search(member.name):
                    yield member.name, archive.extractfile(member).read()
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if damaged := archive.testzip():
            raise zipfile.BadZipFile(f"damaged member {damaged}")
        for member in archive.infolist():
            if not member.is_dir() and wanted.search(member.filename):
                yield member.filename, archive.read(member)


def archive_members(archives: DataFrame, wanted: str) -> DataFrame:
    """``path``, ``member``, ``content`` and ``error`` for each member whose name matches the pattern ``wanted``.

    An archive that can't be read to its end gives one row with an error and no member.
    """
    schema = pa.schema([("path", pa.string()), ("member", pa.string()), ("content", pa.binary()), ("error", pa.string())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(wanted)
        row = lambda *values: pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    for member, data in read_members(content.as_py(), pattern):
                        yield row(path.as_py(), member, data, None)
                except UNREADABLE as error:
                    yield row(path.as_py(), None, None, f"{type(error).__name__}: {error}")

    return archives.where("content is not null").select("path", "content").mapInArrow(unpack, "path string, member string, content binary, error string")


def explode_archives(files: DataFrame, suffix: str = ".zip") -> DataFrame:
    """One row per member of each archive, and one row per other file passing through as itself.

    target_path is the archive's folder plus the member's inner path. An archive that can't be read gives one failed row.
    """
    is_archive = F.lower("path").endswith(suffix)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    members = archive_members(files.where(is_archive), "").select(
        F.col("path").alias("source_path"), F.col("member").alias("member_path"),
        F.when(F.col("member").isNotNull(), F.concat(folder, F.lit("/"), "member")).alias("target_path"),
        F.octet_length("content").cast("long").alias("member_length"), F.col("content").alias("data"),
        F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"),
    )
    plain = files.where(~is_archive & F.col("content").isNotNull()).select(
        F.col("path").alias("source_path"), F.lit(None).cast("string").alias("member_path"),
        F.col("path").alias("target_path"), F.octet_length("content").cast("long").alias("member_length"),
        F.col("content").alias("data"), F.lit("ok").alias("status"),
    )
    return members.unionByName(plain)


def csv_records(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", errors="replace", newline=""))


def clean_header(names: list[str]) -> tuple[list[int], list[str]]:
    """Positions and clean, unique names of the columns that have a name."""
    named = [(i, clean) for i, name in enumerate(names) if (clean := sanitize_name(name, lowercase=False))]
    return [i for i, _ in named], unique_names(name for _, name in named)


@F.arrow_udf(T.ArrayType(T.StringType()))
def csv_columns(contents: pa.Array) -> pa.Array:
    """The clean column names of each CSV file; null for an empty file."""
    headers = (next(csv_records(c.as_py() or b""), None) for c in contents)
    return pa.array([clean_header(h)[1] if h else None for h in headers], pa.list_(pa.string()))


def csv_table_rows(members: DataFrame) -> DataFrame:
    """``path``, ``member``, ``row_index`` (from 0) and ``values`` (column to text) of every row of CSV members.

    Columns without a name are left out; a row that ends early has nulls.
    """
    value = pa.map_(pa.string(), pa.string())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member, content in zip(batch["path"], batch["member"], batch["content"]):
                records = csv_records(content.as_py())
                places, names = clean_header(next(records, []))
                rows, done = [], 0

                def flush() -> pa.RecordBatch:
                    n = len(rows)
                    return pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()] * n), pa.array([member.as_py()] * n), pa.array(range(done, done + n), pa.int64()), pa.array(rows, value)],
                        names=["path", "member", "row_index", "values"],
                    )

                for record in records:
                    if record:
                        rows.append([(name, record[i] if i < len(record) else None) for i, name in zip(places, names)])
                    if len(rows) == ROWS_PER_BATCH:
                        yield flush()
                        done, rows = done + len(rows), []
                if rows:
                    yield flush()

    return members.select("path", "member", "content").mapInArrow(parse, "path string, member string, row_index bigint, values map<string,string>")
