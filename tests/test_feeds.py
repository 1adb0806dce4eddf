"""File feeds on small files built here (made-up contents for the test)."""

import datetime as dt
import io
import os
import random
import zipfile

from mirante.operators.conform import sanitize_name, sanitize_names
from mirante.sinks.files import place_below, write_files
from mirante.sources.archives import explode_archives

SCHEMA = "path string, modification_time timestamp, length long, content binary"


def _files(spark, items, when=dt.datetime(2024, 5, 6, 12, 0, tzinfo=dt.timezone.utc)):
    return spark.createDataFrame([(p, when, len(c), bytearray(c)) for p, c in items], SCHEMA)


def test_names():
    assert sanitize_name("Ação (R$)") == "acao__r"
    assert sanitize_name("2024") == "_2024"
    assert sanitize_name("a_______b___") == "a__b"
    assert sanitize_name("???") is None
    assert sanitize_names(["a b", "a-b", "a_b_1"]) == ["a_b", "a_b_1", "a_b_1_1"]


def test_archives(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("dir/", "")
        z.writestr("dir/a.xml", "<xml/>")
    files = _files(spark, [("gs://b/f/e.zip", buf.getvalue()), ("gs://b/f/bad.zip", b"PK\x03\x04broken"),
                           ("gs://b/f/t.txt", b"hello")])
    got = sorted(tuple(r) for r in explode_archives(files).drop("data").collect())
    assert got == [("gs://b/f/bad.zip", None, None, None, "failed"),
                   ("gs://b/f/e.zip", "dir/a.xml", "gs://b/f/dir/a.xml", 6, "ok"),
                   ("gs://b/f/t.txt", None, "gs://b/f/t.txt", 5, "ok")]


def test_rows_become_files(spark, tmp_path):
    """Made-up rows: files lie at their paths, also after a second run; nothing is replaced or leaves the folder."""
    rows = spark.createDataFrame(
        [(1, "gs://b/d/a.txt", b"one"), (2, "gs://b/e.txt", b""), (3, "gs://b/../../out.txt", b"x"), (4, None, None), (5, "gs://b/old.txt", b"new"), (6, "gs://b/d/a.txt", b"one")],
        "id int, target_path string, data binary")
    (tmp_path / "b").mkdir()
    (tmp_path / "b/old.txt").write_bytes(b"old")
    for root in (str(tmp_path), f"file:{tmp_path}"):
        done = {r.id: (r.file and r.file.removeprefix(str(tmp_path)), r.error) for r in write_files(rows, root).collect()}
        assert done == {1: ("/b/d/a.txt", None), 2: ("/b/e.txt", None), 3: (None, "path leads out of the folder"), 4: (None, None),
                        5: (None, "another file has this path"), 6: ("/b/d/a.txt", None)}
    found = {str(f.relative_to(tmp_path)): f.read_bytes() for f in tmp_path.rglob("*") if f.is_file() and f.suffix != ".crc"}
    assert found == {"b/d/a.txt": b"one", "b/e.txt": b"", "b/old.txt": b"old"}
    assert place_below("/r", "") is None and place_below("/r", "a/") is None and place_below("/r", "/etc/x") == "/r/etc/x"


def test_partition_by_file_date(spark):
    import pytest

    from mirante.sinks.staging import MissingFileDateError, partition_by_file_date

    df = spark.createDataFrame([("gs://b/posicao_estoque_20240517.csv",), ("gs://b/carga_2024-02-29.csv",)], "_source_file string")
    got = sorted(tuple(r)[1:] for r in partition_by_file_date(df).collect())
    assert got == [("2024", "02", "2024-02-29"), ("2024", "05", "2024-05-17")]
    month = partition_by_file_date(df, level="month", override="2023-01-15").collect()
    assert {tuple(r)[1:] for r in month} == {("2023", "01")}
    bad = spark.createDataFrame([("gs://b/none.csv",)], "_source_file string")
    with pytest.raises(MissingFileDateError):
        partition_by_file_date(bad)
