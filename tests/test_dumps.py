"""INSERT extraction: hand cases, a generated round trip, and a dump file built here (made-up rows)."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirante.sources.dumps import insert_rows, insert_statements, parse_insert, split_tuples, stored_statements


def test_hand_cases():
    t, rows, err = parse_insert("INSERT INTO public.p (a, b, c) VALUES (1, 'x, y', NULL), (2, 'it''s \\'q\\'', f(1, 2));")
    assert (t, err) == ("p", None)
    assert rows == [{"a": "1", "b": "x, y", "c": None}, {"a": "2", "b": "it's 'q'", "c": "f(1, 2)"}]
    assert parse_insert("INSERT INTO t VALUES (1)")[2] == "no column list"
    assert parse_insert("INSERT INTO t (a) VALUES ('x)")[2] == "unbalanced quotes"
    assert parse_insert("INSERT INTO t (a, b) VALUES (1)")[2] == "value count differs from column count"
    assert parse_insert("INSERT INTO t (a) VALUES ('a|b;c')")[1] == [{"a": "a|b;c"}]


def _render(v):
    if v is None:
        return "NULL"
    return "'" + v.replace("\\", "\\\\").replace("'", "''") + "'"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)),
                         min_size=3, max_size=3), min_size=1, max_size=4))
def test_round_trip(tuples):
    text = ", ".join("(" + ", ".join(_render(v) for v in t) + ")" for t in tuples)
    assert split_tuples(text) == tuples


def test_file_framing(spark):
    dump = "\n".join([
        "-- header comment", "SET client_encoding = 'UTF8';", "/* block */",
        "INSERT INTO public.a (id, nome) VALUES (1, 'x');",
        "INSERT INTO public.a (id,", "   nome) VALUES (2, 'y')",
        "INSERT INTO b (k) VALUES ('p'), ('q');", "CREATE TABLE z (id int);",
        "INSERT INTO c VALUES (1);", "", "INSERT INTO d (k) VALUES ('open",
    ]).encode()
    files = spark.createDataFrame([("gs://b/x.sql", dt.datetime(2024, 1, 1), len(dump), bytearray(dump))],
                                  "path string, modification_time timestamp, length long, content binary")
    rows, rejected = insert_rows(files)
    got = sorted((r.statement_index, r.tuple_index, r.table_name, dict(r.row_values)) for r in rows.collect())
    assert got == [(0, 0, "a", {"id": "1", "nome": "x"}), (1, 0, "a", {"id": "2", "nome": "y"}),
                   (2, 0, "b", {"k": "p"}), (2, 1, "b", {"k": "q"})]
    assert sorted((r.statement_index, r.reason) for r in rejected.collect()) == [
        (3, "no column list"), (4, "unbalanced quotes")]


def test_a_stored_dump_is_read_in_ranges(spark, tmp_path):
    """Made-up dumps, cut at many offsets by small ranges, give the statements that the whole files give."""
    rng = random.Random(3)
    word = lambda: rng.choice(["INSERT INTO ", "insert into", "x;", "it''s", "é", "(1,\n2)", "\r\n", "--", " \n "])
    starts = ["INSERT INTO", "  INSERT INTO", "insert into"]
    ends = [";\n", ";\r\n", "\n", "; -- more\n# note\n"]
    bodies = ["".join(f"{rng.choice(starts)} t (a) VALUES ('{i}{word()}{word()}'){rng.choice(ends)}" for i in range(800)) for _ in range(2)]
    dumps = {"a.sql": bodies[0].encode(), "b.sql": b"-- header\n" + bodies[1].encode("latin-1"), "c.sql": b"", "d.sql": b"SELECT 1;\n"}
    for name, content in dumps.items():
        (tmp_path / name).write_bytes(content)
    files = spark.read.format("binaryFile").load(str(tmp_path)).select(F.element_at(F.split("path", "/"), -1).alias("path"), "content")
    whole = {tuple(r) for r in insert_statements(files.where("path <> 'b.sql'")).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        read = stored_statements(spark, str(tmp_path)).withColumn("path", F.element_at(F.split("path", "/"), -1))
        assert {tuple(r) for r in read.where("path <> 'b.sql'").collect()} == whole and len(whole) >= 800
        # Latin-1 is told from UTF-8 by each range, which may differ for characters but not for statements.
        assert read.where("path = 'b.sql'").count() == insert_statements(spark.createDataFrame([("b", dumps["b.sql"])], "path string, content binary")).count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
