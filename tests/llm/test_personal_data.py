"""Identifiers are compared with plain regular expressions in Python; disclosing terms with a small corpus.

All addresses, numbers and names here are made up for the tests.
"""

import hashlib
import random
import re

from pyspark.sql import functions as F

from mirante.llm.pii import KINDS, personal_data_job, personal_spans, sanitise
from mirante.sources.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    text, out = text or "", []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


ODD = [
    None, "", "é😀 ana@b.example.com", "a@b.c_d@e.f %x@y.z", "a@b@c.d..e", "300.1.2.3.4 1.2.3.4.5.6.7.8 001.02.3.255",
    "4111 1111 1111 1111", "14111111111111111 4111-1111-1111-1111-5", "4111  1111 4111111111111111", "1 4111111111111111",
    "+1 (555) 010-9999, +12, +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "++5511999990000+5511999990001", "9" * 50_000, "a" * 50_000 + "@", "a@" + "b." * 30_000,
    "1.2.3.4\n+1.2.3.4.5.6.7.8 x@y.zz", "4111111111111111 " * 300,
]


def test_identifiers_equal_plain_patterns(spark):
    rows = [(i, t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) for r in personal_spans(docs).collect()}
    assert found == {i: plain_spans(t) for i, t in rows}


def test_job_equals_plain_patterns_on_documents(spark, tables_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, tables_dir, "documents").collect()}
    rows = personal_data_job(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert r.spans.startswith(plain)
        assert r.n_email == plain.count("email:") and r.n_card == plain.count("card:")


def test_terms_found_with_one_person_only_are_removed(spark):
    person = "ana@clinic.example.com"
    texts = [
        f"the mayor wrote to {person} about water", f"a letter from {person} the mayor of the town", "water in the town and about the letter",
    ] + [f"the town has water and a letter about day {i}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_spans(docs).withColumnRenamed("doc_id", "id").join(docs, F.col("id") == F.col("doc_id")).select(
        "doc_id", "terms", sanitise(F.col("text"), F.col("base"), F.col("terms")).alias("clean")).collect()}
    assert [s.match for s in rows[0].terms] == ["mayor"]
    assert rows[0].clean == "the  wrote to [email] about water"
    assert rows[2].terms == [] and rows[2].clean == texts[2]


def test_names_far_from_the_identifier_and_without_it_are_removed(spark):
    # Letters, names and addresses are made up for the test.
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choices([f"w{c}{d}rd" for c in "abcdefgh" for d in "aeiouy"], k=60))
    signed = "\n" + "With the kindest regards from our office in the old town hall, second floor\n" + "quill@town.example.com" + "\n" + "Open on weekdays from nine to noon and on request at other times"
    texts = [f"Dear Marblewick, {filler()}{signed}" for _ in range(3)] + [f"{filler()} Marblewick, {filler()}", f"Marblewicks {filler()}"]
    texts += [filler() for _ in range(200)]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id or 0: [(s.match, s.start) for s in r.terms if s.match.startswith("Marble")] for r in personal_spans(docs).collect()}
    assert rows == {i: [("Marblewick", t.index("Marblewick"))] if i < 4 else [] for i, t in enumerate(texts)}


def test_near_copies_are_no_evidence(spark):
    # Made up for the test: one text in ten versions, each with another word changed far from the address.
    words = [f"{a}{b}word" for a in "abcdefghij" for b in "aeiouy"]
    versions = [" ".join([*words[:i], "changed", *words[i + 1 :]]) + " " + "- " * 40 + "ana@clinic.example.com" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(versions + [f"other text {i}" for i in range(200)])), "doc_id long, text string")
    assert all(r.terms == [] for r in personal_spans(docs).collect())


def test_copies_are_no_evidence(spark):
    docs = spark.createDataFrame([(i, "unusual surroundings of ana@clinic.example.com here") for i in range(20)] + [(99, "x")], "doc_id long, text string")
    assert all(r.terms == [] for r in personal_spans(docs).collect())


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "ana@b.example.com", "x", 2)], "doc_id long, text string, base string, term int")
    assert personal_spans(docs).columns == ["doc_id", "base", "terms"]
    assert personal_spans(docs.limit(0)).count() == 0
