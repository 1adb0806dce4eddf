"""Fixed patterns are compared with plain regular expressions; the models with held-out strings.

All secrets here are made up for the tests.
"""

import base64
import hashlib
import random
import re

from pyspark.sql import functions as F

from mirante.llm.secrets import KINDS, find_secrets, labelled_tokens, randomness, redact, secrets_job, train
from mirante.sources.tables import read_table

PLAIN = {
    "assign": r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def plain_spans(text):
    out = []
    for rank, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            if kind == "assign" and len(m[2]) >= 6 or kind == "access" and len(m[0]) >= 20 or kind == "hex" and len(m[0]) >= 24:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(out))


ODD = [
    None, "", "é😀 token = 'abcdef'", "secret: token: abcdefgh", "TOKEN==abcdefg ApiKey=\"x.y-z/1\"", "token=token=abcdefgh", "password : abc",
    "AKIA" + "A" * 15 + " AKIA" + "B" * 16, "AKIAKIA" + "Z9" * 20, "f" * 23 + " " + "0" * 24, "a" * 60_000, "token=" + "ab12" * 10, "secret_token: 'q1w2e3r4'",
]


def models(spark, tables_dir):
    return train(labelled_tokens(read_table(spark, tables_dir, "documents"), sample_docs=500))


def test_patterns_equal_plain_ones(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = find_secrets(docs, [0.0] * 66 * 66).collect()
    assert {r.doc_id: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in r.base) for r in rows} == {i: plain_spans(t) for i, t in enumerate(ODD)}


def test_job_equals_plain_patterns_on_documents(spark, tables_dir):
    texts = {r.doc_id: r.text for r in read_table(spark, tables_dir, "documents").collect()}
    rows = secrets_job(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(plain_spans(texts[r.doc_id]).encode()).hexdigest()


def test_models_tell_random_strings_from_identifiers(spark, tables_dir):
    rng = random.Random(5)
    keys = [base64.b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    words = {w for r in read_table(spark, tables_dir, "documents").collect() for w in re.findall(r"\b[a-z]{4,}\b", r.text)}
    words = sorted(words)
    names = ["_".join(rng.sample(words, 4)) for _ in range(300)]
    tokens = spark.createDataFrame([(k, True) for k in keys] + [(n, False) for n in names], "token string, secret boolean")
    scored = tokens.select("secret", (randomness(F.col("token"), models(spark, tables_dir)) > 0.5).alias("found")).collect()
    assert sum(r.found for r in scored if r.secret) >= 0.97 * 300
    assert sum(r.found for r in scored if not r.secret) <= 0.01 * 300


def test_random_key_is_redacted_and_prose_kept(spark, tables_dir):
    key = "q7Zk2LxV9bTnR4mWc8YpD3sHf6JgA1"
    docs = spark.createDataFrame([(1, f"use {key} now"), (2, "the representative_of_the_council spoke"), (3, None)], "doc_id long, text string")
    found = find_secrets(docs, models(spark, tables_dir)).join(docs, "doc_id")
    clean = {r.doc_id: r.clean for r in found.select("doc_id", redact(F.col("text"), F.col("base"), F.col("random")).alias("clean")).collect()}
    assert clean == {1: "use [SECRET] now", 2: "the representative_of_the_council spoke", 3: ""}


def test_empty_inputs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, base int")
    ratios = train(labelled_tokens(docs))
    assert ratios == [0.0] * 66 * 66 and find_secrets(docs, ratios).count() == 0


def test_held_out_keys_of_all_lengths(spark, tables_dir):
    """Keys in the alphabet of URLs are found whole, and names of files, settings and addresses left alone."""
    rng, ratios = random.Random(7), models(spark, tables_dir)
    keys = [(f"key {n}", base64.urlsafe_b64encode(rng.randbytes(n)).decode()[:n]) for n in (12, 16, 20, 43) for _ in range(200)]
    words = sorted({w for r in read_table(spark, tables_dir, "documents").limit(300).collect() for w in re.findall(r"\b[a-z]{4,}\b", r.text or "")})
    styles = ["{0}-{1}-{2}", "{0}_{1}_v2", "{0}/{1}/2024", "{0}-{1}-1984", "{3}{4}7", "2024-05-17-0001", "123e4567-e89b-12d3-a456-426614174000"]
    names = [("name", rng.choice(styles).format(*w, w[0].title(), w[1].title())) for w in (rng.sample(words, 3) for _ in range(800))]
    docs = spark.createDataFrame([(kind, f"here {text} stands") for kind, text in keys + names], "doc_id string, text string")
    whole = F.exists(F.concat("base", "random"), lambda s: s["end"] - s["start"] > F.element_at(F.split("doc_id", " "), -1).try_cast("int") - 4)
    shares = find_secrets(docs, ratios).groupBy("doc_id").agg(F.avg(F.coalesce(whole, F.lit(False)).cast("int")).alias("whole"), F.avg((F.size("random") > 0).cast("int")).alias("any"))
    found = {r.doc_id: r for r in shares.collect()}
    assert found["name"].any <= 0.005
    assert found["key 12"].whole >= 0.9 and found["key 16"].whole >= 0.97 and min(found["key 20"].whole, found["key 43"].whole) >= 0.99
