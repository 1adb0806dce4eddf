"""Measures are compared with plain Python; the cascade with the unordered rules and with labelled documents."""

import re
from collections import Counter

from pyspark.sql import functions as F

from mirante.llm import quality
from mirante.sources.tables import read_table


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


ODD = [None, "", " \n\t", "a", "a a a", "a a a a", "a b c a b c", "x y z w", "é😀 # é😀\n\n# é😀\n", "l\nl\nl\r\nl\r", "a b\x0bc\x0cd " * 40, "w " * 30_000]


def test_measures_equal_plain_python(spark, tables_dir):
    texts = dict(enumerate(ODD)) | {100 + r.doc_id: r.text for r in read_table(spark, tables_dir, "documents").collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", quality.n_words(text), quality.word_chars(text), quality.n_symbols(text), quality.n_duplicate_lines(text), quality.n_repeated_words(text))
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == {i: measures(t) for i, t in texts.items()}


def test_cheap_selective_rules_come_first():
    rule = {n: quality.Rule(n, (), None) for n in "abc"}
    estimates = [quality.Estimate(rule["a"], 1.0, 0.2), quality.Estimate(rule["b"], 0.1, 0.1), quality.Estimate(rule["c"], 0.1, 0.0)]
    assert [r.name for r in quality.ordered(estimates)] == ["b", "a", "c"]


def test_order_does_not_change_the_verdict(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    estimates = quality.estimate(docs, sample_rows=300)
    assert {e.rule for e in estimates} == set(quality.RULES) and any(e.rejected > 0 for e in estimates)
    one, other = (quality.rejected_by(F.col("text"), rules).isNull() for rules in (quality.ordered(estimates), list(quality.RULES)))
    assert docs.where(one != other).count() == 0


def test_labelled_documents_are_told_apart(spark, tables_dir):
    verdicts = quality.quality_job(spark, tables_dir).join(read_table(spark, tables_dir, "labels"), "doc_id").where("n_words >= 50").collect()
    good, bad = ([r.kept for r in verdicts if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.02 * len(bad)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, rule int")
    assert len(quality.estimate(docs)) == len(quality.RULES)
