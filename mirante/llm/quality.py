"""Quality rules for documents, run as a cascade that stops at the first rejection.

Each rule tests one or two measures of the text. On a sample of the documents,
every rule's running time and share of rejected documents are measured, and
the rules then run in the order of rejections per second, so that most bad
documents never reach the costly rules. The order changes the work only: a
document is kept if no rule rejects it.

Null texts count as empty, so that the rule on short texts rejects them.
Repeated rows get the same verdict each. Words are runs of characters other
than ASCII white space.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.spans import let
from mirante.session import stored
from mirante.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
NO_SYMBOLS = "[^#*$%&|<>]+"

#: The bits of a window's position in a text: up to 2^28 words.
POSITION = (1 << 28) - 1

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.3
MAX_DUPLICATE_LINES = 0.5
MAX_UPPER_CASE = 0.5
SAMPLE_ROWS = 2_000


class Rule(NamedTuple):
    """``rejects`` gets the columns of ``measures``, in their order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


class Estimate(NamedTuple):
    rule: Rule
    seconds: float
    rejected: float


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACES, "")).cast("bigint")


def n_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("bigint")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def n_lines(text: Column) -> Column:
    """Lines with a word."""
    return F.size(_worded_lines(text)).cast("bigint")


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_worded_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"))


def n_repeated_words(text: Column) -> Column:
    """Words that lie in a three-word window found more than once in the text.

    Windows are compared by 64-bit hashes. Sorting numbers made of a hash's
    upper bits and the window's position puts equal windows side by side; the
    few windows that have such a neighbour are then compared in full.
    """
    def windows(word: Column) -> Column:
        hashes = F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
        return F.slice(hashes, 1, F.size(word) - 2)

    def covered(window: Column) -> Column:
        keys = F.sort_array(F.transform(window, lambda h, i: h.bitwiseAND(~POSITION).bitwiseOR(i.cast("bigint"))))
        alike = let(
            keys,
            lambda key: F.transform(
                F.filter(F.transform(key, lambda k, j: F.when(k.bitwiseXOR(F.get(key, j + 1)).between(0, POSITION), j)), F.isnotnull),
                lambda j: F.array(F.get(key, j), F.get(key, j + 1)),
            ),
        )
        places = F.transform(F.array_distinct(F.flatten(alike)), lambda k: k.bitwiseAND(POSITION).cast("int"))
        hashes = F.sort_array(F.transform(places, lambda at: F.struct(F.get(window, at).alias("h"), at.alias("at"))))
        same = lambda found, i, j: F.get(found, i)["h"] == F.get(found, j)["h"]
        repeated = let(hashes, lambda found: F.filter(found, lambda w, j: same(found, j, j - 1) | same(found, j, j + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    count = let(words(text), lambda word: F.when(F.size(word) < 4, 0).otherwise(let(windows(word), covered)))
    return count.cast("bigint")


def n_upper_case(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("bigint")


MEASURES = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_lines": n_lines,
    "n_dup_lines": n_duplicate_lines,
    "n_repeat_words": n_repeated_words,
    "n_upper_case": n_upper_case,
}
RULES = (
    Rule("short", ("n_words",), lambda n: n < MIN_WORDS),
    Rule("repetitive", ("n_repeat_words", "n_words"), lambda repeated, n: repeated > MAX_REPEATED_WORDS * n),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, n: symbols > MAX_SYMBOLS_PER_WORD * n),
    Rule("duplicate_lines", ("n_dup_lines", "n_lines"), lambda copies, n: copies > MAX_DUPLICATE_LINES * n),
    Rule("upper_case", ("n_upper_case", "word_chars"), lambda upper, chars: upper > MAX_UPPER_CASE * chars),
)


def applied(rule: Rule, text: Column, known: tuple[str, ...] = ()) -> Column:
    """Whether ``rule`` rejects ``text``; measures in ``known`` are columns already."""
    return rule.rejects(*(F.col(m) if m in known else MEASURES[m](text) for m in rule.measures))


def estimate(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Estimate]:
    """Seconds and share of rejections of each rule on about ``sample_rows`` documents chosen at random."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = stored(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).sample(share, seed=11), "quality-sample")

    def run(rejects: Column) -> tuple[float, float]:
        begun = time.perf_counter()
        rejected = sample.agg(F.avg(rejects.cast("int"))).first()[0]
        return time.perf_counter() - begun, rejected or 0.0

    run(F.length("text") < 0)
    fixed = run(F.length("text") < 0)[0]
    timed = [(rule, *run(applied(rule, F.col("text")))) for rule in rules]
    return [Estimate(rule, max(seconds - fixed, 1e-3), rejected) for rule, seconds, rejected in timed]


def ordered(estimates: list[Estimate]) -> list[Rule]:
    """The rules by rejections per second, best first."""
    return [e.rule for e in sorted(estimates, key=lambda e: (-e.rejected / e.seconds, e.seconds))]


def rejected_by(text: Column, rules: list[Rule], known: tuple[str, ...] = ()) -> Column:
    """The first of ``rules`` to reject the text, or null; later rules are not evaluated."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(applied(rule, text, known), rule.name).otherwise(verdict)
    return verdict


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    rules = ordered(estimate(docs))
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", "text", *(MEASURES[m](text).alias(m) for m in shown))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MAX_REPEATED_WORDS * F.col("n_words"))
    passed = rejected_by(F.col("text"), rules, shown).isNull()
    return measured.select("doc_id", *shown, failed.alias("base_failed"), (~failed & passed).alias("kept"))
