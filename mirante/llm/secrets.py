"""Secrets in text: assignments, access keys, hex strings, and strings that look random.

Fixed patterns find the common forms. Other keys are told from ordinary
identifiers by two first-order Markov models over characters, one of random
strings and one of ordinary identifiers: a token is a secret if the mean
log-likelihood ratio per character pair exceeds ``threshold``, and the sum over
all pairs ``EVIDENCE``, which asks more of each pair the shorter a token is.
Both models are counts of character pairs in labelled samples, so they are at
most 66 x 66 numbers whatever the sample's size.

Tokens from ``SHORT_TOKEN`` characters on are scored if they mix letters with
digits, or put a capital after a small letter; others from ``MIN_TOKEN`` on.
Numbers and UUIDs are ordinary identifiers.

Null texts count as empty; repeated rows give repeated results; ids may be null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.spans import apart, count_kind, describe, find_spans, let, no_spans, replace_spans
from mirante.sources.tables import read_table

KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = KEYWORDS + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = "^" + KEYWORDS + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
KINDS = ("assign", "access", "hex")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
TOKEN_CHARS = "A-Za-z0-9+/_-"
SHORT_TOKEN = 12
MIN_TOKEN = 20
ORDINARY = r"^(?:[0-9+/_-]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})$"
#: Documents, chosen by a hash of their id, whose tokens train the models.
SAMPLE_DOCS = 2_000
THRESHOLD = 0.5
EVIDENCE = 12.0


def secret_patterns(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then by kind as in ``KINDS``."""
    spans = F.concat(
        F.filter(find_spans(text, ASSIGN, "assign"), lambda s: s["match"].rlike(ASSIGNED_VALUE)),
        F.when(text.contains("AKIA"), find_spans(text, ACCESS, "access")).otherwise(no_spans()),
        find_spans(text, HEX, "hex"),
    )
    return in_order(spans)


def in_order(spans: Column) -> Column:
    """Sort spans by start, then by kind: the fixed kinds first, in their order."""
    rank = lambda s: F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(0)), F.lit(9))
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("at"), rank(s).alias("rank"), s.alias("span"))))
    return F.when(F.size(spans) < 2, spans).otherwise(F.transform(keyed, lambda k: k["span"]))


def labelled_tokens(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """A labelled sample (token, secret) from a corpus: values that the patterns find, and words.

    Random characters hidden in hex strings or assignments stand for secrets.
    As they may lack parts of the alphabet, base-64 digests of the words join them.
    """
    chosen = docs.select(F.col(doc_id).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "id", "left_semi")
    words = F.regexp_extract_all("text", F.lit(rf"(?<![{TOKEN_CHARS}])[A-Za-z_-]{{5,}}+(?![{TOKEN_CHARS}])"), F.lit(0))
    values = F.transform(
        F.filter(secret_patterns(F.col("text")), lambda s: s["kind"] != "access"),
        lambda s: F.regexp_extract(s["match"], rf"[{TOKEN_CHARS}]+$", 0),
    )
    digest = lambda w: F.translate(F.base64(F.unhex(F.sha2(w, 256))), "=", "")
    digests = F.transform(words, lambda w: F.when(F.length(w) % 2 == 0, digest(w)).otherwise(F.translate(digest(w), "+/", "-_")))
    return texts.select(
        F.explode(
            F.concat(
                F.transform(words, lambda w: F.struct(w.alias("token"), F.lit(False).alias("secret"))),
                F.transform(F.concat(values, digests), lambda v: F.struct(v.alias("token"), F.lit(True).alias("secret"))),
            )
        ).alias("sample")
    ).select("sample.*")


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character pair, row by row over ``ALPHABET``, with add-one smoothing.

    ``samples`` has a string ``token`` and a boolean ``secret``; rows with a null are left out.
    """
    pairs = (
        samples.where(F.length("token") >= 2)
        .select("secret", F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.col("token").substr(i, F.lit(2)))).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if(F.col("secret")).alias("random"), F.count_if(~F.col("secret")).alias("ordinary"))
        .where(F.col("pair").rlike(f"^[{TOKEN_CHARS}]{{2}}$"))
    )
    counts = {r.pair: (r.random, r.ordinary) for r in pairs.collect()}
    ratios = []
    for first in ALPHABET:
        row = [counts.get(first + second, (0, 0)) for second in ALPHABET]
        random, ordinary = (sum(c[k] for c in row) + len(ALPHABET) for k in (0, 1))
        ratios += [math.log((r + 1) / random) - math.log((o + 1) / ordinary) for r, o in row]
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a token over ``ALPHABET``: above 0 if it looks random."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    total = let(
        codes,
        lambda code: F.aggregate(
            F.sequence(F.lit(1), F.size(code) - 1),
            F.lit(0.0),
            lambda done, i: done + F.get(table, F.get(code, i - 1) * len(ALPHABET) + F.get(code, i)),
        ),
    )
    return total / (F.length(token) - 1)


def looks_random(token: Column, ratios: list[float], threshold: float) -> Column:
    pairs = F.length(token) - 1
    return ~token.rlike(ORDINARY) & let(randomness(token, ratios), lambda mean: (mean > threshold) & (mean * pairs > EVIDENCE))


def secret_spans(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """A struct of pattern matches as ``base`` and random-looking tokens as ``random`` (both spans)."""
    char = f"[{TOKEN_CHARS}]"
    mixed = f"(?={char}*?(?:[0-9][+/_-]*[A-Za-z]|[A-Za-z][+/_-]*[0-9]|[a-z][A-Z]))"
    token = rf"(?<!{char})(?:{char}{{{MIN_TOKEN},}}+|{mixed}{char}{{{SHORT_TOKEN},}}+)"
    text = F.coalesce(text, F.lit(""))
    return let(
        secret_patterns(text),
        lambda base: F.struct(
            base.alias("base"),
            F.filter(apart(find_spans(text, token, "random"), base), lambda s: looks_random(s["match"], ratios, threshold)).alias("random"),
        ),
    )


def find_secrets(docs: DataFrame, ratios: list[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the spans of its secrets, ``base`` and ``random``."""
    return docs.select(F.col(doc_id).alias("doc_id"), secret_spans(F.col(text), ratios).alias("found")).select("doc_id", "found.*")


def redact_all(text: Column, ratios: list[float]) -> Column:
    """``text`` with every secret in it replaced; null stays null."""
    return F.when(text.isNotNull(), let(secret_spans(text, ratios), lambda found: redact(text, found["base"], found["random"])))


def redact(text: Column, base: Column, random: Column) -> Column:
    """``text`` with every secret replaced by ``[SECRET]``."""
    return replace_spans(F.coalesce(text, F.lit("")), F.concat(base, random), lambda s: F.lit("[SECRET]"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_secrets(docs, train(labelled_tokens(docs)))
    return found.select(
        "doc_id",
        *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(describe(F.col("base")), 256).alias("base_sha256"),
        describe(in_order(F.concat("base", "random"))).alias("spans"),
    )
