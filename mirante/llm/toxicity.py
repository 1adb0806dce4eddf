"""Toxicity by a chain of linear classifiers over words.

The categories are predicted one after the other: each category's logistic
model sees the words of a text and the probabilities of the categories before
it. While training, those probabilities come from models that did not see the
row (out-of-fold predictions), so a later model learns how far it can trust
them on new texts.

Models are trained on at most ``MAX_TRAIN_ROWS`` labelled documents, chosen by
a hash of their id. Words are hashed to ``BUCKETS`` features; the model is sent
to the workers as its non-zero weights. A category's cut-off is the one with
the best F1 score on the out-of-fold predictions.

Null and empty texts have no words and get the probability of such a text.
Labelled rows with a null label or id are not used for training; repeated rows
get equal results. A category with fewer than ``FOLDS`` examples on either
side gets its share of examples as probability, and is never predicted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.batches import balanced
from mirante.llm.shingles import BYTE_CODES, SPACE, word_hashes
from mirante.sources.tables import read_table

MAX_TRAIN_ROWS = 6_000
BUCKETS = 1 << 20
MIN_DOCUMENTS = 5
FOLDS = 3
STEPS = 60
L1 = 2e-4

#: ASCII characters other than letters and digits part words, and runs of them (spaces apart)
#: are features as well; capitals count as small letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BETWEEN_SIGNS = ~BETWEEN | SPACE
CODES = BYTE_CODES.copy()
CODES[65:91] = BYTE_CODES[97:123]


class Features(NamedTuple):
    """The distinct word buckets of each text, in one array cut at ``at``."""

    buckets: np.ndarray
    at: np.ndarray

    def rows(self, chosen: np.ndarray) -> Features:
        parts = [self.buckets[self.at[i] : self.at[i + 1]] for i in chosen]
        return Features(np.concatenate([self.buckets[:0], *parts]), np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64))))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's words."""
        running = np.concatenate(([0.0], np.cumsum(weights[self.buckets], dtype=np.float64)))
        return running[self.at[1:]] - running[self.at[:-1]]


class Link(NamedTuple):
    """One category's model: weights of words and of the earlier categories' log-odds."""

    category: str
    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    cut: float


def word_features(texts: pa.Array) -> Features:
    n, keys = len(texts), []
    for between in (BETWEEN, BETWEEN_SIGNS):
        hashes, at = word_hashes(texts, between, CODES)
        keys.append(np.repeat(np.arange(n, dtype=np.int64), np.diff(at)) * BUCKETS + (hashes >> np.uint64(44)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return Features(keys % BUCKETS, np.searchsorted(keys, np.arange(n + 1, dtype=np.int64) * BUCKETS))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(words: Features, earlier: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights of words and of earlier log-odds, and the bias, of one logistic model.

    Words are scaled by how differently they occur on both sides, so that
    telling words move first; a penalty on absolute weights removes the others.
    """
    row = np.repeat(np.arange(len(label)), np.diff(words.at))
    seen = np.bincount(words.buckets, minlength=BUCKETS)
    inside = np.bincount(words.buckets, weights=label[row], minlength=BUCKETS)
    ratio = np.log((inside + 0.5) / (label.sum() + 1)) - np.log((seen - inside + 0.5) / ((1 - label).sum() + 1))
    ratio[seen < MIN_DOCUMENTS] = 0
    used = ratio[words.buckets] != 0
    words = Features(words.buckets[used], np.concatenate(([0], np.cumsum(used)))[words.at])
    row = row[used]
    weights, before = np.zeros(BUCKETS), np.zeros(earlier.shape[1])
    bias = float(np.log((label.sum() + 1) / ((1 - label).sum() + 1)))
    history, history_before, history_bias = np.full(BUCKETS, 1e-8), np.full(earlier.shape[1], 1e-8), 1e-8
    for _ in range(STEPS):
        error = (sigmoid(words.total(weights * ratio) + earlier @ before + bias) - label) / len(label)
        slope = np.bincount(words.buckets, weights=error[row], minlength=BUCKETS) * ratio
        history += slope**2
        pace = 0.3 / np.sqrt(history)
        weights -= pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * L1, 0)
        slope = earlier.T @ error
        history_before += slope**2
        before -= 0.1 * slope / np.sqrt(history_before)
        history_bias += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(history_bias)
    return weights * ratio, before, bias


def best_cut(probability: np.ndarray, label: np.ndarray) -> float:
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(label[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(label) + 1) + label.sum())))
    following = probability[order[best + 1]] if best + 1 < len(label) else 0.0
    return float((probability[order[best]] + following) / 2)


def train(words: Features, labels: dict[str, np.ndarray]) -> list[Link]:
    """The chain for the categories of ``labels`` (0 or 1 for each text), in their order."""
    n = len(words.at) - 1
    fold, earlier, chain = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for category, label in labels.items():
        label, found = label.astype(float), np.zeros(n)
        if min(label.sum(), n - label.sum()) < FOLDS:
            share = (label.sum() + 0.5) / (n + 1)
            chain.append(Link(category, np.zeros(0, np.int64), np.zeros(0), np.zeros(len(chain)), float(np.log(share / (1 - share))), 2.0))
            earlier = np.column_stack([earlier, np.full(n, chain[-1].bias)])
            continue
        for k in range(FOLDS):
            rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            weights, before, bias = fit(words.rows(rest), earlier[rest], label[rest])
            found[own] = words.rows(own).total(weights) + earlier[own] @ before + bias
        weights, before, bias = fit(words, earlier, label)
        buckets = np.flatnonzero(weights)
        chain.append(Link(category, buckets, weights[buckets], before, bias, best_cut(sigmoid(found), label)))
        earlier = np.column_stack([earlier, np.clip(found, -30, 30)])
    return chain


def predict(chain: list[Link], words: Features) -> np.ndarray:
    """The probability of each category (column) for each text (row)."""
    odds = np.zeros((len(words.at) - 1, 0))
    for link in chain:
        weights = np.zeros(BUCKETS)
        weights[link.buckets] = link.weights
        odds = np.column_stack([odds, np.clip(words.total(weights) + odds @ link.earlier + link.bias, -30, 30)])
    return sigmoid(odds)


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], doc_id: str, text: str, max_rows: int) -> tuple[Features, dict[str, np.ndarray]]:
    """Word features and labels of at most ``max_rows`` labelled documents."""
    chosen = (
        labels.select(F.col(doc_id).alias("id"), *(F.col(c).cast("int").alias(f"label_{i}") for i, c in enumerate(categories)))
        .dropna()
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        found = [word_features(part) for part in balanced(texts)]
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(f.at) for f in found)])
        values = np.concatenate([np.zeros(0, np.int64), *(f.buckets for f in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(values))

    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("id", buckets(F.col("text")).alias("words"), *(f"label_{i}" for i in range(len(categories)))).toArrow().sort_by("id").combine_chunks()
    lists = rows["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, np.int64)
    words = Features(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.concatenate(([0], np.cumsum(sizes))).astype(np.int64))
    return words, {c: rows[f"label_{i}"].to_numpy() for i, c in enumerate(categories)}


def probabilities(text: Column, chain: list[Link]) -> Column:
    """An array with the probability of each category of the chain."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = np.concatenate([np.zeros((0, len(chain))), *(predict(chain, word_features(part)) for part in balanced(texts))])
        offsets = np.arange(len(found) + 1, dtype=np.int32) * len(chain)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))

    return score(text)


def classify(docs: DataFrame, chain: list[Link], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, and for each category its probability ``p_<category>`` and verdict ``is_<category>``."""
    scored = docs.select(F.col(doc_id).alias("doc_id"), probabilities(F.col(text), chain).alias("p"))
    return scored.select(
        "doc_id",
        *(F.col("p")[i].alias(f"p_{link.category}") for i, link in enumerate(chain)),
        *((F.col("p")[i] > link.cut).alias(f"is_{link.category}") for i, link in enumerate(chain)),
    )


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk and toxicity of every document; junk comes first in the chain, as abuse is told apart more easily with it."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    words, marked = labelled_sample(docs, labels, ["junk", "toxic"], "doc_id", "text", MAX_TRAIN_ROWS)
    return classify(docs, train(words, marked))
