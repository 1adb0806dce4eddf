"""Token counts of whole texts under a tokenizer file, without building token lists.

An Arrow function takes texts in batches of about equal bytes, cuts them at
spaces and returns lengths only. Spaces and line ends are safe boundaries where
the tokenizer drops white space before merging: no token spans one. The
distinct pieces of a batch are encoded together, and a worker keeps the lengths
of up to ``MAX_PIECES`` pieces, since most words of a corpus recur.

Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.batches import balanced
from mirante.sources.tables import read_table

#: Pieces whose lengths a worker keeps; beyond that it starts afresh.
MAX_PIECES = 1_000_000
BATCH_BYTES = 1 << 20
TOKENIZER = "word_bpe_49k.json"
LIMIT = 2_048


def drops_spaces(tokenizer_file: str) -> bool:
    """Whether the tokenizer splits off white space before merging, so that texts may be cut there."""
    with open(tokenizer_file, encoding="utf-8") as file:
        steps = json.load(file).get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    return any(s.get("type") == "Split" and s.get("behavior") == "Removed" and "\\s" in s["pattern"].get("Regex", "") for s in steps)


class Counter:
    """Counts tokens of texts, remembering the pieces between spaces."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = drops_spaces(tokenizer_file)
        self.lengths: dict[str, int] = {}

    def encode(self, pieces: Iterable[str]) -> None:
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode_batch(batch)
                batch, size = [], 0
        self._encode_batch(batch)

    def _encode_batch(self, batch: list[str]) -> None:
        self.lengths.update(zip(batch, map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))))

    def count(self, texts: list[str]) -> Iterator[int]:
        pieces = [text.replace("\n", " ").split(" ") if self.cut else [text] for text in texts]
        if len(self.lengths) > MAX_PIECES:
            self.lengths.clear()
        self.encode(set().union(*pieces) - self.lengths.keys())
        for parts in pieces:
            yield sum(map(self.lengths.__getitem__, parts))


@lru_cache(maxsize=1)
def counter(tokenizer_file: str) -> Counter:
    """The worker's own counter, kept between tasks."""
    return Counter(tokenizer_file)


def n_tokens(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of ``text`` under a ``tokenizers`` file that every worker can read."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts: list[int] = []
        for part in balanced(texts):
            counts += counter(tokenizer_file).count(part.fill_null("").to_pylist())
        return pa.array(counts, pa.int64())

    return count(text)


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counted = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), n_tokens(F.col("text"), path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
