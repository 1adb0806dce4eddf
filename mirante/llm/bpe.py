"""Byte-level BPE encoding and decoding that reuses chunks shared between documents.

A rolling hash over the bytes cuts texts into chunks where their content says
so, so that copies and shared passages give equal chunks wherever they stand.
A worker encodes each distinct chunk once and keeps its tokens. Tokens near a
chunk's ends depend on its neighbours, so every join is repaired: the text
around it is encoded again, widened on both sides until it ends at boundaries
that any encoding of the text has. These are single spaces between printable
ASCII characters: the split pattern always starts a new piece there, and merges
never cross pieces. Up to those boundaries both encodings agree exactly.

Null texts count as empty; null ids decode to an empty text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirante.llm.batches import balanced, text_buffer
from mirante.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: The pattern by which byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The rolling hash covers this many bytes; one position in 2^CHUNK_BITS ends a chunk.
WINDOW = 16
CHUNK_BITS = 10
#: Bytes of chunks that a worker keeps; beyond that it starts afresh.
MAX_KEPT_BYTES = 16 << 20

FIRST_BREAK = re.compile(rb"[!-~](?= [!-~])")
LAST_BREAK = re.compile(rb"(?s).*[!-~](?= [!-~])")
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def chunk_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions in ``data`` after which a chunk ends, by the hash of the last ``WINDOW`` bytes."""
    codes, factor, width = BYTE_CODES[data], 0x9E3779B1, 1
    while width < WINDOW:
        codes[width:] = codes[width:] + codes[:-width] * np.uint32(factor)
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    ends = np.flatnonzero(codes >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    starts = bounds[np.searchsorted(bounds, ends, side="left") - 1]
    return ends[ends - starts >= WINDOW]


class Codec:
    """Encodes and decodes under one tokenizer file, with the chunks that its worker has seen."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            rules = json.load(file)
        if rules["normalizer"] or rules["pre_tokenizer"]["type"] != "ByteLevel" or rules["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in rules["model"]["vocab"].items() if token not in special}
        self.bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = [b""] * (max(*ranks.values(), *special.values()) + 1)
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.pieces[i] = piece
        self.kept: dict[bytes, tuple[int, int, np.ndarray]] = {}
        self.kept_bytes = 0

    def plain(self, data: bytes) -> np.ndarray:
        return np.array(self.bpe.encode(data.decode(), allowed_special="all") if data else [], np.int32)

    def chunk(self, data: bytes) -> tuple[int, int, np.ndarray]:
        """Where the first and last certain boundaries of a chunk lie, and the tokens between them."""
        if (known := self.kept.get(data)) is None:
            first = FIRST_BREAK.search(data)
            known = (-1, -1, self.plain(b""))
            if first:
                a, b = first.end(), LAST_BREAK.match(data).end()
                known = (a, b, self.plain(data[a:b]))
            if self.kept_bytes > MAX_KEPT_BYTES:
                self.kept.clear()
                self.kept_bytes = 0
            self.kept[data] = known
            self.kept_bytes += len(data)
        return known

    def encode(self, data: bytes, ends: list[int]) -> np.ndarray:
        """Token ids of a text whose chunks end at ``ends``."""
        ids, join, start = [], [], 0
        for end in [*ends, len(data)]:
            part, start = data[start:end], end
            first, last, inner = self.chunk(part)
            if first < 0:
                join.append(part)
            else:
                ids += [self.plain(b"".join([*join, part[:first]])), inner]
                join = [part[last:]]
        return np.concatenate([*ids, self.plain(b"".join(join))])

    def encode_all(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        data, bounds = text_buffer(texts)
        ends, whole = chunk_ends(data, bounds), data.tobytes()
        at = np.searchsorted(ends, bounds, side="right")
        lengths, ids = [], []
        for i in range(len(texts)):
            a, b = int(bounds[i]), int(bounds[i + 1])
            found = self.encode(whole[a:b], (ends[at[i] : at[i + 1]] - a).tolist())
            lengths.append(len(found))
            ids.append(found)
        return ids, np.array(lengths)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=1)
def codec(tokenizer_file: str) -> Codec:
    """The worker's own codec, kept between tasks."""
    return Codec(tokenizer_file)


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of ``text`` as an array of int; special strings in the text become their special tokens."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for part in balanced(texts):
            found, sizes = codec(tokenizer_file).encode_all(part)
            ids += found
            lengths.append(sizes)
        offsets = np.cumsum(np.concatenate(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))

    return ids_of(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids, special tokens included."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        read = codec(tokenizer_file).decode
        return pa.array([read(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())

    return text_of(F.coalesce(ids, F.array().cast("array<int>")))


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the token ids of their texts as ``token_ids``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return docs.withColumn("token_ids", encode(F.col("text"), path))


def encoding_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = encoded_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_dir)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), path), 256).alias("decoded_sha256"),
    )
