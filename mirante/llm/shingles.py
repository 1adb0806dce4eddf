"""Hashes of word shingles for whole Arrow text columns.

Words are runs of characters other than ASCII white space; a shingle is
``SIZE`` words in a row, and a text with fewer words has one shingle of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mirante.llm.batches import text_buffer

SIZE = 5
RANDOM = np.random.default_rng(17)
BYTE_CODES = RANDOM.integers(0, 1 << 63, 256, np.uint64)
PLACES = RANDOM.integers(0, 1 << 63, SIZE, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array, between: np.ndarray = SPACE, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text's words start and the last one's end.

    Sums of byte codes times powers of an odd base give every word's hash from
    two running totals; the base's inverse takes out the word's position.
    ``between`` says for each byte whether it parts words, ``codes`` what it adds.
    """
    data, bounds = text_buffer(texts)
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.cumprod(np.full(len(data) + 1, BASE, np.uint64))
    totals = np.concatenate(([np.uint64(0)], np.cumsum(codes[data] * powers[:-1], dtype=np.uint64)))
    inverses = np.cumprod(np.full(len(data) + 1, pow(BASE, -1, 1 << 64), np.uint64))
    return mixed((totals[ends] - totals[starts]) * inverses[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order, repeated ones included, and each text's bounds among them."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    padded = np.concatenate((words, np.zeros(SIZE, np.uint64)))
    rolled = sum(padded[k : k + len(words)] * PLACES[k] for k in range(SIZE)) if len(words) else words
    short = np.flatnonzero((counts > 0) & (counts < SIZE))
    for i in short:
        own = words[at[i] : at[i + 1]]
        rolled[at[i]] = (own * PLACES[: len(own)]).sum(dtype=np.uint64)
    n = np.where(counts >= SIZE, counts - SIZE + 1, np.minimum(counts, 1))
    keep = np.arange(len(words)) - np.repeat(at[:-1], counts) < np.repeat(n, counts)
    return mixed(rolled[keep]), np.concatenate(([0], np.cumsum(n)))
