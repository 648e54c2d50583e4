"""Word and n-gram hashing on executors. Texts are UTF-8 bytes, which split on ASCII whitespace only."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

# The odd multipliers of the SplitMix64 generator's output function.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow text column to a list of bytes, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a signed 64-bit hash of each word n-gram. Requires at least ``n`` word hashes."""
    ngram_count = len(word_hashes) - n + 1
    ngram_hashes = word_hashes[:ngram_count].copy()
    for offset in range(1, n):
        ngram_hashes *= _MULTIPLIERS[0]
        ngram_hashes += word_hashes[offset : offset + ngram_count]
    ngram_hashes ^= ngram_hashes >> np.uint64(31)
    ngram_hashes *= _MULTIPLIERS[1]
    return ngram_hashes.view(np.int64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_list_array(arrays: Sequence[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )
