"""SimHash fingerprints of word windows, and blocking keys for finding all fingerprints within a Hamming radius.

Each of a fingerprint's 56 bits is the majority vote of that bit across the window's word hashes. The 56 one-byte
counters are packed into eight longs, so a single addition updates seven counters at once.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import let

BITS = 56

_COUNTER_INDICES = range(8)
_BYTE_LSB_MASK = 0x01010101010101
# Prefix sums reset after this many words, well before the highest counter could overflow its long.
_SEGMENT_WORDS = 16_384


def fingerprint_of(words: Column) -> Column:
    """Return the SimHash fingerprint of an array of up to 127 words."""

    def add_votes(counters: Column, word: Column) -> Column:
        return F.array(
            *(
                counters[i] + _extract_bit_votes(F.xxhash64(word), i)
                for i in _COUNTER_INDICES
            )
        )

    def to_fingerprint(counters: Column) -> Column:
        return _majority_bits([counters[i] for i in _COUNTER_INDICES], F.size(words))

    return F.aggregate(words, _zero_counters(), add_votes, to_fingerprint)


def compute_window_fingerprints(
    texts: DataFrame, key: str, words: Column, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Return ``start``, ``size`` and ``fingerprint`` for each text's sliding windows, one every ``stride`` words.

    ``stride`` must be a power of two, and each size a multiple of it. A window's counters are the difference of
    two prefix sums, so its cost is independent of its size. No shuffle is needed if ``texts`` is already
    partitioned by ``key``.
    """
    segments = texts.select(
        key,
        F.posexplode(_chunk_words(words, _SEGMENT_WORDS, max(sizes))).alias(
            "segment", "words"
        ),
    )
    steps = (
        segments.select(
            key,
            "segment",
            F.posexplode(_chunk_words(F.col("words"), stride, 0)).alias(
                "step", "words"
            ),
        )
        .filter(F.size("words") == stride)
        .withColumns(
            {f"hash_{pos}": F.xxhash64(F.col("words")[pos]) for pos in range(stride)}
        )
    )

    window_spec = Window.partitionBy(key, "segment").orderBy("step")
    cumulative_spec = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    votes = (
        reduce(
            operator.add,
            (_extract_bit_votes(F.col(f"hash_{pos}"), i) for pos in range(stride)),
        )
        for i in _COUNTER_INDICES
    )
    end_sums = F.array(*(F.sum(vote).over(cumulative_spec) for vote in votes))
    prefix_sums = steps.select(key, "segment", "step", end_sums.alias("after"))

    def get_start_sums(size: int) -> Column:
        start_sums = F.coalesce(
            F.lag("after", size // stride).over(window_spec), _zero_counters()
        )
        return F.struct(F.lit(size).alias("size"), start_sums.alias("before"))

    with_start_sums = prefix_sums.withColumn(
        "openings", F.array(*map(get_start_sums, sizes))
    )
    windows = with_start_sums.select(
        key, "segment", "step", "after", F.inline_outer("openings")
    )
    start = (F.col("step") + 1) * stride - F.col("size")
    counters = [F.get("after", i) - F.get("before", i) for i in _COUNTER_INDICES]
    return windows.filter(start.between(0, _SEGMENT_WORDS - 1)).select(
        key,
        (F.col("segment") * _SEGMENT_WORDS + start).alias("start"),
        "size",
        _majority_bits(counters, F.col("size")).alias("fingerprint"),
    )


def block_keys(fingerprint: Column, size: Column, radius: int) -> Column:
    """Return a key for each of ``radius`` + 1 bit blocks. Same-size windows within the radius share at least one."""
    boundaries = [BITS * block // (radius + 1) for block in range(radius + 2)]
    max_block_bits = -(-BITS // (radius + 1))
    keys = (
        F.shiftleft((size * (radius + 1) + block).cast("bigint"), max_block_bits)
        + F.shiftright(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
        for block, (low, high) in enumerate(zip(boundaries, boundaries[1:]))
    )
    return F.array(*keys)


def _zero_counters() -> Column:
    return F.array_repeat(F.lit(0).cast("bigint"), len(_COUNTER_INDICES))


def _extract_bit_votes(word_hash: Column, counter_index: int) -> Column:
    return F.shiftright(word_hash, counter_index).bitwiseAND(_BYTE_LSB_MASK)


def _majority_bits(counters: Sequence[Column], word_count: Column) -> Column:
    """Return the majority bits. Adding ``127 - word_count // 2`` sets a byte's top bit only for a strict majority."""
    bias = (127 - F.shiftright(word_count, 1)) * _BYTE_LSB_MASK
    bits = (
        F.shiftright(counters[i] + bias, 7 - i).bitwiseAND(_BYTE_LSB_MASK << i)
        for i in _COUNTER_INDICES
    )
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _chunk_words(words: Column, chunk_size: int, overlap: int) -> Column:
    def slice_chunks(word_array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_array), F.lit(1)), F.lit(chunk_size)
        )
        return F.transform(
            starts, lambda start: F.slice(word_array, start, chunk_size + overlap)
        )

    return let(words, slice_chunks)
