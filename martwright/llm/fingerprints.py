"""Homomorphic document fingerprints that support incremental updates.

Each paragraph is hashed to a high-dimensional vector, and a document's fingerprint is the element-wise sum of its
paragraph vectors modulo 2**16 (the lattice hash of Bellare and Micciancio, 1997). Documents with the same multiset
of paragraphs have the same fingerprint, regardless of order. An edit adds the vectors of inserted paragraphs and
subtracts those of removed ones.

A paragraph is a non-blank line with surrounding whitespace stripped. Vector elements are signed bytes, so the sum
rarely overflows and also serves as a random projection for estimating the overlap between two documents.
Only hashing runs in Python; fingerprints are added and compared with native Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import let
from martwright.llm.words import as_bytes, to_list_array

FINGERPRINT_DIM = 256

_MODULUS = 2**16
_PARAGRAPH_BATCH_SIZE = 4096


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``: an array of 256 smallints, all zero for null, empty or blank text."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    @F.arrow_udf("array<smallint>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [
                _sum_paragraph_vectors(_split_paragraphs(text))
                for text in as_bytes(texts)
            ],
            np.int16,
        )

    return fingerprint_udf(text)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    offset = _MODULUS // 2
    return F.zip_with(
        left,
        right,
        lambda a, b: (F.pmod(a + offset + b, _MODULUS) - offset).cast("smallint"),
    )


def update_fingerprint(current: Column, removed: Column, inserted: Column) -> Column:
    """Update a fingerprint by replacing the paragraphs of the ``removed`` text with those of ``inserted``.

    The rest of the document is not needed, and paragraphs common to both texts are not hashed.
    """

    def compute_delta(old_text: bytes, new_text: bytes) -> np.ndarray:
        old = Counter(_split_paragraphs(old_text))
        new = Counter(_split_paragraphs(new_text))
        return _sum_paragraph_vectors(
            [*(new - old).elements()]
        ) - _sum_paragraph_vectors([*(old - new).elements()])

    @F.arrow_udf("array<smallint>")
    def delta_udf(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return to_list_array(
            [*map(compute_delta, as_bytes(old_texts), as_bytes(new_texts))], np.int16
        )

    return merge_fingerprints(current, delta_udf(removed, inserted))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of the underlying paragraph counts, with an error of about 0.06.

    Returns exactly 1 for equal fingerprints and 0 between an empty and a non-empty text. A paragraph repeated
    over 256 times causes overflow, which degrades the estimate but does not affect equality.
    """

    def sum_elements(vector: Column) -> Column:
        return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)

    def compute_moments(vector: Column) -> Column:
        sum_squares = F.aggregate(
            vector, F.lit(0.0), lambda acc, x: acc + x.cast("int") * x
        )
        return F.struct(
            vector.alias("lanes"),
            sum_elements(vector).alias("sum"),
            sum_squares.alias("squares"),
        )

    def compute_correlation(pair: Column) -> Column:
        # Center the vectors: signed bytes have a mean of -0.5, which would make all long documents look similar.
        x, y = pair[0], pair[1]
        dot_product = sum_elements(
            F.zip_with(x["lanes"], y["lanes"], lambda a, b: a.cast("int") * b)
        )
        ss_x, ss_y = (
            stats["squares"] - stats["sum"] * stats["sum"] / FINGERPRINT_DIM
            for stats in (x, y)
        )
        estimate = F.try_divide(
            dot_product - x["sum"] * y["sum"] / FINGERPRINT_DIM, F.sqrt(ss_x * ss_y)
        )
        return F.when(x == y, 1.0).otherwise(
            F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        )

    return let(F.transform(F.array(left, right), compute_moments), compute_correlation)


def _split_paragraphs(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _sum_paragraph_vectors(paragraphs: list[bytes]) -> np.ndarray:
    total = np.zeros(FINGERPRINT_DIM, np.int16)
    for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        vectors = (
            hashlib.shake_128(text).digest(FINGERPRINT_DIM)
            for text in paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
        )
        total += (
            np.frombuffer(b"".join(vectors), np.int8)
            .reshape(-1, FINGERPRINT_DIM)
            .sum(axis=0, dtype=np.int16)
        )
    return total
