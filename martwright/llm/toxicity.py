"""Toxicity scoring using ordinal regression on bag-of-words features.

There is no built-in word list. Training selects the terms associated with toxic documents and then fits their weights.
Weights are non-negative, so benign terms cannot offset abusive ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import pack_rows, unpack_rows
from martwright.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from martwright.llm.training import sample_labelled_docs
from martwright.llm.words import as_bytes, hash_words, to_list_array
from martwright.sources.scratch import materialize_to_parquet

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Longer words also emit a prefix of this many bytes as a stem, so weights generalise to other forms of the word.
_STEM_BYTES = 6
# Critical value of the log-likelihood ratio test at p = 0.001.
_MIN_CHI_SQUARED = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes with their weights, and the ascending grades with the thresholds between them."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    split_worst_into: int = 1,
    max_examples: int = 30_000,
    max_terms: int = 2048,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model for the ``grade`` column of ``labels`` on at most ``max_examples`` labelled documents.

    Grades can be any small set of numbers, where the lowest means non-toxic. Only features for the top ``max_terms``
    terms are collected to the driver. With fewer than two distinct grades, the model scores every text as non-toxic.

    Binary labels have no severity scale. ``split_worst_into`` derives one by splitting the highest grade into that
    many quantile buckets, based on the frequency of the terms that an initial fit identified as toxic.
    """
    sample = materialize_to_parquet(
        sample_labelled_docs(docs, labels, grade, max_examples)
    )
    terms = _select_toxic_terms(sample, max_terms)

    @F.arrow_udf("struct<columns: array<int>, values: array<float>>")
    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = _build_feature_matrix(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(matrix.count + 1)).astype(
            np.int32
        )
        arrays = (matrix.columns.astype(np.int32), matrix.values.astype(np.float32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, a) for a in arrays],
            ["columns", "values"],
        )

    examples = sample.select(
        "ticket", "label", extract_features("text").alias("features")
    )
    table = (
        examples.orderBy("ticket")
        .limit(max_examples)
        .select("label", "features.*")
        .toArrow()
    )
    targets, columns, values = (column.combine_chunks() for column in table.columns)
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    matrix = SparseMatrix(len(table), *(array.to_numpy() for array in coo_arrays))
    grades, ranks = np.unique(targets.to_numpy(), return_inverse=True)
    weights, thresholds = fit_ordinal(matrix, len(terms), ranks, l1_penalty)
    if split_worst_into > 1 and len(grades) > 1:
        is_max_grade = ranks == len(grades) - 1
        toxic_freqs = matrix.times(np.sign(weights))
        bin_edges = np.quantile(
            toxic_freqs[is_max_grade], np.arange(1, split_worst_into) / split_worst_into
        )
        grades, ranks = np.unique(
            grades[ranks] + is_max_grade * np.searchsorted(bin_edges, toxic_freqs),
            return_inverse=True,
        )
        weights, thresholds = fit_ordinal(matrix, len(terms), ranks, l1_penalty)
    return ToxicityModel(
        terms[weights > 0],
        weights[weights > 0],
        grades if len(grades) else np.zeros(1),
        thresholds,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``score`` (probability of any toxicity).

    Null or empty text is scored like any text that contains none of the model's terms.
    """

    @F.arrow_udf("struct<severity: double, grade: double, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = exceedance_probabilities(
            _build_feature_matrix(texts, model.terms).times(model.weights),
            model.thresholds,
        )
        grades = model.grades.astype(float)
        outputs = (
            grades[0] + probs @ np.diff(grades),
            grades[(probs >= 0.5).sum(axis=1)],
            probs[:, :1].sum(axis=1),
        )
        return pa.StructArray.from_arrays(outputs, ["severity", "grade", "score"])

    scored = pack_rows(docs, verdict=predict("text"))
    return unpack_rows(
        scored,
        **{name: F.col("verdict")[name] for name in ("severity", "grade", "score")},
    )


def _hash_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word and stem hashes of each text, ignoring case and ASCII punctuation."""
    for text in as_bytes(pc.utf8_lower(texts)):
        words = text.translate(_PUNCTUATION_TO_SPACES).split()
        yield hash_words(
            words + [word[:_STEM_BYTES] for word in words if len(word) > _STEM_BYTES]
        )


def _build_feature_matrix(texts: pa.Array, terms: np.ndarray) -> SparseMatrix:
    """Return term counts with square-root length normalisation, since long texts contain more terms by chance."""
    sparse_rows = []
    for hashes in _hash_terms(texts):
        sorted_hashes = np.sort(hashes)
        term_counts = np.searchsorted(sorted_hashes, terms, "right") - np.searchsorted(
            sorted_hashes, terms, "left"
        )
        term_indices = np.flatnonzero(term_counts)
        sparse_rows.append(
            (term_indices, term_counts[term_indices] / np.sqrt(1 + len(hashes) / 100))
        )
    columns = to_list_array([term_indices for term_indices, _ in sparse_rows])
    values = to_list_array([term_freqs for _, term_freqs in sparse_rows], np.float64)
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    return SparseMatrix(len(sparse_rows), *(array.to_numpy() for array in coo_arrays))


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms most overrepresented in toxic documents, according to a G-test."""
    label_counts = sample.groupBy("label").count().orderBy("label").collect()
    if len(label_counts) < 2:
        return np.empty(0, np.uint64)
    num_benign_docs = label_counts[0]["count"]
    num_docs = sum(row["count"] for row in label_counts)

    @F.arrow_udf("array<bigint>")
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [np.unique(hashes).view(np.int64) for hashes in _hash_terms(texts)]
        )

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    doc_freq = F.col("uses")
    benign_freq = F.col("harmless")
    expected = doc_freq * num_benign_docs / num_docs
    ranked_terms = (
        sample.select("label", F.explode(extract_distinct_terms("text")).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("label") == label_counts[0]["label"]).alias("harmless"),
        )
        .withColumn(
            "evidence",
            g_test_term(benign_freq, expected)
            + g_test_term(doc_freq - benign_freq, doc_freq - expected),
        )
        .filter((benign_freq < expected) & (F.col("evidence") >= _MIN_CHI_SQUARED))
        .orderBy(F.desc("evidence"), "term")
    )
    return np.sort(
        ranked_terms.limit(max_terms)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )
