"""Text quality classification using gradient-boosted trees over document-level features."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.boosting import BoostingParams, BoostedTreesModel, fit_boosted_trees
from martwright.llm.training import sample_labelled_docs
from martwright.llm.words import (
    as_bytes,
    hash_ngrams,
    hash_words,
    to_list_array,
    sorted_distinct,
)

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "sentence_marks": b".?",
    "clause_marks": b",;:",
    "exclamations": b"!",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    "bytes",
    "words",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "distinct_phrase_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "byte_entropy",
    *_BYTE_CLASSES,
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Return a text's feature vector in ``FEATURE_NAMES`` order, or all zeros if it has no words."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURE_NAMES))
    hashes = hash_words(words)
    lengths = np.fromiter(map(len, words), np.intp, len(words))
    word_counts = np.unique(hashes, return_counts=True)[1]
    bigrams, five_grams = (hash_ngrams(hashes, min(n, len(words))) for n in (2, 5))
    line_counts = Counter(filter(None, map(bytes.strip, text.split(b"\n"))))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    features = [
        len(text),
        len(words),
        lengths.sum() / len(words),
        np.count_nonzero(lengths <= 3) / len(words),
        len(word_counts) / len(words),
        word_counts.max() / len(words),
        len(sorted_distinct(bigrams)) / len(bigrams),
        len(sorted_distinct(five_grams)) / len(five_grams),
        len(words) / line_counts.total(),
        sum(len(line) * (count - 1) for line, count in line_counts.items()) / len(text),
        sum(count for line, count in line_counts.items() if line.endswith((b".", b"?")))
        / line_counts.total(),
        -nonzero_freqs @ np.log2(nonzero_freqs),
    ]
    return np.concatenate([features, _BYTE_CLASS_MATRIX @ byte_freqs])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTreesModel:
    """Fit a classifier for ``labels.quality`` (above 0 is good) on at most ``max_examples`` labelled documents.

    Only feature vectors are collected to the driver. With no labelled documents, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            [extract_text_features(text) for text in as_bytes(texts)], np.float64
        )

    examples = sample_labelled_docs(docs, labels, "quality", max_examples).select(
        "ticket", "label", extract_features("text")
    )
    _, targets, features = (
        examples.orderBy("ticket").limit(max_examples).toArrow().columns
    )
    feature_matrix = (
        features.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(feature_matrix, targets.to_numpy() > 0, params)


def quality_score(model: BoostedTreesModel) -> Column:
    """Return the predicted probability that ``text`` is high quality. Null text is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array(
            [extract_text_features(text) for text in as_bytes(texts)]
        ).reshape(-1, len(FEATURE_NAMES))
        return pa.array(model.probabilities(features))

    return score("text")


def score_quality(docs: DataFrame, model: BoostedTreesModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0)."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: BoostedTreesModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a quality score of at least ``min_score``, leaving the schema unchanged."""
    return docs.filter(quality_score(model) >= min_score)
