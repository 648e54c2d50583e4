"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of ids held out for evaluation. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return the ``text`` and ``label`` of their documents.

    Null ids and labels are dropped, and an id with multiple labels gets the highest. ``ticket`` is a hash sort key
    that callers can use to order the rows and enforce the limit when ``docs`` contains duplicate ids.
    """
    valid_labels = labels.select("doc_id", F.col(label_column).alias("label")).dropna()
    # Downsample to about twice the limit first, to keep the task that selects the lowest hashes small.
    fraction = min(
        1.0,
        2
        * max_examples
        / max(1, valid_labels.agg(F.approx_count_distinct("doc_id")).first()[0]),
    )
    sampled_labels = (
        valid_labels.filter(F.xxhash64("doc_id") <= (2 * fraction - 1) * 2.0**63)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return joined.select(F.xxhash64("doc_id", "text").alias("ticket"), "text", "label")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
