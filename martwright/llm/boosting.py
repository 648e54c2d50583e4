"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martwright.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. A split requires at least ``least_leaf_rows`` rows per child and ``least_gain`` gain."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    ridge: float = 1.0
    least_leaf_rows: int = 3
    least_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTreesModel:
    """Complete binary trees in heap order, one per row: the children of node n are 2n + 1 and 2n + 2.

    A sample goes to the right child if its value for the split feature exceeds the node's threshold. Unsplit
    nodes have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per sample. Each level is vectorized over all samples and trees."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.prior + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTreesModel:
    """Fit the model by minimizing log loss with Newton steps. With no training data, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_leaves = 2**params.depth
    model = BoostedTreesModel(
        prior,
        features=np.zeros((params.trees, num_leaves - 1), np.intp),
        thresholds=np.zeros((params.trees, num_leaves - 1)),
        leaves=np.zeros((params.trees, num_leaves)),
    )

    margins = np.full(len(labels), prior)
    for tree in range(params.trees):
        probs = sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians, params
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(labels))] > split_bins[nodes]
            )
        leaf_grad, leaf_hess = (
            np.bincount(nodes, weights, num_leaves) for weights in (gradients, hessians)
        )
        model.leaves[tree] = (
            -params.learning_rate * leaf_grad / (leaf_hess + params.ridge)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next distinct value, padded with infinity."""
    edges = np.full(num_bins, np.inf)
    if len(column):
        distinct = np.append(np.unique(column), np.inf)
        quantiles = np.unique(
            np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]
        ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    flat_bins = nodes * params.bins + binned

    def build_cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(bins, weights, num_nodes * params.bins).reshape(num_nodes, -1)
            for bins in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + params.ridge)

    left_count, left_grad, left_hess = map(
        build_cumulative_histograms, (None, gradients, hessians)
    )
    total_count = left_count[..., -1:]
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    is_valid = (
        np.minimum(left_count, total_count - left_count) >= params.least_leaf_rows
    )
    gains = np.where(
        is_valid, split_score - score_leaf(total_grad, total_hess), -np.inf
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return features, np.where(
        gains.max(axis=1) >= params.least_gain, split_bins, params.bins - 1
    )
