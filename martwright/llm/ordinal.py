"""Cumulative-link ordinal regression on sparse features (the proportional-odds model of McCullagh, 1980).

The probability that a row's label exceeds k is sigmoid(row . weights - thresholds[k]). All classes share the
weights and the thresholds are increasing, so these probabilities decrease with k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martwright.llm.training import sigmoid

_STEPS = 400
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``count`` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


def exceedance_probabilities(margins: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(label > k) for each row and each class k except the last."""
    return sigmoid(margins[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, n_features: int, labels: np.ndarray, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds. Labels must be consecutive integers starting at 0.

    Projected Adam minimises the negative log-likelihood plus an L1 penalty of strength ``lasso``. Thresholds are
    parameterised as the first threshold and the successive gaps, so keeping the gaps positive preserves their order.
    """
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    parameters = np.concatenate(
        [np.zeros(n_features), np.diff(np.log(label_cdf / (1 - label_cdf)), prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_features), np.where(np.arange(len(label_cdf)) == 0, -np.inf, 1e-3)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = _compute_gradient(
            features,
            labels,
            parameters[:n_features],
            np.cumsum(parameters[n_features:]),
        )
        gradient[:n_features] += lasso
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _LEARNING_RATE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return parameters[:n_features], np.cumsum(parameters[n_features:])


def _compute_gradient(
    features: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to the weights, first threshold and gaps, in that order."""
    margins = features.times(weights)
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_at_least = sigmoid(margins - bounds[labels])
    p_above = sigmoid(margins - bounds[labels + 1])
    # Factor the true label's probability as p_at_least * (1 - p_above) * (1 - exp(-gap)) to avoid catastrophic cancellation.
    gap_term = 1 / np.expm1(np.diff(bounds))[labels]
    grad_weights = np.bincount(
        features.columns,
        features.values * (p_at_least + p_above - 1)[features.rows],
        len(weights),
    )
    grad_lower = np.bincount(labels, 1 - p_at_least + gap_term, len(bounds))
    grad_upper = np.bincount(labels + 1, -p_above - gap_term, len(bounds))
    grad_thresholds = (grad_lower + grad_upper)[1:-1]
    return np.concatenate(
        [grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]], dtype=float
    )
