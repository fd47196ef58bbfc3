"""Histogram gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from parkcast.llm.training import sigmoid

_NUM_BINS = 64


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right if its value for `features[tree, node]` exceeds `thresholds[tree, node]`.
    Nodes that don't split have an infinite threshold. `leaves` and `base` are log-odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over samples and trees at each level."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.12,
    l2_reg: float = 2.0,
    min_gain: float = 1.5,
) -> Forest:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    base = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    features = np.zeros((n_trees, 2**depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((n_trees, 2**depth))
    if not len(samples):
        return Forest(base, features, thresholds, leaves)

    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    log_odds = np.full(len(samples), base)
    for tree in range(n_trees):
        probs = sigmoid(log_odds)
        gradient, hessian = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            n_nodes = 2**level
            gains = _split_gains(
                nodes * _NUM_BINS + bins, n_nodes, gradient, hessian, l2_reg
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            split_bin[gains.max(axis=1) < min_gain] = _NUM_BINS - 1
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[feature, split_bin]
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        grad_sums, hess_sums = (
            np.bincount(nodes, stat, 2**depth) for stat in (gradient, hessian)
        )
        leaves[tree] = learning_rate * grad_sums / (hess_sums + l2_reg)
        log_odds += leaves[tree, nodes]
    return Forest(base, features, thresholds, leaves)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges from quantiles and midpoints of the widest gaps between values."""
    ordered = np.sort(values)
    gap_indices = np.argsort(-np.diff(ordered), kind="stable")[: _NUM_BINS // 8]
    midpoints = (ordered[gap_indices] + ordered[gap_indices + 1]) / 2
    quantiles = np.quantile(
        ordered, np.linspace(0, 1, _NUM_BINS - 1 - len(midpoints), endpoint=False)
    )
    return np.sort([*quantiles, *midpoints, np.inf])


def _split_gains(
    node_bins: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2_reg: float,
) -> np.ndarray:
    """Compute each node's gain from splitting after each bin of each feature."""

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, n_nodes * _NUM_BINS).reshape(n_nodes, -1)
            for bins in node_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + l2_reg)

    left_grad = cumulative_histograms(gradient)
    left_hess = cumulative_histograms(hessian)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    return (split_score - score_leaf(total_grad, total_hess)).reshape(n_nodes, -1)
