"""Gradient-boosted trees for binary classification, with Platt scaling for calibration.

Trees are stored as plain arrays, so a task can score spans as it finds them, avoiding a shuffle
and a round trip to the JVM.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row. Node n has children 2n and 2n + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of ``samples``."""
        rows = np.arange(len(samples))
        width = self.leaves.shape[1]
        margins = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(width.bit_length() - 1):
                nodes = 2 * nodes + (samples[rows, features[nodes]] > thresholds[nodes])
            margins += leaves[nodes - width]
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees to minimise logistic loss, using Newton steps and histogram splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    shape = (trees, 1 << depth)
    rows = np.arange(len(labels))
    margins = np.zeros(len(labels))
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.int64)
        for width in (1 << level for level in range(depth)):
            features, split_bins = _find_best_splits(
                bins, nodes, width, residuals, hessians
            )
            model.features[tree, width : 2 * width] = features
            model.thresholds[tree, width : 2 * width] = bin_edges[features, split_bins]
            nodes = 2 * nodes + (bins[features[nodes], rows] > split_bins[nodes])
        residual_sums, hessian_sums = (
            np.bincount(nodes, values, 1 << depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = (
            learning_rate * residual_sums / (hessian_sums + _L2_PENALTY)
        )
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept that calibrate held-out ``margins``.

    They are regularised towards 1 and 0, so with few or no rows the fit stays near the identity.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefficients = prior
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (labels - probs) - _L2_PENALTY * (coefficients - prior)
        hessian = (design.T * probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1, 10 * np.abs(step).max())
    return coefficients


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) >= _NUM_BINS:
        values = np.unique(
            np.quantile(column, np.linspace(0, 1, _NUM_BINS - 1), method="lower")
        )
    return np.pad(
        values.astype(float), (0, _NUM_BINS - len(values)), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last left-child bin for each of ``width`` nodes."""
    gains, node_offsets = [], nodes * _NUM_BINS
    for feature_bins in bins:
        indices = node_offsets + feature_bins
        residual_sums, hessian_sums = (
            np.bincount(indices, values, width * _NUM_BINS)
            .reshape(width, _NUM_BINS)
            .cumsum(axis=1)
            for values in (residuals, hessians)
        )
        right_gain = (residual_sums[:, -1:] - residual_sums) ** 2 / (
            hessian_sums[:, -1:] - hessian_sums + _L2_PENALTY
        )
        gains.append(residual_sums**2 / (hessian_sums + _L2_PENALTY) + right_gain)
    return np.divmod(np.hstack(gains).argmax(axis=1), _NUM_BINS)
