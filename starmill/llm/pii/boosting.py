"""Gradient-boosted trees stored as NumPy arrays, so tasks can score detected spans locally."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of histogram bins. Features are integers, and larger values are clipped to the last bin.
_LEVELS = 48


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    tested: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> BoostedTrees:
        """Fit histogram-based trees, minimising logistic loss with Newton boosting."""
        feature_bins = np.minimum(features.T, _LEVELS - 1).astype(np.intp, order="C")
        split_features, thresholds = np.zeros((2, n_trees, 1 << depth), np.intp)
        leaf_values = np.zeros((n_trees, 1 << depth))
        log_odds = np.zeros(len(labels))
        rows = np.arange(len(labels))
        for tree in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            derivatives = labels - probs, probs * (1 - probs)
            nodes = np.ones(len(labels), np.intp)
            for start in (1 << level for level in range(depth)):
                splits = _best_splits(
                    feature_bins, nodes - start, start, derivatives, l2_penalty
                )
                (
                    split_features[tree, start : 2 * start],
                    thresholds[tree, start : 2 * start],
                ) = splits
                nodes = 2 * nodes + (
                    feature_bins[split_features[tree, nodes], rows]
                    > thresholds[tree, nodes]
                )
            leaf_indices = nodes - (1 << depth)
            gradient, hessian = (
                np.bincount(leaf_indices, values, 1 << depth) for values in derivatives
            )
            leaf_values[tree] = learning_rate * gradient / (hessian + l2_penalty)
            log_odds += leaf_values[tree, leaf_indices]
        return cls(split_features, thresholds, leaf_values)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each feature row."""
        features, rows = np.minimum(features, _LEVELS - 1), np.arange(len(features))
        scores = np.zeros(len(features))
        for split_features, thresholds, leaf_values in zip(
            self.tested, self.limits, self.leaves
        ):
            nodes = np.ones(len(features), np.intp)
            for _ in range(len(leaf_values).bit_length() - 1):
                nodes = 2 * nodes + (
                    features[rows, split_features[nodes]] > thresholds[nodes]
                )
            scores += leaf_values[nodes - len(leaf_values)]
        return scores


def _best_splits(
    feature_bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    derivatives: tuple,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and threshold with the largest loss reduction for each node."""
    bin_indices = nodes * _LEVELS + feature_bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bins, values, n_nodes * _LEVELS).reshape(-1, _LEVELS)
            for bins in bin_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=-1)

    gradient, hessian = map(build_cumulative_histograms, derivatives)
    gains = gradient**2 / (hessian + l2_penalty)
    gains += (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + l2_penalty
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _LEVELS)
