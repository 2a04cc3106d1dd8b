"""Histogram-based gradient-boosted trees for binary classification (Friedman, 2001)."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_REGULARISATION = 1.0
_MIN_HESSIAN = 0.2


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` branches to ``2n + 1`` above its threshold, else to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        num_leaves = self.leaves.shape[1]
        flat_values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_values.take(row_offsets + features.take(node))
                    > thresholds.take(node)
                )
            scores += leaves.take(node - num_leaves)
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 48,
    depth: int = 5,
    learning_rate: float = 0.35,
    batch_size: int = 10_000,
) -> BoostedTrees:
    """Minimize logistic loss with Newton steps. Each tree samples about ``batch_size`` rows, favoring large residuals."""
    rng = np.random.default_rng(0)
    num_leaves = 1 << depth
    bin_edges = np.quantile(
        samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
    ).T
    # Give the minimum its own bin, since a rare binary flag could fall between two quantiles.
    bin_edges[:, 0] = samples.min(axis=0)
    binned = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ],
        axis=1,
    )
    bin_indices = binned + np.arange(samples.shape[1]) * _NUM_BINS
    model = BoostedTrees(
        np.zeros((num_trees, num_leaves), np.int64),
        np.full((num_trees, num_leaves), np.inf, np.float32),
        np.zeros((num_trees, num_leaves)),
    )
    scores = np.zeros(len(samples))
    for tree in range(num_trees):
        probs = 1 / (1 + np.exp(-scores))
        residuals = labels - probs
        sampling_rates = np.clip(
            batch_size * np.abs(residuals) / np.abs(residuals).sum(), 0.02, 1
        )
        sampled = np.flatnonzero(rng.random(len(samples)) < sampling_rates)
        neg_gradients, hessians = (
            residuals[sampled] / sampling_rates[sampled],
            (probs * (1 - probs))[sampled] / sampling_rates[sampled],
        )
        node = np.ones(len(sampled), np.int64)
        for level_start in (1 << level for level in range(depth)):
            feature, split_bin = _find_best_splits(
                bin_indices[sampled],
                node - level_start,
                level_start,
                neg_gradients,
                hessians,
            )
            model.features[tree, level_start : 2 * level_start] = feature
            model.thresholds[tree, level_start : 2 * level_start] = np.where(
                split_bin < _NUM_BINS - 1, bin_edges[feature, split_bin], np.inf
            )
            node = 2 * node + (
                binned[sampled, feature[node - level_start]]
                > split_bin[node - level_start]
            )
        grad_sum, hess_sum = (
            np.bincount(node - num_leaves, values, num_leaves)
            for values in (neg_gradients, hessians)
        )
        model.leaves[tree] = learning_rate * grad_sum / (hess_sum + _REGULARISATION)
        scores += BoostedTrees(
            *(array[tree : tree + 1] for array in vars(model).values())
        ).log_odds(samples)
    return model


def _find_best_splits(
    bin_indices: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-child bin for each node in a level. The final bin means no split."""
    num_features = bin_indices.shape[1]
    histogram_indices = (bin_indices + node[:, None] * num_features * _NUM_BINS).ravel()
    shape = num_nodes, num_features, _NUM_BINS
    left_grad, left_hess = (
        np.bincount(histogram_indices, np.repeat(values, num_features), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (neg_gradients, hessians)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + _REGULARISATION) + right_grad**2 / (
        right_hess + _REGULARISATION
    )
    gains[..., :-1][np.minimum(left_hess, right_hess)[..., :-1] < _MIN_HESSIAN] = -1
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS)
