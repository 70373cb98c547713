"""Histogram-based gradient-boosted trees with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees as flat arrays, one row per tree. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its value for the node's feature exceeds the threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each sample, traversing all trees at once, level by level."""
        trees = np.arange(len(self.leaves))
        n_internal = self.features.shape[1]
        nodes = np.zeros((len(samples), len(trees)), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.bias + self.leaves[trees, nodes - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    l2_reg: float = 1.0,
) -> GradientBoostedTrees:
    """Fit a model to labels between 0 and 1. With no training samples, the model always predicts 0.5."""
    n_internal = 2**depth - 1
    model = GradientBoostedTrees(
        bias=float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))),
        features=np.zeros((n_trees, n_internal), np.intp),
        thresholds=np.full((n_trees, n_internal), np.inf),
        leaves=np.zeros((n_trees, n_internal + 1)),
    )
    if not len(samples):
        return model
    # The last bin edge is infinite: splitting there sends all samples left, which represents an unsplit node.
    bin_edges = np.quantile(
        samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="midpoint"
    ).T
    bin_edges[:, -1] = np.inf
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    sample_indices = np.arange(len(samples))
    scores = np.full(len(samples), model.bias)
    for tree in range(n_trees):
        predicted = _sigmoid(scores)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(samples), np.intp)
        for level in range(depth):
            n_nodes = 2**level
            features, split_bins = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians, l2_reg
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = features
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                features, split_bins
            ]
            nodes = 2 * nodes + (
                bins[features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient_sum, hessian_sum = (
            np.bincount(nodes, weights, n_internal + 1)
            for weights in (gradients, hessians)
        )
        model.leaves[tree] = rate * gradient_sum / (hessian_sum + l2_reg)
        scores += model.leaves[tree, nodes]
    return model


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and the last left-side bin of the highest-gain split for each node in a level."""
    node_bins = nodes * _NUM_BINS + bins
    histograms = np.array(
        [
            [np.bincount(idx, w, n_nodes * _NUM_BINS) for w in (gradients, hessians)]
            for idx in node_bins
        ]
    )
    left = (
        histograms.reshape(len(bins), 2, n_nodes, _NUM_BINS)
        .cumsum(axis=3)
        .transpose(1, 2, 0, 3)
    )
    right = left[..., -1:] - left
    gains = sum(
        gradient_sum**2 / (hessian_sum + l2_reg)
        for gradient_sum, hessian_sum in (left, right)
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)
