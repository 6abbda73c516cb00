"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass
from itertools import count

import numpy as np

from blotter.llm.training import prior_logit, sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth, binning and regularization."""

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees. A row goes to ``right`` if its ``feature`` exceeds the ``threshold``.

    Each leaf is its own child, so every row can traverse every tree in the same number of steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values > self.threshold[nodes],
                self.right[nodes],
                self.left[nodes],
            )
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> TreeEnsemble:
    """Fit gradient-boosted trees by minimizing the log loss.

    ``constraints`` holds a monotonic constraint per feature: 1 for non-decreasing predictions and
    -1 for non-increasing. A split on a constrained feature must order its child values accordingly.
    Their midpoint then bounds the values in both subtrees, so deeper splits cannot violate it.
    """
    bin_edges = [_compute_bin_edges(column, params.n_bins) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    logits = np.full(len(labels), prior_logit(labels))
    nodes, node_ids = {}, count()

    def build_subtree(
        row_indices: np.ndarray, depth: int, value: float, lower: float, upper: float
    ) -> int:
        node_id, split = next(node_ids), None
        if depth < params.depth:
            node_data = bins[row_indices], gradients[row_indices], hessians[row_indices]
            split = _find_best_split(
                *node_data, value, (lower, upper), constraints, params
            )
        if split is None:
            logits[row_indices] += params.learning_rate * value
            nodes[node_id] = (0, np.inf, node_id, node_id, params.learning_rate * value)
            return node_id
        feature, split_bin, child_values = split
        mid = sum(child_values) / 2
        child_bounds = {
            1: [(lower, mid), (mid, upper)],
            -1: [(mid, upper), (lower, mid)],
        }
        left_mask = bins[row_indices, feature] <= split_bin
        branches = zip(
            (left_mask, ~left_mask),
            child_values,
            child_bounds.get(constraints[feature], [(lower, upper)] * 2),
        )
        children = [
            build_subtree(row_indices[mask], depth + 1, child_value, *bounds)
            for mask, child_value, bounds in branches
        ]
        # Place the threshold midway between the two sides to generalize better to unseen rows.
        column = features[row_indices, feature]
        threshold = (column[left_mask].max() + column[~left_mask].min()) / 2
        nodes[node_id] = (feature, threshold, *children, 0.0)
        return node_id

    roots = []
    for _ in range(params.n_trees):
        probs = sigmoid(logits)
        gradients, hessians = probs - labels, probs * (1 - probs)
        value = -gradients.sum() / (hessians.sum() + params.l2)
        roots.append(build_subtree(np.arange(len(labels)), 0, value, -np.inf, np.inf))
    node_arrays = map(np.array, zip(*(nodes[node_id] for node_id in range(len(nodes)))))
    return TreeEnsemble(
        prior_logit(labels), params.depth, np.array(roots), *node_arrays
    )


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    if not len(column):
        return column
    return np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower"))


def _find_best_split(
    bins: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    parent_value: float,
    bounds: tuple[float, float],
    constraints: np.ndarray,
    params: BoostingParams,
) -> tuple[int, int, tuple[float, float]] | None:
    """Find the valid split with the highest gain.

    Returns the feature index, the last bin of the left child and both child values, or ``None`` if
    no split reduces the loss enough.
    """
    n_features = bins.shape[1]
    flat_bins = (bins + np.arange(n_features) * params.n_bins).ravel()

    def sum_left_right(weights: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            flat_bins, np.repeat(weights, n_features), n_features * params.n_bins
        )
        left_sums = histogram.reshape(n_features, -1).cumsum(axis=1)
        return np.stack([left_sums, weights.sum() - left_sums])

    def loss(
        gradient: np.ndarray, hessian: np.ndarray, leaf_value: np.ndarray
    ) -> np.ndarray:
        return gradient * leaf_value + (hessian + params.l2) * leaf_value**2 / 2

    grad_sums, hess_sums, n_rows = map(
        sum_left_right, (gradients, hessians, np.ones(len(bins)))
    )
    child_values = np.clip(-grad_sums / (hess_sums + params.l2), *bounds)
    gains = loss(gradients.sum(), hessians.sum(), parent_value) - loss(
        grad_sums, hess_sums, child_values
    ).sum(0)
    is_monotonic = constraints[:, None] * (child_values[1] - child_values[0]) >= 0
    gains[~is_monotonic | (n_rows.min(axis=0) < params.min_leaf_rows)] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, split_bin] <= 1e-3:
        return None
    return int(feature), int(split_bin), tuple(child_values[:, feature, split_bin])
