"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cartlake.llm.learning import sigmoid

_BINS = 64
_L2_PENALTY = 1.0
_MIN_CHILD_HESSIAN = 0.5
_MIN_GAIN = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat arrays with one entry per node.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1``
    otherwise. Leaves point to themselves, so all trees are traversed in ``depth`` vectorised steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit trees by Newton boosting on the logistic loss, using quantile-binned features.

    ``constraints`` holds a monotonic constraint per feature: predictions are non-decreasing for 1,
    non-increasing for -1 and unconstrained for 0. With no training rows, the model predicts 0.5.
    """
    bin_edges = [_cut_points(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, col) for edges, col in zip(bin_edges, features.T)]
    )
    margins = np.zeros(len(features))
    nodes = []
    roots = []
    for _ in range(num_trees):
        predicted = sigmoid(margins)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(features)), (-np.inf, np.inf), max_depth)]
        while stack:
            node, row_ids, bounds, depth_left = stack.pop()
            grad_hess = gradient[row_ids], hessian[row_ids]
            split = depth_left and _best_split(
                bins[row_ids], *grad_hess, np.array(constraints), bounds
            )
            if not split:
                step = learning_rate * _leaf_weight(
                    grad_hess[0].sum(), grad_hess[1].sum(), bounds
                )
                nodes[node] = (0, np.inf, node, step)
                margins[row_ids] += step
                continue
            feature, split_bin, mid_weight = split
            left_mask = bins[row_ids, feature] <= split_bin
            children = row_ids[left_mask], row_ids[~left_mask]
            threshold = (
                features[children[0], feature].max()
                + features[children[1], feature].min()
            ) / 2
            nodes[node] = (feature, threshold, len(nodes), 0.0)
            # To preserve monotonicity, a constrained split bounds both subtrees at the mid weight.
            halves = [(bounds[0], mid_weight), (mid_weight, bounds[1])]
            limits = (
                halves[:: constraints[feature]]
                if constraints[feature]
                else [bounds, bounds]
            )
            for child_rows, child_bounds in zip(children, limits, strict=True):
                stack.append((len(nodes), child_rows, child_bounds, depth_left - 1))
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes, strict=True)), np.array(roots), max_depth)


def _cut_points(values: np.ndarray) -> np.ndarray:
    quantiles = np.linspace(0, 1, _BINS - 1)
    return (
        np.unique(np.quantile(values, quantiles, method="lower"))
        if len(values)
        else values
    )


def _leaf_weight(
    gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
) -> np.ndarray:
    return np.clip(-gradient / (hessian + _L2_PENALTY), *bounds)


def _gain(
    gradient: np.ndarray, hessian: np.ndarray, bounds: tuple[float, float]
) -> np.ndarray:
    weight = _leaf_weight(gradient, hessian, bounds)
    return -weight * (gradient + weight * (hessian + _L2_PENALTY) / 2)


def _best_split(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> tuple[int, int, float] | None:
    """Return the best split as (feature, last left bin, mean child weight), if any qualifies."""
    num_features = bins.shape[1]
    flat_bins = (bins + _BINS * np.arange(num_features)).ravel()
    histograms = [
        np.bincount(flat_bins, np.repeat(values, num_features), _BINS * num_features)
        for values in (gradient, hessian)
    ]
    left = np.reshape(histograms, (2, num_features, _BINS)).cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    left_weight = _leaf_weight(*left, bounds)
    right_weight = _leaf_weight(*right, bounds)
    gain = _gain(*left, bounds) + _gain(*right, bounds) - _gain(*total, bounds)
    gain[np.minimum(left[1], right[1]) < _MIN_CHILD_HESSIAN] = 0
    gain[constraints[:, None] * (right_weight - left_weight) < 0] = 0
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        (*best, (left_weight[best] + right_weight[best]) / 2)
        if gain[best] >= _MIN_GAIN
        else None
    )
