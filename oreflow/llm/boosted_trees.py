"""Gradient-boosted trees for binary classification, with monotonic constraints, stored as flat node arrays."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from oreflow.llm.fitting import sigmoid

NUM_BINS = 64
# Added to a leaf's Hessian sum, which shrinks the values of leaves with few or already well-fitted rows.
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees. A row goes to ``left`` if its ``feature`` is at most ``threshold``, else to ``right``.

    A leaf is its own child, so after ``depth`` steps every row has reached a leaf in every tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(rows, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    lr: float = 0.2,
) -> Forest:
    """Fit ``n_trees`` trees by Newton boosting on the logistic loss. With no training rows, every probability is 0.5.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with constraint -1.
    """
    builder = _TreeBuilder(rows, constraints, lr)
    logits, roots = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = sigmoid(logits)
        roots.append(
            builder.grow(
                np.arange(len(rows)), probs - labels, probs * (1 - probs), depth
            )
        )
        logits = logits + builder.leaf_values
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), depth)


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle_value: float


class _TreeBuilder:
    """Builds trees on binned features and appends their nodes to a shared list."""

    def __init__(self, rows: np.ndarray, constraints: np.ndarray, lr: float) -> None:
        self._edges = [_bin_edges(column) for column in rows.T]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._edges, rows.T)
            ]
        )
        self._directions = constraints
        self._rate = lr
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.leaf_values = np.zeros(len(rows))

    def grow(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        depth: int,
        bounds: tuple[float, float] = (-np.inf, np.inf),
    ) -> int:
        """Build a subtree for ``row_indices``, with leaf values within ``bounds``, and return its root index."""
        split = (
            self._best_split(row_indices, gradients, hessians, bounds)
            if depth
            else None
        )
        if split is None:
            value = (
                self._rate
                * _optimal_leaf_value(gradients.sum(), hessians.sum(), bounds)[0]
            )
            self.leaf_values[row_indices] = value
            self.nodes.append((0, np.inf, len(self.nodes), len(self.nodes), value))
            return len(self.nodes) - 1

        # To enforce monotonicity, the midpoint is an upper bound for one subtree and a lower bound for the other.
        below = (bounds[0], split.middle_value)
        above = (split.middle_value, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (below, above), -1: (above, below)}[
            self._directions[split.feature]
        ]
        left_mask = self._bins[split.feature, row_indices] <= split.last_left_bin
        left, right = (
            self.grow(
                row_indices[mask],
                gradients[mask],
                hessians[mask],
                depth - 1,
                subtree_bounds,
            )
            for mask, subtree_bounds in zip((left_mask, ~left_mask), child_bounds)
        )
        self.nodes.append(
            (
                split.feature,
                self._edges[split.feature][split.last_left_bin],
                left,
                right,
                0.0,
            )
        )
        return len(self.nodes) - 1

    def _best_split(
        self,
        row_indices: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> _Split | None:
        bins = self._bins[:, row_indices]
        left_grad, left_hess = (
            np.cumsum(
                [np.bincount(column, weights, NUM_BINS) for column in bins], axis=1
            )
            for weights in (gradients, hessians)
        )
        left_value, left_gain = _optimal_leaf_value(left_grad, left_hess, bounds)
        right_value, right_gain = _optimal_leaf_value(
            gradients.sum() - left_grad, hessians.sum() - left_hess, bounds
        )
        gains = (
            left_gain
            + right_gain
            - _optimal_leaf_value(gradients.sum(), hessians.sum(), bounds)[1]
        )
        gains[self._directions[:, None] * (right_value - left_value) < 0] = 0
        best = np.unravel_index(np.argmax(gains), gains.shape)
        return (
            _Split(*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-3
            else None
        )


def _optimal_leaf_value(
    grad: np.ndarray, hess: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf value within ``bounds`` that minimises the second-order loss, and its gain."""
    value = np.clip(-grad / (hess + L2_PENALTY), *bounds)
    return value, -value * (grad + (hess + L2_PENALTY) * value / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges: half are quantiles, and half are evenly spaced to cover the gaps between classes."""
    if not len(column):
        return column
    fractions = np.linspace(0, 1, NUM_BINS // 2, endpoint=False)[1:]
    return np.union1d(
        np.quantile(column, fractions), column.min() + fractions * np.ptp(column)
    )
