"""Gradient-boosted trees that are fitted on a small sample and then run as a SQL expression.

See Friedman, "Greedy Function Approximation" (2001), and Platt, "Probabilistic Outputs for Support
Vector Machines" (1999), for the calibration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sigmoid

_L2_REGULARIZATION = 1.0


class Split(NamedTuple):
    """A tree node: values <= ``limit`` go to ``below``, others to ``above``. Leaves are floats."""

    feature: int
    limit: int
    below: Split | float
    above: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier with probability ``sigmoid(scale * sum of tree outputs + shift)``."""

    trees: tuple[Split | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        count: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit on integer features; each tree takes a Newton step on the logistic loss."""
        candidate_splits = [
            (i, int(x))
            for i, column in enumerate(features.T)
            for x in np.unique(column)
        ]
        split_masks = np.array(
            [features[:, i] <= threshold for i, threshold in candidate_splits],
            np.float32,
        ).T

        def build_tree(
            row_indices: np.ndarray, grad_stats: np.ndarray, remaining_depth: int
        ) -> Split | float:
            node_stats = grad_stats[:, row_indices].sum(axis=1)
            if remaining_depth:
                below_stats = grad_stats[:, row_indices] @ split_masks[row_indices]
                gains = (
                    _leaf_gain(below_stats)
                    + _leaf_gain(node_stats[:, None] - below_stats)
                    - _leaf_gain(node_stats)
                )
                if gains.max() > 1e-3:
                    child_indices = (
                        row_indices[split_masks[row_indices, gains.argmax()] == side]
                        for side in (1, 0)
                    )
                    subtrees = (
                        build_tree(indices, grad_stats, remaining_depth - 1)
                        for indices in child_indices
                    )
                    return Split(*candidate_splits[gains.argmax()], *subtrees)
            return round(
                float(
                    learning_rate * node_stats[0] / (node_stats[1] + _L2_REGULARIZATION)
                ),
                4,
            )

        trees, raw_scores = [], np.zeros(len(labels))
        for _ in range(count):
            probs = sigmoid(raw_scores)
            grad_stats = np.array([labels - probs, probs * (1 - probs)], np.float32)
            trees.append(build_tree(np.arange(len(labels)), grad_stats, depth))
            raw_scores += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy with probabilities calibrated on held-out rows using Platt scaling."""
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        inputs = np.column_stack([self._sums(features), np.ones(len(labels))])
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(inputs @ coefficients)
            hessian = inputs.T * probs * (1 - probs) @ inputs + 1e-6 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, scale=float(coefficients[0]), shift=float(coefficients[1]))

    def chances(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.scale * self._sums(features) + self.shift)

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return the SQL equivalent of ``chances``, given one SQL expression per feature."""
        raw_score_sql = " + ".join(
            _tree_to_sql(tree, feature_exprs) for tree in self.trees
        )
        return (
            f"1 / (1 + exp(-({self.scale!r}D * ({raw_score_sql}) + {self.shift!r}D)))"
        )

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold with the lowest cost, where a false positive costs 1.

    Ties go to the threshold closest to the optimum for perfectly calibrated probabilities.
    """

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probs >= threshold
        total_cost = (
            false_negative_cost * (labels & ~predictions).sum()
            + (predictions & ~labels).sum()
        )
        return total_cost, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _leaf_gain(grad_stats: np.ndarray) -> np.ndarray:
    return grad_stats[0] ** 2 / (grad_stats[1] + _L2_REGULARIZATION)


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_below = features[:, tree.feature] <= tree.limit
    return np.where(
        is_below,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _tree_to_sql(tree: Split | float, feature_exprs: Sequence[str]) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    below = _tree_to_sql(tree.below, feature_exprs)
    above = _tree_to_sql(tree.above, feature_exprs)
    return f"IF({feature_exprs[tree.feature]} <= {tree.limit}, {below}, {above})"
