"""Gradient-boosted trees on boolean features, fitted from counts and evaluated as SQL.

Spark aggregates the examples into a small set of distinct feature patterns, which avoids a pass
over the data for each tree. Leaf values are Newton steps on the log loss, as in Chen and Guestrin,
"XGBoost: A Scalable Tree Boosting System", 2016.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_SHRINKAGE = 0.4
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


@dataclass(frozen=True)
class Split:
    """A tree node that splits on one boolean feature. Leaves are plain floats."""

    feature: int
    yes: "Split | float"
    no: "Split | float"


Tree = Split | float


def fit_trees(
    patterns: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    nb_trees: int,
    max_depth: int,
) -> list[Tree]:
    """Fit trees whose summed output is each pattern's log-odds of `positives` out of `totals`."""
    trees, margins = [], np.zeros(len(patterns))
    for _ in range(nb_trees):
        probs = 1 / (1 + np.exp(-margins))
        grad_hess = np.stack([positives - totals * probs, totals * probs * (1 - probs)])
        trees.append(_grow_tree(patterns, grad_hess, max_depth))
        margins += predict([trees[-1]], patterns)
    return trees


def _grow_tree(patterns: np.ndarray, grad_hess: np.ndarray, max_depth: int) -> Tree:
    def score_leaf(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _L2_PENALTY)

    node_sums = grad_hess.sum(axis=1, keepdims=True)
    yes_sums = grad_hess @ patterns
    gains = (
        score_leaf(yes_sums) + score_leaf(node_sums - yes_sums) - score_leaf(node_sums)
    )
    if not max_depth or gains.max() < _MIN_GAIN:
        return round(
            float(_SHRINKAGE * node_sums[0, 0] / (node_sums[1, 0] + _L2_PENALTY)), 4
        )
    feature = int(gains.argmax())
    masks = (patterns[:, feature], ~patterns[:, feature])
    return Split(
        feature,
        *(
            _grow_tree(patterns[mask], grad_hess[:, mask], max_depth - 1)
            for mask in masks
        ),
    )


def predict(trees: Sequence[Tree], patterns: np.ndarray) -> np.ndarray:
    """Return the predicted log-odds for each feature pattern."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, Split):
            return np.where(
                patterns[:, tree.feature], predict_tree(tree.yes), predict_tree(tree.no)
            )
        return tree

    return sum(map(predict_tree, trees), np.zeros(len(patterns)))


def trees_sql(trees: Sequence[Tree], features: str) -> str:
    """Build SQL that computes the log-odds from the boolean array named by `features`."""

    def to_sql(tree: Tree) -> str:
        if isinstance(tree, Split):
            return (
                f"if({features}[{tree.feature}], {to_sql(tree.yes)}, {to_sql(tree.no)})"
            )
        return f"{tree}D"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def calibrate_threshold(
    margins: np.ndarray, positives: np.ndarray, totals: np.ndarray, miss_cost: float
) -> float:
    """Return the log-odds decision threshold that minimizes misclassification cost.

    A false positive costs 1 and a false negative costs `miss_cost`. Ties go to the threshold
    closest to the optimum for a perfectly calibrated model.
    """
    bayes_threshold = -np.log(miss_cost)
    unique_margins = np.unique(margins)
    candidates = sorted(
        [bayes_threshold, *(unique_margins[:-1] + unique_margins[1:]) / 2],
        key=lambda t: abs(t - bayes_threshold),
    )
    costs = [
        np.where(margins >= t, totals - positives, miss_cost * positives).sum()
        for t in candidates
    ]
    return float(candidates[np.argmin(costs)])
