"""A random forest (Breiman 2001) that is fitted on a sample and applied as a Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    low: Tree
    high: Tree


# A leaf holds the smoothed fraction of its training examples that are positive.
Tree = Split | float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 7,
    seed: int = 0,
) -> list[Tree]:
    """Fit trees on bootstrap samples, splitting by Gini impurity over random feature subsets."""
    rng = np.random.default_rng(seed)
    bootstrap_samples = (
        rng.integers(max(len(labels), 1), size=len(labels)) for _ in range(n_trees)
    )
    return [
        _grow_tree(features[rows], labels[rows], max_depth, rng)
        for rows in bootstrap_samples
    ]


def forest_to_sql(forest: Sequence[Tree], feature_exprs: Sequence[str]) -> str:
    """Build a SQL expression for the mean tree prediction, given each feature's SQL expression."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree:.4f}D"
        condition = f"{feature_exprs[tree.feature]} <= {tree.threshold!r}D"
        return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    # Summing over an array evaluates each tree separately, which keeps codegen methods small.
    predictions = f"array({', '.join(map(tree_to_sql, forest))})"
    return (
        f"aggregate({predictions}, 0D, (total, vote) -> total + vote) / {len(forest)}"
    )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, rng: np.random.Generator
) -> Tree:
    non_constant_features = np.flatnonzero((features != features[:1]).any(axis=0))
    if (
        max_depth == 0
        or labels.sum() in (0, len(labels))
        or not len(non_constant_features)
    ):
        return float((labels.sum() + 0.5) / (len(labels) + 1))
    candidate_features = rng.permutation(non_constant_features)[
        : int(np.ceil(np.sqrt(features.shape[1])))
    ].tolist()
    _, threshold, feature = min(
        (*_find_best_split(features[:, index], labels), index)
        for index in candidate_features
    )
    is_low = features[:, feature] <= threshold
    children = [
        _grow_tree(features[mask], labels[mask], max_depth - 1, rng)
        for mask in (is_low, ~is_low)
    ]
    return Split(feature, threshold, *children)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the lowest weighted Gini impurity of any split and the threshold that achieves it."""
    order = values.argsort()
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    child_counts = (cum_positives[split_indices], split_indices + 1), (
        cum_positives[-1] - cum_positives[split_indices],
        len(values) - split_indices - 1,
    )
    impurity = sum(
        n_positives * (size - n_positives) / size for n_positives, size in child_counts
    )
    best_index = split_indices[impurity.argmin()]
    return float(impurity.min()), float(values[best_index : best_index + 2].mean())
