"""A binary decision tree (CART with Gini impurity) that is small enough to serialize with each task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A node that routes rows to ``low`` if ``feature`` is at most ``threshold``, else to ``high``. Leaves are bools."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


def grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Split | bool:
    """Split greedily until leaves are pure or a limit is reached. Ties resolve to the first feature and to True."""
    n_samples, n_pos = len(labels), int(labels.sum())
    majority_label = 2 * n_pos >= n_samples
    if not max_depth or n_pos in (0, n_samples) or n_samples < 2 * min_leaf:
        return majority_label

    order = np.argsort(features, axis=0, kind="stable")
    values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, n_samples)[:, None]
    n_pos_low = np.cumsum(labels[order], axis=0)[:-1]
    n_high = n_samples - n_low
    n_pos_high = n_pos - n_pos_low
    impurity = (
        n_pos_low * (n_low - n_pos_low) / n_low
        + n_pos_high * (n_high - n_pos_high) / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    feature, split_index = np.unravel_index(impurity.T.argmin(), impurity.T.shape)
    if np.isinf(impurity[split_index, feature]):
        return majority_label

    threshold = float(values[split_index : split_index + 2, feature].mean())
    low_mask = features[:, feature] <= threshold
    children = [
        grow_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (low_mask, ~low_mask)
    ]
    return (
        children[0]
        if children[0] is children[1]
        else Split(int(feature), threshold, *children)
    )


def grow_tree_per_value(
    root_feature: int,
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Split | bool:
    """Split on the low-cardinality ``root_feature`` first, then fit a subtree for each distinct value."""
    values = np.unique(features[:, root_feature])
    if len(values) < 2:
        return grow_tree(features, labels, max_depth, min_leaf)
    low_mask = features[:, root_feature] == values[0]
    children = [
        grow_tree_per_value(
            root_feature, features[mask], labels[mask], max_depth, min_leaf
        )
        for mask in (low_mask, ~low_mask)
    ]
    return Split(root_feature, float(values[:2].mean()), *children)


def classify(tree: Split | bool, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    labels = np.empty(len(features), bool)
    labels[low_mask] = classify(tree.low, features[low_mask])
    labels[~low_mask] = classify(tree.high, features[~low_mask])
    return labels
