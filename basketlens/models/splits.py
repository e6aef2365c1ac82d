"""Histograms, split selection and traversal for decision trees on binned features.

A tree is a list of levels, each holding its nodes' split features and thresholds. A sample goes
right if its bin exceeds the threshold. This module runs on executors and depends only on NumPy.
"""

from __future__ import annotations

import numpy as np


def traverse_tree(bins: np.ndarray, levels: list) -> np.ndarray:
    """Return the leaf index of each sample (column of ``bins``).

    Every node is evaluated for every sample, since byte comparisons are far cheaper than lookups.
    """
    index_type = np.min_scalar_type(2 ** len(levels) - 1).type

    def find_leaves(depth: int, node: int):
        if depth == len(levels):
            return index_type(node)
        feature, threshold = levels[depth][:, node].tolist()
        left = find_leaves(depth + 1, 2 * node)
        right = find_leaves(depth + 1, 2 * node + 1)
        return left + (bins[feature] > threshold).view(np.uint8) * (right - left)

    return np.broadcast_to(find_leaves(0, 0), bins.shape[1])


def draw_lines(
    lines: np.ndarray, seed: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw Poisson bootstrap weights as uint8, plus the indices and values of any that overflow."""
    weights = np.random.default_rng(seed).poisson(lines)
    overflow_indices = np.flatnonzero(weights > 255)
    return (
        weights.astype(np.uint8),
        overflow_indices.astype(np.uint32),
        weights[overflow_indices],
    )


def build_class_histogram(
    bins, labels, bootstrap, levels, candidate_features, shape
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse (indices, weights) histogram by node, candidate feature, bin and class.

    ``bootstrap`` comes from :func:`draw_lines`. ``candidate_features`` lists the features that
    each node may split on.
    """
    num_nodes, _, num_bins, num_classes = shape
    byte_weights, overflow_indices, overflow_weights = bootstrap
    size = num_nodes * num_bins * num_classes
    weights = byte_weights.astype(float)
    weights[overflow_indices] = overflow_weights
    index_type = np.min_scalar_type(size).type
    base_indices = traverse_tree(bins, levels) * index_type(
        num_bins * num_classes
    ) + labels.astype(index_type)
    counts = np.empty((*candidate_features.shape, num_bins * num_classes))
    for feature in np.unique(candidate_features):
        feature_counts = np.bincount(
            base_indices + bins[feature] * index_type(num_classes), weights, size
        )
        node_indices, candidate_indices = np.nonzero(candidate_features == feature)
        counts[node_indices, candidate_indices] = feature_counts.reshape(num_nodes, -1)[
            node_indices
        ]
    nonzero_indices = np.flatnonzero(counts > 0)
    return nonzero_indices.astype(np.min_scalar_type(counts.size)), counts.take(
        nonzero_indices
    )


def add_counts(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Sum two sparse histograms from :func:`build_class_histogram`."""
    indices, weights = map(np.concatenate, zip(left, right))
    counts = np.bincount(indices, weights)
    nonzero_indices = np.flatnonzero(counts > 0)
    return nonzero_indices, counts[nonzero_indices]


def find_best_splits(
    histogram: tuple, candidate_features: np.ndarray, shape: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return the splits that minimize Gini impurity and their child nodes' class probabilities.

    If no split improves a node, all its samples go to the left child.
    """
    left_counts = np.bincount(*histogram, np.prod(shape)).reshape(shape).cumsum(axis=2)
    split_counts = np.stack([left_counts, left_counts[:, :, -1:] - left_counts], axis=3)
    child_sizes = split_counts.sum(axis=4)
    purity = ((split_counts**2).sum(axis=4) / np.maximum(child_sizes, 1)).sum(axis=3)
    nodes = np.arange(len(candidate_features))
    best_candidates, thresholds = np.divmod(
        purity.reshape(len(nodes), -1).argmax(axis=1), shape[2]
    )
    thresholds[
        purity[nodes, best_candidates, thresholds] <= purity[:, 0, -1] * (1 + 1e-12)
    ] = (shape[2] - 1)
    child_counts = split_counts[nodes, best_candidates, thresholds].reshape(
        -1, shape[3]
    )
    probabilities = child_counts / np.maximum(
        child_counts.sum(axis=1, keepdims=True), 1
    )
    return np.stack(
        [candidate_features[nodes, best_candidates], thresholds]
    ), probabilities.astype(np.float32)


def predict_by_soft_vote(
    bins: np.ndarray, trees: list, shares: np.ndarray, batch_size: int = 1024
) -> np.ndarray:
    """Predict the class with the highest summed leaf probability for each column of ``bins``."""
    leaves_by_tree = [traverse_tree(bins, levels) for levels in trees]
    labels = np.empty(bins.shape[1], np.int32)
    for start in range(0, len(labels), batch_size):
        batch = slice(start, start + batch_size)
        votes = np.zeros((len(labels[batch]), shares.shape[2]), np.float32)
        for leaf_indices, probabilities in zip(leaves_by_tree, shares):
            votes += probabilities.take(leaf_indices[batch], axis=0)
        labels[batch] = votes.argmax(axis=1)
    return labels
