"""Centroid initialization for k-means, using a small weighted summary of the points.

This module also runs on executors, so it depends only on NumPy.
"""

from __future__ import annotations

import numpy as np


def initialize_centroids(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seed: int,
    num_runs: int,
    max_iterations: int,
) -> np.ndarray:
    """Return the centroids of the best weighted k-means++ run, by descending last coordinate.

    Fewer than ``k`` centroids are returned only if there are fewer than ``k`` distinct points.
    The result does not depend on input order.
    """
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order].astype(float)
    distinct_points = np.unique(points, axis=0)
    if len(distinct_points) <= k:
        return _sort_centroids_descending(distinct_points)
    rng = np.random.default_rng(seed)
    candidates = [
        _run_lloyd_iterations(
            points,
            weights,
            _init_kmeans_plus_plus(points, weights, k, rng),
            max_iterations,
        )
        for _ in range(num_runs)
    ]
    return min(
        candidates,
        key=lambda centroids: weights
        @ pairwise_squared_distances(points, centroids).min(axis=1),
    )


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return sum(
        (points[:, [axis]] - centroids[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _init_kmeans_plus_plus(points, weights, k, rng) -> np.ndarray:
    centroid_indices, sampling_weights = [], weights
    for _ in range(k):
        centroid_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * pairwise_squared_distances(
            points, points[centroid_indices]
        ).min(axis=1)
    return points[centroid_indices]


def _run_lloyd_iterations(points, weights, centroids, max_iterations) -> np.ndarray:
    for _ in range(max_iterations):
        squared_distances = pairwise_squared_distances(points, centroids)
        member_weights = (
            squared_distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
        ) * weights
        member_weights = member_weights[member_weights.any(axis=1)]
        means = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        if num_empty := len(centroids) - len(means):
            means = np.vstack(
                [means, points[np.argsort(squared_distances.min(axis=1))[-num_empty:]]]
            )
        previous_centroids = centroids
        centroids = _sort_centroids_descending(means)
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _sort_centroids_descending(centroids: np.ndarray) -> np.ndarray:
    return centroids[np.lexsort(-centroids.T)]
