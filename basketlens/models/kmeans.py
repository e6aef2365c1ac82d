"""Weighted k-means implemented with DataFrame aggregations.

MLlib's estimators are unsuitable here: they do not accept initial centres, ignore weights when
choosing initial centres and the cluster to split, give different results under different
partitionings, and need separate passes for every ``k``.

Here each pass over the points is a single ``groupBy`` shared by any number of fits. Centres are
initialized from a summary on a fixed grid, regardless of the number of points, so few full passes
are needed to converge.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.geometry import (
    Point,
    nearest_index,
    squared_distances,
    squared_distances_to,
)
from basketlens.models.seeding import initialize_centroids, pairwise_squared_distances
from basketlens.sources.scratch import cached

SEED = 42
MAX_ITERATIONS = 300
# A fit has converged once every centre is within this distance of the mean of its members.
TOLERANCE = 1e-4
# A shift this small is floating-point noise: no cluster assignment has changed.
NO_SHIFT = 1e-12

SEED_ATTEMPTS = 10
# Grid cells per standard deviation near the origin. Cells widen in proportion to their distance
# from it, so coordinates of up to a million span fewer than 500 cells per dimension.
_RESOLUTION = 16


@dataclass(frozen=True)
class WeightedPoints:
    """A DataFrame of points, with its coordinate ``columns`` and a SQL ``weight`` expression."""

    rows: DataFrame
    columns: Sequence[str]
    weight: str = "1"


@dataclass(frozen=True)
class Cluster:
    """A centre with its members' total ``weight``, ``mean`` and sum of squared distances to it."""

    centre: Point
    weight: int
    mean: Point
    cost: float

    @property
    def shift(self) -> float:
        """The distance from the centre to the mean of its members."""
        return math.dist(self.centre, self.mean)

    @property
    def scatter(self) -> float:
        """The within-cluster sum of squared distances to the mean."""
        return max(self.cost - self.weight * self.shift**2, 0.0)


class GridSummary(NamedTuple):
    """A bounded-size summary of points: the mean and weight of each non-empty grid cell."""

    cells: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, points: WeightedPoints) -> GridSummary:
        """Aggregate ``points`` by grid cell."""
        cell_exprs = grid_cell(points.columns)
        summary = (
            points.rows.selectExpr(*points.columns, f"{points.weight} AS weight")
            .groupBy(*map(F.expr, cell_exprs))
            .agg(*map(F.expr, _weighted_mean_exprs(points.columns)))
        )
        stats = np.array(summary.collect(), dtype=float).reshape(
            -1, len(summary.columns)
        )
        return cls(stats[:, len(cell_exprs) + 1 :], stats[:, len(cell_exprs)])

    def nearest_to(self, centres: Sequence[Point], index: int) -> GridSummary:
        """Return the cells whose nearest centre is ``centres[index]``."""
        mask = (
            pairwise_squared_distances(self.cells, np.array(centres)).argmin(axis=1)
            == index
        )
        return GridSummary(self.cells[mask], self.weights[mask])


def grid_cell(columns: Sequence[str]) -> list[str]:
    """Build SQL expressions for the coordinates of a row's grid cell."""
    return [f"floor(asinh({name}) * {_RESOLUTION})" for name in columns]


def get_centres(clusters: Sequence[Cluster]) -> list[Point]:
    """Return the centres in cluster order."""
    return [cluster.centre for cluster in clusters]


def compute_cluster_stats(
    points: WeightedPoints, fits: Sequence[Sequence[Point]]
) -> list[list[Cluster]]:
    """Assign points to their nearest centre in each fit and compute cluster stats in one pass."""
    stats = [
        [Cluster(centre, 0, centre, 0.0) for centre in centres] for centres in fits
    ]
    if not any(fits):
        return stats
    # Pass the centres as data rather than code, so that every pass reuses the same compiled plan.
    all_centres = f"from_json('{json.dumps(fits)}', 'array<array<array<double>>>')"
    distances = squared_distances_to(points.columns, "centres", max(map(len, fits)))
    agg_exprs = [
        "sum(weight * array_min(distances))",
        *_weighted_mean_exprs(points.columns),
    ]
    totals = (
        points.rows.selectExpr("*", f"posexplode({all_centres}) AS (fit, centres)")
        .selectExpr(
            "fit", *points.columns, f"{points.weight} weight", f"{distances} distances"
        )
        .groupBy("fit", F.expr(nearest_index("distances")))
        .agg(*map(F.expr, agg_exprs))
    )
    for fit_id, cluster_id, cost, weight, *mean in totals.collect():
        stats[fit_id][cluster_id] = Cluster(
            fits[fit_id][cluster_id], weight, tuple(mean), cost
        )
    return stats


def refine_centroids(
    points: WeightedPoints,
    centres: Sequence[Point],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Cluster]:
    """Run Lloyd's algorithm from the given centres until cluster assignments stop changing.

    The centre of an empty cluster is left unchanged.
    """
    with _cache_points(points) as cached_points:
        for _ in range(max_iterations):
            (clusters,) = compute_cluster_stats(cached_points, [centres])
            centres = [cluster.mean for cluster in clusters]
            if all(cluster.shift <= NO_SHIFT for cluster in clusters):
                break
    return [
        replace(cluster, centre=cluster.mean, cost=cluster.scatter)
        for cluster in clusters
    ]


def fit_kmeans(
    points: WeightedPoints,
    k_values: Sequence[int],
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    grid: GridSummary | None = None,
) -> dict[int, list[Cluster]]:
    """Fit k-means for each ``k``, returning non-empty clusters by descending last coordinate.

    Each fit is initialized from the points' ``grid``, then iterates over all points to convergence.
    A fit has fewer than ``k`` clusters only if there are fewer than ``k`` distinct points.
    """
    with _cache_points(points) as cached_points:
        grid = grid or GridSummary.of(cached_points)
        initial_centres = {
            k: initialize_centroids(*grid, k, seed, SEED_ATTEMPTS, max_iterations)
            for k in k_values
        }
        return _run_lloyd_iterations(cached_points, initial_centres, max_iterations)


@contextmanager
def _cache_points(points: WeightedPoints) -> Iterator[WeightedPoints]:
    with cached(
        points.rows.selectExpr(*points.columns, f"{points.weight} AS weight")
    ) as df:
        yield WeightedPoints(df, points.columns, "weight")


def _run_lloyd_iterations(
    points: WeightedPoints, initial_centres: dict[int, np.ndarray], max_iterations: int
) -> dict[int, list[Cluster]]:
    active = {
        k: [*map(tuple, centres.tolist())] for k, centres in initial_centres.items()
    }
    fits = {}
    for _ in range(max_iterations):
        for k, stats in zip(
            list(active), compute_cluster_stats(points, list(active.values()))
        ):
            clusters = [cluster for cluster in stats if cluster.weight]
            fits[k] = clusters
            extra_centres = (
                _find_farthest_point(points, get_centres(clusters))
                if len(clusters) < k
                else []
            )
            if extra_centres or any(cluster.shift > TOLERANCE for cluster in clusters):
                centres = [cluster.mean for cluster in clusters] + extra_centres
                active[k] = sorted(
                    centres, key=lambda centre: centre[::-1], reverse=True
                )
            else:
                del active[k]
        if not active:
            break
    return fits


def _find_farthest_point(
    points: WeightedPoints, centres: Sequence[Point]
) -> list[Point]:
    """Find the point farthest from ``centres``, to initialize a missing cluster.

    Returns a single-element list, or an empty list if every point coincides with a centre.
    """
    distance = f"coalesce(array_min({squared_distances(points.columns, centres)}), 1)"
    farthest = (
        points.rows.where(f"{distance} > {NO_SHIFT**2}")
        .orderBy(F.expr(distance).desc(), *points.columns)
        .select(*points.columns)
    )
    return [tuple(row) for row in farthest.take(1)]


def _weighted_mean_exprs(columns: Sequence[str]) -> list[str]:
    return ["sum(weight)", *[f"sum(weight * {name}) / sum(weight)" for name in columns]]
