"""Bisecting k-means: top-down clustering by repeated two-way splits."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.geometry import nearest_centre
from basketlens.models.kmeans import (
    SEED,
    GridSummary,
    WeightedPoints,
    get_centres,
    fit_kmeans,
)


class _Branch(NamedTuple):
    test: str
    weight: int
    grid: GridSummary


def fit_bisecting(
    points: WeightedPoints, k: int, seed: int = SEED, max_iterations: int = 20
) -> Column:
    """Bisect clusters level by level, in descending weight order, until there are ``k``.

    Returns a column expression for the cluster ID. Clusters of identical points are not split.
    All splits are initialized from the same grid summary.
    """
    level = [_Branch("true", 0, GridSummary.of(points))]
    leaves = []
    num_clusters = 1
    while level:
        parents = sorted(level, key=lambda branch: -branch.weight)
        level = []
        for parent in parents:
            children = (
                _split_cluster(points, parent, seed, max_iterations)
                if num_clusters < k
                else []
            )
            if len(children) == 2:
                level += children
                num_clusters += 1
            else:
                leaves.append(parent)
    return F.coalesce(*[F.when(F.expr(leaf.test), i) for i, leaf in enumerate(leaves)])


def _split_cluster(
    points: WeightedPoints, parent: _Branch, seed: int, max_iterations: int
) -> list[_Branch]:
    members = replace(points, rows=points.rows.where(parent.test))
    children = fit_kmeans(members, [2], seed, max_iterations, parent.grid)[2]
    centres = get_centres(children)
    predicate_prefix = f"{parent.test} AND {nearest_centre(points.columns, centres)}"
    return [
        _Branch(
            f"{predicate_prefix} = {i}",
            child.weight,
            parent.grid.nearest_to(centres, i),
        )
        for i, child in enumerate(children)
    ]
