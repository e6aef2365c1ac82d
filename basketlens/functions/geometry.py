"""Distance expressions between a row's feature columns and a small set of centroids.

Expressions are built as SQL strings because model fitting regenerates them on every iteration.
A string takes a single JVM call, whereas the equivalent Column expression tree takes hundreds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

Point = tuple[float, ...]


def double_literal(number: float) -> str:
    """Return ``number`` as a SQL double literal with full precision."""
    return f"({float(number)!r}D)"


def squared_distance(columns: Sequence[str], centroid: Point) -> str:
    """Build SQL for the squared Euclidean distance from a row to ``centroid``."""
    return _sum_of_squares(columns, map(double_literal, centroid))


def squared_distances(columns: Sequence[str], centroids: Sequence[Point]) -> str:
    """Build SQL for the array of squared distances from a row to each centroid."""
    distances = ", ".join(squared_distance(columns, centroid) for centroid in centroids)
    return f"cast(array({distances}) AS array<double>)"


def squared_distances_to(
    columns: Sequence[str], centroids: str, max_centroids: int
) -> str:
    """Like :func:`squared_distances`, for an array column; null-padded to ``max_centroids``."""
    distances = [
        _sum_of_squares(
            columns, [f"get({centroids}, {i})[{axis}]" for axis in range(len(columns))]
        )
        for i in range(max_centroids)
    ]
    return f"array({', '.join(distances)})"


def nearest_index(distances: str) -> str:
    """Build SQL for the zero-based index of the first minimum in ``distances``; null if none."""
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def nearest_centre(columns: Sequence[str], centroids: Sequence[Point]) -> str:
    """Build SQL for the index of a row's nearest centroid, breaking ties by lowest index."""
    return nearest_index(squared_distances(columns, centroids))


def _sum_of_squares(columns: Sequence[str], coordinates: Iterable[str]) -> str:
    diffs = [
        f"({name} - {coordinate})" for name, coordinate in zip(columns, coordinates)
    ]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"
