"""Feature binning and tree training tests against naive reference implementations."""

import numpy as np
import pytest

from basketlens.models import splits
from basketlens.models.binning import count_cells
from basketlens.models.forest import grow_forest
from tests.support import make_df


def test_bootstrap_sample_is_drawn_once_per_tree(spark, monkeypatch):
    original_draw_lines = splits.draw_lines
    call_count = spark.sparkContext.accumulator(0)

    def draw_lines_spy(row_counts, seed):
        call_count.add(1)
        return original_draw_lines(row_counts, seed)

    monkeypatch.setattr(splits, "draw_lines", draw_lines_spy)
    cells_df = make_df(
        spark, price=[0, 1, 2, 3], label=[0, 1, 0, 1], lines=[5, 500, 5, 50_000]
    )
    grow_forest(
        cells_df, {"price": [1.0, 2.0, 3.0]}, classes=2, trees=7, depth=3, seed=1
    )
    assert call_count.value == 7


@pytest.mark.parametrize("depth", [0, 4, 9])
def test_class_histogram_matches_per_cell_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    shape = (2**depth, 3, 32, 64)
    bins = rng.integers(32, size=(5, 400))
    labels = rng.integers(64, size=400)
    row_counts = rng.choice([1, 250, 10**10], 400)
    levels = [rng.integers([[5], [32]], size=(2, 2**level)) for level in range(depth)]
    candidate_features = rng.random((2**depth, 5)).argsort()[:, :3]
    expected = np.zeros(shape)
    for cell, label, weight in zip(
        bins.T, labels, np.random.default_rng([7]).poisson(row_counts)
    ):
        node = 0
        for features, thresholds in levels:
            node = 2 * node + (cell[features[node]] > thresholds[node])
        expected[node, range(3), cell[candidate_features[node]], label] += weight
    bootstrap_sample = splits.draw_lines(row_counts, [7])
    histogram = splits.build_class_histogram(
        bins.astype(np.uint8),
        labels,
        bootstrap_sample,
        levels,
        candidate_features,
        shape,
    )
    assert np.array_equal(np.bincount(*histogram, expected.size), expected.ravel())


@pytest.mark.parametrize("count", [0, 1, 5, 16, 31])
def test_bin_assignment_matches_searchsorted(spark, count):
    values = [*np.arange(-1, 33, 0.5), -np.inf, np.inf, np.nan, None]
    df = make_df(spark, price=values, place=range(len(values)))
    edges = [*map(float, range(count))]
    actual = count_cells(df, {"price": edges}, "place").orderBy("place").collect()
    assert [row.price for row in actual] == [
        *np.searchsorted(edges, np.array(values, float))
    ]
