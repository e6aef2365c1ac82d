"""Tests that tree models predict once per cell (bin combination) in each block of rows."""

import numpy as np

from basketlens.models.binning import label_by_cell
from tests.support import make_df


def test_classifies_each_cell_once_across_batches(spark):
    lines_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id AS price", "id % 2 AS quantity"
    )
    edges = {"price": [9_999.0, 19_999.0], "quantity": [0.0]}
    cell_count = label_by_cell(
        edges, lambda bins: np.full(bins.shape[1], bins.shape[1])
    )
    assert lines_df.select(cell_count).distinct().collect() == [(6,)]


def test_labels_stay_aligned_with_rows_across_blocks(spark):
    lines_df = spark.range(230_000, numPartitions=1).selectExpr(
        "id % 3 AS price", "id % 2 AS units"
    )
    label = label_by_cell(
        {"price": [0.0, 1.0], "units": [0.0]}, lambda bins: 2 * bins[0] + bins[1]
    )
    assert (
        lines_df.withColumn("label", label).where("label = 2 * price + units").count()
        == 230_000
    )


def test_bins_are_right_inclusive_and_missing_values_use_last_bin(spark):
    lines_df = make_df(spark, price=[-np.inf, 1.0, 1.5, 2.0, 2.5, np.nan, None])
    labels_df = lines_df.select(
        label_by_cell({"price": [1.0, 2.0]}, lambda bins: bins[0])
    )
    assert [label for (label,) in labels_df.collect()] == [0, 0, 1, 1, 2, 2, 2]
