"""A random forest trained on per-cell line counts, equivalent to training on individual lines.

Poisson bootstrapping samples each line Poisson(1) times per tree, so a cell of n lines gets a
Poisson(n) weight. MLlib cannot do this: it would keep or drop each weighted cell as a whole.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.models import splits
from basketlens.models.binning import BINS, Edges, label_by_cell
from basketlens.models.blocks import BLOCK_ROWS, cached_blocks

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(splits)


@dataclass(frozen=True)
class Forest:
    """A fitted forest: ``trees`` as per-level splits, and class ``shares`` by tree and leaf."""

    edges: Edges
    trees: list[list[np.ndarray]]
    shares: np.ndarray

    def label(self) -> Column:
        """Return an expression that predicts the label from a row's feature columns."""
        trees, shares = self.trees, self.shares
        return label_by_cell(
            self.edges, lambda bins: splits.predict_by_soft_vote(bins, trees, shares)
        )

    def to_tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Serialize to two DataFrames: one with a row per feature, and one with a row per tree."""
        bins = {
            "place": range(len(self.edges)),
            "feature": list(self.edges),
            "edges": pa.array(self.edges.values(), pa.list_(pa.float64())),
        }
        trees = {
            "tree": range(len(self.trees)),
            "levels": [[level.tolist() for level in levels] for levels in self.trees],
            "shares": self.shares.tolist(),
        }
        return spark.createDataFrame(pa.table(bins)), spark.createDataFrame(
            pa.table(trees)
        )

    @classmethod
    def from_tables(cls, bins: DataFrame, trees: DataFrame) -> Forest:
        """Deserialize a forest from the output of :meth:`to_tables`."""
        rows = sorted(trees.collect())
        return cls(
            {row.feature: row.edges for row in sorted(bins.collect())},
            [[np.array(level) for level in row.levels] for row in rows],
            np.array([row.shares for row in rows], np.float32),
        )


def grow_forest(
    cells: DataFrame, edges: Edges, classes: int, trees: int, depth: int, seed: int
) -> Forest:
    """Train all trees together, one level per pass. ``cells`` must have ``label`` and ``lines``."""
    if min(trees, depth) < 1:
        raise ValueError("A forest needs at least one tree and a depth of at least 1")
    # Seeded sampling is reproducible only if the blocks and their row order are deterministic.
    columns = [*edges, "label", "lines"]
    num_tasks = math.ceil(cells.count() / BLOCK_ROWS)
    ordered = (
        cells.select(columns)
        .repartition(num_tasks, *columns)
        .sortWithinPartitions(columns)
    )
    tree_levels, seed = [[] for _ in range(trees)], seed % 2**64

    def bootstrap_block(block):
        line_counts = block[-1].astype(float)
        checksum = zlib.crc32(block)
        weights = [
            splits.draw_lines(line_counts, [seed, tree, checksum])
            for tree in range(trees)
        ]
        return (
            block[:-2].astype(np.uint8),
            block[-2].astype(np.min_scalar_type(classes)),
            weights,
        )

    with cached_blocks(ordered, np.int64, bootstrap_block) as blocks:
        for _ in range(depth):
            new_levels, shares = zip(
                *_next_levels(blocks, tree_levels, len(edges), classes, seed)
            )
            tree_levels = [
                [*levels, level] for levels, level in zip(tree_levels, new_levels)
            ]
    return Forest(edges, tree_levels, np.array(shares))


def _next_levels(
    blocks: RDD, tree_levels: list, num_features: int, classes: int, seed: int
) -> list[tuple]:
    """Compute each tree's next level, using sqrt(``num_features``) candidate features per node."""
    depth = len(tree_levels[0])
    subset_size = math.ceil(math.sqrt(num_features))
    sort_keys = np.random.default_rng([seed, depth]).random(
        (len(tree_levels), 2**depth, num_features)
    )
    candidates = sort_keys.argsort(axis=2)[:, :, :subset_size]
    shape = (2**depth, subset_size, BINS, classes)

    def build_histograms(block):
        bins, labels, bootstrap_weights = block
        for tree, (levels, weights) in enumerate(zip(tree_levels, bootstrap_weights)):
            yield tree, splits.build_class_histogram(
                bins, labels, weights, levels, candidates[tree], shape
            )

    def select_splits(entry):
        tree, histogram = entry
        return tree, splits.find_best_splits(histogram, candidates[tree], shape)

    best_splits = (
        blocks.flatMap(build_histograms)
        .reduceByKey(splits.add_counts)
        .map(select_splits)
        .collectAsMap()
    )
    return [best_splits[tree] for tree in range(len(tree_levels))]
