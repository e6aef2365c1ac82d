"""Three classifiers that predict a line's ``rfm_score`` from five numeric features.

Training uses every line; tree models discretize each feature into 32 quantile bins. The input is
scanned several times, so it should be materialized. Each ``fit_*`` returns a callable that adds
``predicted_score`` to a DataFrame of lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.models import splits
from basketlens.models.binning import (
    BINS,
    Edges,
    bins_to_values,
    count_cells,
    label_by_cell,
    quantile_edges,
)
from basketlens.models.forest import Forest, grow_forest
from basketlens.models.logistic import LinearModel, fit_softmax
from basketlens.parallel import run_concurrently
from basketlens.schema import METRICS
from basketlens.sizing import repartition_if_small

Predictor = Callable[[DataFrame], DataFrame]

SEED = 42
LINE_FEATURES = ("total_price", "quantity")
FEATURES = (*METRICS, *LINE_FEATURES)

# Matches a split or a leaf in an MLlib tree's debug string, which lists nodes in pre-order.
_TREE_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class ScoreClassifier:
    """Maps the labels predicted by ``model`` to ``scores``. A single class needs no model."""

    scores: Sequence[str]
    model: Forest | LinearModel | None = None

    def __call__(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_score``, which is null if the training set was empty."""
        if self.model is None:
            constant_score = F.lit(self.scores[0] if self.scores else None).cast(
                "string"
            )
            return lines.withColumn("predicted_score", constant_score)
        return lines.select("*", _label_to_score(self.model.label(), self.scores))


class BinnedDataset(NamedTuple):
    """Training data for tree models: bin ``edges``, counted ``cells`` and distinct ``scores``."""

    edges: Edges
    cells: DataFrame
    scores: Sequence[str]

    @classmethod
    def of(cls, lines: DataFrame | BinnedDataset) -> BinnedDataset:
        """Count lines by cell and score. The result can be reused across tree models."""
        if isinstance(lines, cls):
            return lines
        edges = quantile_edges(lines, FEATURES)
        cells = count_cells(lines, edges, "rfm_score")
        return cls(edges, cells, list(_class_sizes(cells)))

    def weighted_lines(self) -> DataFrame:
        """Return one row per cell and score, weighted by ``lines``.

        Trees make the same prediction for that row as for every line it represents.
        """
        return bins_to_values(self.cells, self.edges)


def label_index(score_counts: DataFrame) -> DataFrame:
    """Assign dense class labels to the scores (at most 64), by descending ``lines``, then score."""
    most_frequent_first = Window.orderBy(F.desc("lines"), "rfm_score")
    return (
        score_counts.groupBy("rfm_score")
        .agg(F.sum("lines").alias("lines"))
        .select(
            "rfm_score",
            F.col("rfm_score").cast("double").alias("score_numeric"),
            (F.row_number().over(most_frequent_first) - 1).alias("label"),
            "lines",
        )
    )


def fit_logistic(lines: DataFrame, max_iterations: int = 100) -> ScoreClassifier:
    """Fit a multinomial logistic regression with intercepts and no regularization."""
    sizes = _class_sizes(lines.withColumn("lines", F.lit(1)))
    scores = list(sizes)
    if len(scores) < 2:
        return ScoreClassifier(scores)
    training = _with_label(lines, scores)
    model = fit_softmax(
        training, FEATURES, [*sizes.values()], max_iterations, shared=len(METRICS)
    )
    return ScoreClassifier(scores, model)


def fit_forest(
    lines: DataFrame | BinnedDataset, trees: int = 100, depth: int = 5, seed: int = SEED
) -> ScoreClassifier:
    """Fit a random forest using Gini impurity and a separate bootstrap sample per tree."""
    edges, cells, scores = BinnedDataset.of(lines)
    if len(scores) < 2:
        return ScoreClassifier(scores)
    forest = grow_forest(
        _with_label(cells, scores), edges, len(scores), trees, depth, seed
    )
    return ScoreClassifier(scores, forest)


def fit_boosted_trees(
    lines: DataFrame | BinnedDataset,
    max_iterations: int = 100,
    depth: int = 5,
    learning_rate: float = 0.1,
    seed: int = SEED,
    min_gain: float | None = 0.01,
) -> Predictor:
    """Fit one gradient-boosted regressor per score digit, to predict the nearest known score.

    MLlib's GBT classifier is binary, and one-vs-rest would need 64 ensembles. A score is three
    ordinal digits, so three suffice. Each stops early once a new tree's relative reduction in
    training error is below ``min_gain``; pass ``None`` to disable early stopping.
    """
    edges, cells, scores = BinnedDataset.of(lines)
    if len(scores) < 2:
        return ScoreClassifier(scores)
    training, early_stop_params = (
        _with_feature_vector(repartition_if_small(cells, *FEATURES)),
        {},
    )
    if min_gain is not None:
        # MLlib's early stopping only checks validation rows, so duplicate each row for validation.
        training = training.withColumn(
            "measures_error", F.expr("explode(array(false, true))")
        )
        early_stop_params = {
            "validationIndicatorCol": "measures_error",
            "validationTol": min_gain,
        }

    def fit_digit(position: int) -> GBTRegressionModel:
        estimator = GBTRegressor(
            maxIter=max_iterations,
            maxDepth=depth,
            maxBins=BINS + 1,
            stepSize=learning_rate,
            seed=seed,
            weightCol="lines",
            predictionCol=f"digit_{position}",
            **early_stop_params,
        )
        digit = F.substring("rfm_score", position + 1, 1).cast("double")
        return estimator.fit(training.withColumn("label", digit))

    fit_jobs = [partial(fit_digit, position) for position in range(len(scores[0]))]
    return DigitEnsembles(
        scores, run_concurrently(cells.sparkSession, *fit_jobs), edges
    )


@dataclass(frozen=True)
class DigitEnsembles:
    """Predicts each digit with one of ``models``, then selects the nearest of ``scores``."""

    scores: Sequence[str]
    models: Sequence[GBTRegressionModel]
    edges: Edges

    def __call__(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_score``."""
        ensembles = [
            [*map(_tree_to_levels, model.trees, model.treeWeights)]
            for model in self.models
        ]
        score_digits = np.array([list(score) for score in self.scores], float)

        def classify(bins):
            predictions = [
                sum(
                    values.take(splits.traverse_tree(bins, levels))
                    for levels, values in trees
                )
                for trees in ensembles
            ]
            labels = np.zeros(bins.shape[1], np.int32)
            min_distance = np.full(bins.shape[1], np.inf)
            for label, digits in enumerate(score_digits):
                distances = sum(
                    (pred - digit) ** 2 for pred, digit in zip(predictions, digits)
                )
                labels[distances < min_distance] = label
                np.minimum(min_distance, distances, out=min_distance)
            return labels

        return lines.select(
            "*", _label_to_score(label_by_cell(self.edges, classify), self.scores)
        )


CLASSIFIERS: dict[str, Callable[[DataFrame], Predictor]] = {
    "logistic_regression": fit_logistic,
    "random_forest": fit_forest,
    "boosted_trees": fit_boosted_trees,
}
# Classifiers that also accept a BinnedDataset.
TREE_MODELS = ("random_forest", "boosted_trees")


def _class_sizes(score_counts: DataFrame) -> dict[str, int]:
    """Return the line count of each observed score, in label order."""
    labels = label_index(score_counts).select("label", "rfm_score", "lines")
    return {score: lines for _, score, lines in sorted(labels.collect())}


def _with_feature_vector(cells: DataFrame) -> DataFrame:
    # MLlib only estimates whether a feature is ever 0, so use one-based bins and reserve one for 0.
    bins = F.array([F.col(name) + 1.0 for name in FEATURES])
    return cells.withColumn("features", array_to_vector(bins))


def _tree_to_levels(
    tree: DecisionTreeRegressionModel, weight: float
) -> tuple[list, np.ndarray]:
    """Parse an MLlib tree into per-level splits on zero-based bins, and weighted leaf values."""
    nodes = iter(_TREE_NODE.findall(tree.toDebugString))
    levels = [np.zeros((2, 2**depth), int) for depth in range(tree.depth)]

    def parse_subtree(depth: int, node: int) -> list[float]:
        feature, threshold, prediction = next(nodes)
        if prediction:
            return [weight * float(prediction)] * 2 ** (len(levels) - depth)
        levels[depth][:, node] = int(feature), int(float(threshold)) - 1
        return parse_subtree(depth + 1, 2 * node) + parse_subtree(
            depth + 1, 2 * node + 1
        )

    return levels, np.array(parse_subtree(0, 0))


def _scores_array(scores: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(scores)), ",")


def _with_label(df: DataFrame, scores: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "label", F.array_position(_scores_array(scores), F.col("rfm_score")) - 1
    )


def _label_to_score(label: Column, scores: Sequence[str]) -> Column:
    return F.get(_scores_array(scores), label.cast("int")).alias("predicted_score")
