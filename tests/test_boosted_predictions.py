"""Tests that boosted tree predictions per cell (bin combination) match MLlib's per-row output."""

import numpy as np
from pyspark.ml.functions import array_to_vector

from basketlens.models.classifiers import FEATURES, fit_boosted_trees
from tests.support import make_df


def test_predicts_score_nearest_to_mllib_estimates(spark, capsys):
    rng = np.random.default_rng(0)
    features = rng.random((5, 600))
    digits = (1 + 3 * features[:3] + features[3:].mean(axis=0)).astype(int).astype(str)
    lines_df = make_df(
        spark, **dict(zip(FEATURES, features)), rfm_score=[*map("".join, digits.T)]
    )
    classifier = fit_boosted_trees(lines_df, max_iterations=3, min_gain=None)

    bins = (
        np.array([*map(np.searchsorted, classifier.edges.values(), features)]).T + 1.0
    )
    vectors_df = make_df(spark, bins=bins.tolist()).select(
        array_to_vector("bins").alias("features")
    )
    for model in classifier.models:
        vectors_df = model.transform(vectors_df)
    estimates = np.array(vectors_df.drop("features").collect())
    diffs = estimates[:, None] - np.array([*map(list, classifier.scores)], float)
    expected = [
        classifier.scores[label] for label in (diffs**2).sum(axis=2).argmin(axis=1)
    ]

    predictions_df = classifier(lines_df)
    assert [row.predicted_score for row in predictions_df.collect()] == expected
    predictions_df.explain(extended=True)
    assert "features" not in capsys.readouterr().out
