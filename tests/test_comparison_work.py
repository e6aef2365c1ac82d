"""Tests that model comparison avoids redundant computation and matches row-level results."""

import numpy as np
import pytest

from basketlens.jobs import modelling
from basketlens.jobs.scoring import score_lines
from basketlens.models import factors, logistic
from basketlens.models.classifiers import (
    CLASSIFIERS,
    FEATURES,
    TREE_MODELS,
    fit_logistic,
)
from basketlens.operators import cleaning
from basketlens.sources.transactions import TransactionSource
from tests.support import Line, make_df, write_table


def make_customer_lines(rng, size=20_000):
    """Sample five features per line: three from one of 500 customers, two from one of 100 purchases."""
    customers = rng.normal(size=(3, 500))
    purchases = rng.normal(size=(2, 100))
    samples = [
        rng.choice(population, size, axis=1) for population in (customers, purchases)
    ]
    return np.vstack(samples).astype(np.float32).astype(float)


@pytest.mark.parametrize(("scale", "noise"), [(0.1, 1), (3, 1), (30, 1), (30, 300)])
def test_factorized_loss_and_gradient_match_reference_at_any_logit_scale(
    spark, scale, noise
):
    rng = np.random.default_rng(0)
    weights = scale * rng.normal(size=(4, 6))
    features = np.vstack([make_customer_lines(rng), np.ones(20_000)])
    logits = weights @ features
    labels = (logits + noise * rng.gumbel(size=logits.shape)).argmax(axis=0)
    log_probs = logits - np.logaddexp.reduce(logits)
    one_hot = np.eye(4)[labels].T
    block = factors.factorize(
        np.vstack([features[:-1], labels]).astype(np.float32), shared=3
    )
    loss, gradient = logistic.summed_loss(
        spark.sparkContext.parallelize([block], 1), weights
    )
    assert loss == pytest.approx(-(log_probs * one_hot).sum(), rel=1e-5)
    assert np.allclose(
        gradient, (np.exp(log_probs) - one_hot) @ features.T, rtol=1e-4, atol=0.01
    )


def test_skips_factorization_when_rows_share_no_values():
    assert (
        factors.factorize(np.random.default_rng(0).random((6, 100), np.float32), 3)
        is None
    )


def test_logistic_fit_factorizes_by_customer_and_purchase_and_counts_all_rows(
    spark, monkeypatch
):
    original_summed_loss = logistic.summed_loss
    captured_blocks = []

    def summed_loss_spy(blocks, weights):
        captured_blocks[:] = blocks.collect()
        return original_summed_loss(blocks, weights)

    monkeypatch.setattr(logistic, "summed_loss", summed_loss_spy)
    features = make_customer_lines(np.random.default_rng(0))
    scores = np.where(features[0] > 0, "111", "444")
    lines_df = make_df(
        spark, **dict(zip(FEATURES, features)), rfm_score=scores
    ).coalesce(1)
    fit_logistic(lines_df.selectExpr("*", "explode(sequence(1, 20))"), max_iterations=1)
    ((customer_factors, purchase_factors, _, _, row_counts),) = captured_blocks
    assert (customer_factors.shape[1], purchase_factors.shape[1], row_counts.sum()) == (
        500,
        100,
        400_000,
    )


def test_blocks_from_skewed_partitions_are_rebalanced_across_cores(spark, monkeypatch):
    original_summed_loss = logistic.summed_loss
    captured_partitions = []

    def summed_loss_spy(blocks, weights):
        captured_partitions[:] = blocks.glom().collect()
        return original_summed_loss(blocks, weights)

    skewed_df = spark.range(800_000, numPartitions=2).where("id < 400000")
    train_df = skewed_df.selectExpr(
        "id % 7 AS visits", "id % 5 AS price", "int(id % 35 < 9) AS label"
    )
    args = train_df, ["visits", "price"], [297_139, 102_861], 2
    expected = logistic.fit_softmax(*args).weights
    monkeypatch.setattr(logistic, "summed_loss", summed_loss_spy)
    monkeypatch.setattr(logistic, "_LINES_PER_BLOCK", 20_000)
    assert np.allclose(
        logistic.fit_softmax(*args, shared=1).weights, expected, atol=1e-4
    )
    assert [
        sum(block[-1].sum() for block in partition) for partition in captured_partitions
    ] == [100_000] * 4


@pytest.mark.parametrize("model", TREE_MODELS)
def test_tree_metrics_on_binned_cells_match_row_level_metrics(
    spark, monkeypatch, model
):
    prices = np.arange(3200.0)
    scores = np.where(
        prices + np.random.default_rng(0).normal(0, 400, 3200) < 1000, "111", "444"
    )
    constant_features = dict.fromkeys(FEATURES, [1.0] * 3200)
    lines_df = make_df(
        spark, **constant_features | {"total_price": prices}, rfm_score=scores
    )
    captured = {}

    def fit(binned):
        predict = CLASSIFIERS[model](binned, 3)

        def predict_spy(df):
            captured.update(
                rows=df.count(), figures=modelling._overall_metrics(predict(lines_df))
            )
            return predict(df)

        return predict_spy

    monkeypatch.setattr(modelling, "CLASSIFIERS", {model: fit})
    metrics = modelling._classifier_trials(lines_df, lines_df)[model]()
    assert (
        metrics == pytest.approx(captured["figures"], rel=1e-12)
        and metrics["accuracy"] < 1
    )
    assert captured["rows"] <= 64


def test_scoring_does_not_copy_parquet_input(spark, tmp_path, monkeypatch):
    original_materialize = cleaning.materialize
    materialize_calls = []

    def materialize_spy(df, options):
        materialize_calls.append(df.columns)
        return original_materialize(df, options)

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    path = tmp_path / "lines.parquet"
    write_table(
        path, "invoice_lines", [Line("1"), Line("1"), Line("2"), Line(quantity=0)]
    )
    store = score_lines(
        spark, TransactionSource(str(path), "parquet"), str(tmp_path / "out")
    )
    assert [
        store.latest(table).count() for table in ("scored_lines", "quarantine")
    ] == [2, 1]
    assert len(materialize_calls) == 1
