"""Test the logistic regression loss and gradient against double-precision reference formulas."""

from functools import reduce

import numpy as np
import pytest

from basketlens.models import logistic
from tests.support import make_df


class LocalBlocks(list):
    """In-process stand-in for an RDD of blocks that supports `aggregate`."""

    def aggregate(self, zero_value, seq_op, _):
        return reduce(seq_op, self, zero_value)


@pytest.mark.parametrize("is_sorted", [False, True])
@pytest.mark.parametrize(("scale", "noise"), [(0.1, 1), (30, 1), (30, 300)])
def test_loss_and_gradient_match_reference_across_row_orders_and_scales(
    is_sorted, scale, noise
):
    rng = np.random.default_rng(0)
    weights = scale * rng.normal(size=(4, 6))
    features = rng.normal(size=(6, 20_000))
    features[-1] = 1
    margins = weights @ features
    labels = (margins + noise * rng.gumbel(size=margins.shape)).argmax(axis=0)
    log_probs = margins - np.logaddexp.reduce(margins)
    one_hot = np.eye(4)[labels].T
    block = np.vstack([features[:-1], labels]).astype(np.float32)
    block = block[:, labels.argsort()] if is_sorted else block
    loss, gradient = logistic.summed_loss(LocalBlocks([block]), weights)
    assert loss == pytest.approx(-(log_probs * one_hot).sum(), rel=1e-5)
    assert np.allclose(
        gradient, (np.exp(log_probs) - one_hot) @ features.T, rtol=1e-4, atol=0.01
    )


def test_large_block_is_sorted_by_label_and_preserves_all_rows(spark, monkeypatch):
    original_summed_loss = logistic.summed_loss
    captured_blocks = []

    def summed_loss_spy(blocks, weights):
        captured_blocks[:] = blocks.collect()
        return original_summed_loss(blocks, weights)

    monkeypatch.setattr(logistic, "summed_loss", summed_loss_spy)
    labels = np.arange(6000) % 2
    training_df = make_df(spark, price=labels - 0.5, label=labels).coalesce(1)
    logistic.fit_softmax(training_df, ["price"], [3000, 3000], max_iterations=1)
    ((prices, block_labels),) = captured_blocks
    assert np.array_equal(block_labels, np.sort(labels)) and np.array_equal(
        prices > 0, block_labels
    )
