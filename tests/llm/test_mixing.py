"""Tests for temperature-based source mixing, with weights and budgets verified in NumPy."""

import random

import numpy as np
import pandas as pd
import pytest

from basketlens.llm.mixing import mix_sources, source_budgets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, split_words
from tests.support import collect_multiset, make_df

SOURCE_SIZES = {"web": 1500, "books": 300, "code": 120, None: 60}


def make_corpus(spark, partitions=3):
    rng = random.Random(0)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = ["word\n" * rng.randint(1, 20) for _ in sources]
    return make_documents(spark, texts, partitions=partitions, source=sources)


def normalized_entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


@pytest.mark.parametrize(
    ("target", "max_epochs", "binding"),
    [(0.9, 99, "entropy"), (1, 3, "epochs"), (0.1, 3, None)],
)
def test_exponent_decreases_until_entropy_target_or_epoch_limit(
    spark, target, max_epochs, binding
):
    token_counts = np.array([900_000, 60_000, 30_000, 10_000])
    budgets = source_budgets(
        make_df(spark, held=token_counts), target, max_epochs, 1.0
    ).toPandas()
    exponents = np.diff(np.log(budgets.weight)) / np.diff(np.log(token_counts))
    assert budgets.weight.sum() == pytest.approx(1) and np.allclose(
        exponents, exponents[0]
    )
    assert budgets.budget.sum() == pytest.approx(token_counts.sum(), abs=4)
    assert (normalized_entropy(budgets.weight) == pytest.approx(target)) == (
        binding == "entropy"
    )
    assert ((budgets.budget / token_counts).max() == max_epochs) == (
        binding == "epochs"
    )
    assert (exponents[0] == pytest.approx(1)) == (binding is None)


@pytest.mark.usefixtures("cluster_like")
def test_sampling_fills_budgets_by_epoch_regardless_of_partitioning(spark):
    options = {"target_entropy": 0.95, "max_epochs": 9, "block_documents": 16}
    mixed = mix_sources(make_corpus(spark), **options)
    assert collect_multiset(mixed) == collect_multiset(
        mix_sources(make_corpus(spark, partitions=5), **options)
    )
    sampled = mixed.toPandas().fillna("none")
    total_tokens = sum(
        len(split_words(row.text)) for row in make_corpus(spark).collect()
    )
    weights = sampled.groupby("source").weight.first()
    assert normalized_entropy(weights) == pytest.approx(0.95)
    assert (
        sampled.groupby("source").n_tokens.sum() - weights * total_tokens
    ).abs().max() <= 10.5

    assert not sampled.duplicated(["doc_id", "epoch"]).any()
    smallest_source = sampled[sampled.source == "none"].sort_values("progress")
    first_epoch, second_epoch, *_ = (
        list(doc_ids) for _, doc_ids in smallest_source.groupby("epoch").doc_id
    )
    assert (
        sorted(first_epoch) == sorted(second_epoch)
        and first_epoch != second_epoch
        and len(first_epoch) == SOURCE_SIZES[None]
    )
    assert smallest_source.epoch.is_monotonic_increasing
    early_tokens = sampled[sampled.progress < 0.3].groupby("source").n_tokens.sum()
    pd.testing.assert_series_equal(
        early_tokens / early_tokens.sum(), weights, atol=0.01, check_names=False
    )
    assert 650 < sampled[sampled.source == "web"].doc_id.mean() < 850


def test_single_source_with_edge_case_rows_is_sampled_once(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000] * 2
    docs = make_documents(
        spark, texts, ids=[None] * len(texts), source=[None] * len(texts)
    )
    mixed = mix_sources(docs)
    actual = sorted(
        mixed.select("text", "n_tokens", "weight", "epoch", "row").collect()
    )
    expected = [
        (text, len(split_words(text)), 1, 0, "extra")
        for text in texts
        if split_words(text)
    ]
    assert actual == sorted(expected)
    assert "Python" not in mixed._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_documents(spark, [], source=[])).collect() == []


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="budget_share"):
        mix_sources(make_corpus(spark), max_epochs=1, budget_share=2)
