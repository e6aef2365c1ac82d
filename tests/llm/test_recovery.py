"""Tests that corpus queries with shuffles return the same rows when stages are recomputed."""

import pytest

from basketlens.llm import queries
from basketlens.sources.scratch import scratch_scope
from tests.executor_loss import losing_shuffles


@scratch_scope()
def rows_of(query, spark, data_dir):
    return sorted(query(spark, data_dir).collect(), key=str)


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.language_id,
        queries.nearest_neighbours,
        queries.source_mixing,
        queries.bpe_round_trip,
        queries.substring_dedup,
        queries.suffix_dedup,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = rows_of(query, spark, sample_dir)
    assert expected
    for loss_interval in 3, 2, 1, 1, 1:
        with losing_shuffles(spark, loss_interval) as retried:
            assert rows_of(query, spark, sample_dir) == expected
        if retried:
            return
    pytest.skip("Every loss came after the output had been read")
