"""Test that training lines are prepared with minimal shuffling. Descriptions are synthetic."""

import random

import pytest

from basketlens.operators.cleaning import valid_lines, get_valid_lines_low_shuffle
from basketlens.plans import inputs
from tests.support import Line, collect_multiset, measure_shuffle_bytes, write_table

pytestmark = pytest.mark.usefixtures("cluster_like")

LINES, TEXT_BYTES = 2000, 1000


def test_low_shuffle_cleaning_matches_valid_lines(spark, awkward_dir):
    raw_df = inputs.load_raw_lines(spark, awkward_dir)
    expected = collect_multiset(valid_lines(raw_df))
    assert collect_multiset(get_valid_lines_low_shuffle(raw_df)) == expected
    assert (
        collect_multiset(get_valid_lines_low_shuffle(raw_df.union(raw_df))) == expected
    )


def test_large_ledger_shuffles_only_duplicate_lines(spark, tmp_path):
    rng, results = random.Random(0), []
    lines = [
        Line(description=rng.randbytes(TEXT_BYTES // 2).hex()) for _ in range(LINES)
    ]
    write_table(tmp_path / "invoice_lines.parquet", "invoice_lines", lines + lines[:3])
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.append(inputs.materialize_scoring_lines(spark, str(tmp_path))),
    )
    assert 0 < shuffle_bytes < LINES * TEXT_BYTES / 4
    assert results[0].count() == LINES
