"""Hash-based sampling that is deterministic across runs and independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import quoted
from basketlens.operators.cleaning import prepare_scoring_lines, valid_lines
from basketlens.operators.customers import attach_scores, score_customers

SEED = 42
_SAMPLE_HASH_BITS = 53


def is_sampled(columns: Sequence[str], fraction: float, seed: int = SEED) -> Column:
    """Return a deterministic predicate on ``columns`` that is true with probability ``fraction``.

    ``DataFrame.sample`` depends on a row's position in its partition, which varies between runs
    after a shuffle. This samples on a hash of the column values instead.
    """
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(quoted, columns)), 64 - _SAMPLE_HASH_BITS
    )
    return sample_hash < int(min(fraction, 1) * 2**_SAMPLE_HASH_BITS)


def sample_rows(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each distinct row, along with all its duplicates, with probability ``fraction``."""
    return df.where(is_sampled(df.columns, fraction, seed))


def sample_scored_lines(
    raw_df: DataFrame, size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` scored lines, or return all of them if there are at most ``size``.

    Scores are computed from all lines. Sampling is applied to raw rows, so lines that become
    duplicates after cleaning are sampled independently, and only sampled rows are cleaned again.
    """
    scores_df = score_customers(prepare_scoring_lines(valid_lines(raw_df)))
    line_count = scores_df.agg(F.sum("lines")).first()[0] or size
    sampled_df = sample_rows(raw_df, size / line_count, seed)
    return attach_scores(prepare_scoring_lines(valid_lines(sampled_df)), scores_df)
