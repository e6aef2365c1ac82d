"""Outlier detection on line totals with Tukey's fences, 1.5 * IQR beyond the quartiles."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import sum_or_zero
from basketlens.operators.joins import join_lookup
from basketlens.operators.percentiles import (
    exact_percentiles,
    grouped_percentiles,
    value_counts,
)
from basketlens.sources.scratch import materialize

IQR_MULTIPLIER = Decimal("1.5")

# Fits any quartile of line totals, with spare precision to compute the fences without rounding.
_QUARTILE_TYPE = "decimal(31,8)"


class Quartiles(NamedTuple):
    """The first and third quartiles of line totals; ``None`` for empty input."""

    q1: Decimal | None
    q3: Decimal | None


def exact_quartiles(lines: DataFrame) -> Quartiles:
    """Compute the exact interpolated quartiles of ``total_price`` in a materialized table."""
    return Quartiles(*exact_percentiles(lines, "total_price", (25, 75)))


def approx_quartiles(lines: DataFrame, rank_error: float = 0.0005) -> Quartiles:
    """Estimate the quartiles of ``total_price`` within ``rank_error`` using a single-pass sketch."""
    quartiles_expr = F.percentile_approx(
        "total_price", [0.25, 0.75], int(1 / rank_error)
    )
    return Quartiles(*(lines.agg(quartiles_expr).first()[0] or (None, None)))


def _compute_fences(q1: Column, q3: Column) -> dict[str, Column]:
    q1 = q1.cast(_QUARTILE_TYPE)
    q3 = q3.cast(_QUARTILE_TYPE)
    iqr = q3 - q1
    margin = iqr * IQR_MULTIPLIER
    return {
        "q1": q1,
        "q3": q3,
        "iqr": iqr,
        "lower_fence": q1 - margin,
        "upper_fence": q3 + margin,
    }


def _is_between_fences(fences: dict[str, Column]) -> Column:
    return F.col("total_price").between(fences["lower_fence"], fences["upper_fence"])


def is_within_fences(quartiles: Quartiles) -> Column:
    """Return a predicate for lines whose total is within the fences (inclusive)."""
    return _is_between_fences(_compute_fences(*map(F.lit, quartiles)))


def with_fence_flag(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Add an ``is_within`` flag to a materialized table, using global or per-group fences."""
    if by is None:
        return lines.withColumn("is_within", is_within_fences(exact_quartiles(lines)))
    counts_df = value_counts(lines, by, F.col("total_price"))
    quartiles_df = materialize(
        grouped_percentiles(counts_df, by, {"_q1": 25, "_q3": 75})
    )
    is_within = _is_between_fences(_compute_fences(F.col("_q1"), F.col("_q3")))
    return (
        join_lookup(lines, quartiles_df, by)
        .withColumn("is_within", is_within)
        .drop("_q1", "_q3")
    )


def drop_outliers(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Filter a materialized table to the lines within the global or per-group fences."""
    return with_fence_flag(lines, by).where("is_within").drop("is_within")


def build_fence_report(lines: DataFrame, quartiles: Quartiles) -> DataFrame:
    """Build a single-row report of quartiles, fences, line counts and outlier revenue."""
    fences = _compute_fences(*map(F.lit, quartiles))
    total = F.col("total_price")
    is_below = total < fences["lower_fence"]
    is_above = total > fences["upper_fence"]
    return lines.agg(
        F.count("*").alias("lines"),
        *[expr.alias(name) for name, expr in fences.items()],
        F.count_if(is_below).alias("lines_below"),
        F.count_if(is_above).alias("lines_above"),
        F.count_if(_is_between_fences(fences)).alias("lines_kept"),
        sum_or_zero(F.when(is_below | is_above, total)).alias("revenue_outside"),
    )
