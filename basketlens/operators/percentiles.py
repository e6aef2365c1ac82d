"""Exact percentiles, interpolated linearly at zero-based sorted position ``p * (n - 1)``.

Spark's ``percentile`` and ``median`` hold every distinct value of a group in the memory of one
task. These functions return the same results for groups of any size and keep decimals exact.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.operators.ranking import with_positions
from basketlens.sizing import fits_broadcast

# Bins per factor of e in the initial histogram, giving under 12,000 bins for any decimal column.
_BINS_PER_MAGNITUDE = 64
# Number of sub-bins per unresolved bin in each refinement pass.
_BINS_PER_SPLIT = 1024
# Precision that Python's decimal arithmetic needs to be exact on any Spark decimal.
EXACT_DIGITS = 80


class _Bin(NamedTuple):
    low: Decimal
    high: Decimal
    size: int


def exact_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> list[Decimal | None]:
    """Compute global percentiles of a decimal column; each is ``None`` if it has no values.

    The data is never sorted. Each pass builds a bounded histogram, and the next pass refines only
    the bins that contain a target position, until each of those has a single distinct value.
    Monetary amounts typically take two passes, so ``df`` should be materialized.
    """
    value = F.col(column)
    log_bin_index = F.floor(
        F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_MAGNITUDE
    )
    bins = _compute_histogram(df, value, log_bin_index)
    count = sum(bin_.size for bin_ in bins)
    if count == 0:
        return [None] * len(percentiles)

    ranks = [divmod(percentile * (count - 1), 100) for percentile in percentiles]
    positions = {
        index + offset
        for index, remainder in ranks
        for offset in (0, min(remainder, 1))
    }
    while True:
        cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
        bin_by_position = {
            position: bins[bisect_right(cumulative_counts, position)]
            for position in positions
        }
        unresolved_bins = sorted(
            {bin_ for bin_ in bin_by_position.values() if bin_.low != bin_.high}
        )
        if not unresolved_bins:
            break
        sub_bins = _compute_histogram(df, value, _sub_bin_index(value, unresolved_bins))
        bins = sorted([bin_ for bin_ in bins if bin_ not in unresolved_bins] + sub_bins)

    results = []
    with localcontext(prec=EXACT_DIGITS):
        for index, remainder in ranks:
            lower, upper = (
                bin_by_position[index].low,
                bin_by_position[index + min(remainder, 1)].low,
            )
            results.append(lower + (upper - lower) * remainder / 100)
    return results


def _compute_histogram(df: DataFrame, value: Column, bin_index: Column) -> list[_Bin]:
    histogram_df = (
        df.groupBy(bin_index.alias("bin"))
        .agg(F.min(value), F.max(value), F.count(value))
        .where("bin IS NOT NULL")
    )
    return sorted(_Bin(*row[1:]) for row in histogram_df.collect())


def _sub_bin_index(value: Column, bins: Sequence[_Bin]) -> Column:
    """Return the index of the value's equal-width sub-bin, or null if it is outside ``bins``."""
    cases = []
    for index, (low, high, _) in enumerate(bins):
        sub_bin = F.floor(
            (value - low).cast("double") / float(high - low) * _BINS_PER_SPLIT
        )
        cases.append(F.when(value.between(low, high), sub_bin * len(bins) + index))
    return F.coalesce(*cases)


def value_counts(df: DataFrame, by: str, value: Column) -> DataFrame:
    """Count the ``lines`` for each distinct ``value`` in each group."""
    return df.groupBy(by, value.alias("value")).agg(F.count("*").alias("lines"))


def grouped_percentiles(
    counts_df: DataFrame, by: str | Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``lines`` and one column per named percentile for each :func:`value_counts` group.

    A value may appear more than once in the input.
    """
    by, agg_exprs = group_columns(by), []
    for name, percentile in percentiles.items():
        scaled_rank = f"({percentile} * (group_size - 1))"
        lower = f"max(if(position <= {scaled_rank} DIV 100, value, NULL))"
        upper = f"max(if(position <= ({scaled_rank} + 99) DIV 100, value, NULL))"
        fraction = f"cast(max({scaled_rank} % 100) * 0.01 AS decimal(2,2))"
        agg_exprs.append(
            F.expr(f"{lower} + ({upper} - {lower}) * {fraction} AS {name}")
        )
    return (
        _with_cumulative_counts(counts_df, by)
        .groupBy(by)
        .agg(F.max("group_size").alias("lines"), *agg_exprs)
    )


def _with_cumulative_counts(counts_df: DataFrame, by: list[str]) -> DataFrame:
    if not fits_broadcast(counts_df):
        return with_positions(
            counts_df, order_by=["value"], group_by=by, weight="lines"
        )
    # The whole table fits in one task, so no group needs range partitioning.
    group_window = Window.partitionBy(by)
    running_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    position = F.sum("lines").over(running_window) - F.col("lines")
    return counts_df.withColumns(
        {"position": position, "group_size": F.sum("lines").over(group_window)}
    )
