"""Compute median prices and repair prices whose decimal point is off by two places.

With ``by``, products are keyed by both group and stock code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.functions.money import exact_price
from basketlens.operators.joins import join_lookup
from basketlens.operators.percentiles import grouped_percentiles
from basketlens.sizing import fits_broadcast
from basketlens.sources.scratch import materialize

PRICE_ERROR_FACTOR = 100


def _product_key_columns(by: str | None) -> list[str]:
    return [*group_columns(by), "stock_code"]


def count_prices(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Count ``lines`` per product and unit price. Even best sellers have few distinct prices."""
    return lines.groupBy(*_product_key_columns(by), "unit_price").agg(
        F.count("*").alias("lines")
    )


def compute_median_prices(
    price_counts_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Compute ``lines`` and the exact ``median_price`` per product from :func:`count_prices`."""
    counts_df = price_counts_df.select(
        *_product_key_columns(by), exact_price().alias("value"), "lines"
    )
    return grouped_percentiles(
        counts_df, _product_key_columns(by), {"median_price": 50}
    )


def approx_median_prices(lines: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Compute ``lines`` and an approximate ``median_price`` per product in a single shuffle."""
    # Rounding preserves order, so only the selected price needs to be rounded.
    approx_median = F.percentile_approx("unit_price", 0.5, int(1 / rank_error))
    return (
        lines.groupBy("stock_code")
        .agg(F.count("*").alias("lines"), approx_median.alias("unit_price"))
        .select("stock_code", "lines", exact_price().alias("median_price"))
    )


def with_price_check(
    lines: DataFrame, medians_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Join ``median_price`` from a materialized table and add ``action`` and ``repaired_price``.

    A price above 100 times its product's median is ``divided`` by 100, and one below 1/100 of the
    median is ``multiplied`` by 100. Both columns are null for other prices and unknown products.
    """
    price = exact_price()
    median = F.col("median_price")
    scaled_down = price * (1 / Decimal(PRICE_ERROR_FACTOR))
    scaled_up = price * PRICE_ERROR_FACTOR
    too_high = scaled_down > median
    too_low = scaled_up < median
    return join_lookup(
        lines, medians_df, _product_key_columns(by), how="left"
    ).withColumns(
        {
            "action": F.when(too_high, "divided").when(too_low, "multiplied"),
            "repaired_price": F.when(too_high, scaled_down).when(too_low, scaled_up),
        }
    )


def prune_medians_for_repairs(
    price_counts_df: DataFrame, medians_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Return a materialized lookup covering all repairs to the lines counted by :func:`count_prices`.

    Few products have a price to repair. If their medians fit the broadcast limit but the full
    ``medians_df`` does not, the others are dropped to avoid shuffling the lines by product.
    """
    if fits_broadcast(medians_df):
        return medians_df
    mispriced_df = with_price_check(
        price_counts_df.drop("lines"), medians_df, by
    ).where("action IS NOT NULL")
    pruned_df = materialize(
        medians_df.join(
            mispriced_df.select(_product_key_columns(by)),
            _product_key_columns(by),
            "left_semi",
        )
    )
    return pruned_df if fits_broadcast(pruned_df) else medians_df


def price_repairs(lines: DataFrame, medians_df: DataFrame) -> DataFrame:
    """Return the lines whose price needs repair, with the resulting ``repaired_total``."""
    return (
        with_price_check(lines, medians_df)
        .where("action IS NOT NULL")
        .withColumn("repaired_total", F.expr("quantity * repaired_price"))
    )


def repair_prices(
    lines: DataFrame,
    medians_df: DataFrame,
    recompute_total: bool = False,
    by: str | None = None,
) -> DataFrame:
    """Apply a single correction to each ``unit_price`` that needs repair.

    ``total_price`` is the invoiced amount, so revenue changes only with ``recompute_total``.
    """
    repairs = {"unit_price": F.expr("coalesce(double(repaired_price), unit_price)")}
    if recompute_total:
        repairs["total_price"] = F.expr(
            "coalesce(quantity * repaired_price, total_price)"
        )
    checked_df = with_price_check(lines, medians_df, by)
    return checked_df.withColumns(repairs).drop(
        "median_price", "action", "repaired_price"
    )
