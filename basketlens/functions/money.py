"""Monetary calculations using exact decimals.

Floating-point sums depend on the order of addition, which is non-deterministic on a cluster and
can change a customer's tier or quartile between runs. Decimal sums are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(18,6)"
AMOUNT = "decimal(38,6)"

# Minimum total spend for the Medium and High tiers, respectively.
SPEND_TIER_BOUNDS = (100, 1000)


def exact_price() -> Column:
    """Cast ``unit_price`` to a decimal, rounding half up to six places."""
    return F.col("unit_price").cast(PRICE)


def line_total() -> Column:
    """Multiply ``quantity`` by the decimal unit price."""
    return F.col("quantity") * exact_price()


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles (decimal division would lose precision); null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def growth_percent(revenue: Column, previous_revenue: Column) -> Column:
    """Return the percentage change in revenue, or 0 if ``previous_revenue`` is null or zero."""
    return F.coalesce((ratio(revenue, previous_revenue) - 1) * 100, F.lit(0.0))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Return ``total / count`` with half-even rounding to two decimal places.

    Rounding is based on the remainder because a decimal quotient is already rounded to six
    places, which can produce false ties.
    """
    cents = total.cast(AMOUNT) * 100
    remainder = F.pmod(cents, count)
    floor_cents = (cents - remainder) / count
    midpoint_offset = remainder * 2 - count
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (F.pmod(floor_cents, 2) == 1)
    )
    return ((floor_cents + should_round_up.cast("int")) / 100).cast("decimal(34,2)")


def spend_tier(spend: Column, bounds: tuple[int, int] = SPEND_TIER_BOUNDS) -> Column:
    """Classify a customer's total spend as Low, Medium or High."""
    medium_min, high_min = bounds
    return (
        F.when(spend >= high_min, "High")
        .when(spend >= medium_min, "Medium")
        .otherwise("Low")
    )
