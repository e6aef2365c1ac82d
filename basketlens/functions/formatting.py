"""Number formatting for display. All functions apply half-even rounding to the exact value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return F.format_number(count, 0)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_decimal(number: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separator, e.g. ``1200.2``."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", number, F.lit(pattern))
