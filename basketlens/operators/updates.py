"""Incremental updates to the stored customer and monthly tables, using only new lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_days
from basketlens.functions.money import AMOUNT
from basketlens.functions.text import scoring_text
from basketlens.operators.customers import (
    aggregate_customer_activity,
    with_recency,
    with_scores,
)
from basketlens.operators.sales import monthly_sales, with_growth
from basketlens.schema import SCORE_COLUMNS
from basketlens.sources.scratch import materialize

_CUSTOMER_COLUMNS = ("customer_id", *SCORE_COLUMNS, "initial_score", "last_purchase")


def get_customer_invoices(valid_lines: DataFrame) -> DataFrame:
    """Return the distinct pairs of customer ID and cleaned invoice number."""
    return valid_lines.select(
        "customer_id", scoring_text("invoice_no").alias("invoice_no")
    ).distinct()


def build_initial_scores(valid_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Build the initial customer table from valid lines and their :func:`get_customer_invoices`."""
    scores = _recompute_scores(_build_activity_deltas(valid_lines, invoices))
    return scores.withColumn("initial_score", F.col("rfm_score")).select(
        *_CUSTOMER_COLUMNS
    )


def update_scores(
    previous: DataFrame, valid_lines: DataFrame, new_invoices: DataFrame
) -> DataFrame:
    """Merge new valid lines and their previously unseen invoices into the customer table.

    Recency and scores are recomputed for all customers, including those without new lines.
    """
    deltas = _build_activity_deltas(valid_lines, new_invoices)
    existing = previous.withColumn("initial_score", F.col("initial_score").cast("int"))
    return _recompute_scores(
        deltas.unionByName(existing.select(deltas.columns))
    ).select(*_CUSTOMER_COLUMNS)


def _build_activity_deltas(valid_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    purchases = aggregate_customer_activity(valid_lines.drop("invoice_no")).drop(
        "lines"
    )
    frequency_deltas = invoices.selectExpr(
        "customer_id", "1L AS frequency", "int(NULL) AS initial_score"
    )
    return purchases.unionByName(frequency_deltas, allowMissingColumns=True)


def _recompute_scores(partial_aggregates: DataFrame) -> DataFrame:
    activity = partial_aggregates.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
        # Aggregate the score as an integer, since max() on a string forces a sort-based aggregate.
        F.max("initial_score").cast("string").alias("initial_score"),
    )
    return with_scores(with_recency(materialize(activity), calendar_days))


def build_initial_monthly_sales(valid_lines: DataFrame) -> DataFrame:
    """Build the initial monthly table of lines, revenue and growth, with ``added_*`` set to 0."""
    zero_deltas = {
        "added_lines": F.lit(0).cast("bigint"),
        "added_revenue": F.lit(0).cast(AMOUNT),
    }
    return with_growth(monthly_sales(valid_lines).withColumns(zero_deltas))


def update_monthly_sales(previous: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """Merge new valid lines into the monthly table, attributing each to its month of sale."""
    deltas = monthly_sales(valid_lines).selectExpr(
        "*", "lines AS added_lines", "revenue AS added_revenue"
    )
    sums = [F.sum(name).alias(name) for name in deltas.drop("year_month").columns]
    return with_growth(
        deltas.unionByName(previous.drop("growth")).groupBy("year_month").agg(*sums)
    )
