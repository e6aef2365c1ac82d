"""Recency, frequency and monetary value (RFM) metrics and scores per customer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.functions.dates import calendar_days, elapsed_days
from basketlens.functions.money import spend_tier
from basketlens.operators.joins import attach_aggregates, join_lookup
from basketlens.operators.ranking import with_tiles
from basketlens.schema import SCORE_DIGIT_COLUMNS, METRICS, SCORE_COLUMNS
from basketlens.sources.scratch import materialize

# Sales line columns needed to compute customer metrics.
ACTIVITY_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "total_price")


def aggregate_customer_activity(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute each customer's ``last_purchase``, ``lines``, ``monetary`` and optional ``invoices``.

    All use partial aggregation, and the distinct invoice count first shuffles by customer and
    invoice. This avoids skew: no single task receives all lines of a very large customer.
    """
    agg_exprs = [
        F.max("invoice_date").alias("last_purchase"),
        F.count("*").alias("lines"),
        F.sum("total_price").alias("monetary"),
    ]
    if "invoice_no" in lines.columns:
        agg_exprs.append(F.count_distinct("invoice_no").alias("invoices"))
    return lines.groupBy(*group_columns(by), "customer_id").agg(*agg_exprs)


def with_recency(
    customers: DataFrame,
    days_between: Callable[[Column, Column], Column],
    by: str | None = None,
) -> DataFrame:
    """Add ``recency``: days from ``last_purchase`` to the latest purchase overall or per group."""
    latest_purchases = customers.groupBy(group_columns(by)).agg(
        F.max("last_purchase").alias("_latest"), F.count("*").alias("group_size")
    )
    recency = days_between(F.col("last_purchase"), F.col("_latest"))
    return (
        attach_aggregates(customers, latest_purchases, by)
        .withColumn("recency", recency)
        .drop("_latest")
    )


def compute_scoring_rfm(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute RFM for scoring: recency in calendar days, frequency in distinct invoices."""
    activity = materialize(aggregate_customer_activity(lines, by))
    return with_recency(activity, calendar_days, by).withColumnRenamed(
        "invoices", "frequency"
    )


def compute_reporting_rfm(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute RFM for reporting: recency in whole 24-hour periods, frequency in lines."""
    activity = materialize(aggregate_customer_activity(lines.drop("invoice_no"), by))
    customers = with_recency(activity, elapsed_days, by).withColumnRenamed(
        "lines", "frequency"
    )
    return customers.select(*group_columns(by), "customer_id", *METRICS)


def with_scores(
    customers: DataFrame, by: str | None = None, num_tiles: int = 4
) -> DataFrame:
    """Add the quartile scores ``r``, ``f`` and ``m``, and the combined ``rfm_score``.

    All three rank ascending with ties broken by customer id, so the best customers score ``144``.
    """
    return _with_rfm_score(
        with_tiles(customers, SCORE_DIGIT_COLUMNS, "customer_id", num_tiles, by)
    )


def with_approx_scores(
    customers: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`with_scores` with quantile sketches, avoiding a sort. Ties score equally."""
    quantile_exprs = [
        F.percentile_approx(metric, [0.25, 0.5, 0.75], int(1 / relative_error))
        for metric in METRICS
    ]
    digits = {}
    for metric, thresholds in zip(METRICS, customers.agg(*quantile_exprs).first()):
        exceeds_threshold = [
            (F.col(metric) > threshold).cast("int") for threshold in thresholds or ()
        ]
        digits[SCORE_DIGIT_COLUMNS[metric]] = sum(exceeds_threshold, F.lit(1))
    return _with_rfm_score(customers.withColumns(digits))


def _with_rfm_score(customers: DataFrame) -> DataFrame:
    digits = [F.col(name).cast("string") for name in SCORE_DIGIT_COLUMNS.values()]
    return customers.withColumn("rfm_score", F.concat(*digits))


def score_customers(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute each customer's RFM metrics, scores and ``lines`` count from the scoring lines."""
    return with_scores(compute_scoring_rfm(lines, by), by)


def attach_scores(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join customer RFM metrics and scores onto each line; null for unmatched customers."""
    lookup = scores.select("customer_id", "lines", *SCORE_COLUMNS)
    return join_lookup(lines, lookup, "customer_id", how="left")


def compute_spend_tiers(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute customer ``spend``, ``spend_tier``, ``purchase_frequency`` (invoices) and ``lines``."""
    return aggregate_customer_activity(lines, by).select(
        *group_columns(by),
        "customer_id",
        F.col("monetary").alias("spend"),
        spend_tier(F.col("monetary")).alias("spend_tier"),
        F.col("invoices").alias("purchase_frequency"),
        "lines",
    )
