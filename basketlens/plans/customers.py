"""Queries for customer metrics and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs.scoring import backfill_snapshots, read_snapshots
from basketlens.operators import customers, history, score_reports
from basketlens.operators.reporting import compute_reporting_customer_metrics
from basketlens.operators.sales import get_earliest_lines
from basketlens.plans import inputs
from basketlens.schema import METRICS, SCORE_COLUMNS
from basketlens.sources.scratch import releasing_scratch


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.score_customers(inputs.load_scoring_lines(spark, data_dir))


@releasing_scratch
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency, monetary value, quartiles and RFM score."""
    return cast_decimals_to_double(
        _load_scores(spark, data_dir).select("customer_id", *SCORE_COLUMNS)
    )


@releasing_scratch
def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate quartile boundaries, so tied values share a quartile."""
    scores = customers.with_approx_scores(
        customers.compute_scoring_rfm(inputs.load_scoring_lines(spark, data_dir))
    )
    return cast_decimals_to_double(scores.select("customer_id", *SCORE_COLUMNS))


@releasing_scratch
def rfm_scores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers within each country, so small markets are not ranked against large ones."""
    scores = customers.score_customers(
        inputs.load_scoring_lines(spark, data_dir), by="country"
    )
    return cast_decimals_to_double(
        scores.select("country", "customer_id", *SCORE_COLUMNS)
    )


@releasing_scratch
def reporting_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's metrics under the reporting rules, used as input to segmentation."""
    return cast_decimals_to_double(
        compute_reporting_customer_metrics(inputs.load_valid_lines(spark, data_dir))
    )


@releasing_scratch
def customer_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend, spend tier and invoice count."""
    lines = inputs.load_reporting_lines(spark, data_dir, customers.ACTIVITY_COLUMNS)
    return cast_decimals_to_double(customers.compute_spend_tiers(lines).drop("lines"))


@releasing_scratch
def rfm_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and revenue of each score group, for choosing campaign audiences."""
    return cast_decimals_to_double(
        score_reports.summarize_scores(_load_scores(spark, data_dir))
    )


@releasing_scratch
def rfm_quartile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quartile's value range and the number of customers assigned by tie-break."""
    return cast_decimals_to_double(
        score_reports.compute_quartile_ranges(_load_scores(spark, data_dir))
    )


@releasing_scratch
def rfm_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's scoring and reporting metrics side by side."""
    return cast_decimals_to_double(
        score_reports.compare_rule_sets(inputs.load_valid_lines(spark, data_dir))
    )


@releasing_scratch
def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's metrics and score."""
    return read_snapshots(inputs.run_job(backfill_snapshots, spark, data_dir))


@releasing_scratch
def rfm_score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue for each month-over-month score transition."""
    snapshots = history.build_monthly_snapshots(
        inputs.load_scoring_lines(spark, data_dir)
    )
    return cast_decimals_to_double(history.compute_score_migration(snapshots))


@releasing_scratch
def scored_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer metrics and scores for the five earliest lines, to spot-check scoring."""
    lines = inputs.materialize_scoring_lines(spark, data_dir)
    scored = customers.attach_scores(
        get_earliest_lines(lines), customers.score_customers(lines)
    )
    return cast_decimals_to_double(scored.select("customer_id", *METRICS, "rfm_score"))
