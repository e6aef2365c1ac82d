"""Queries for cleaned invoice lines and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs.scoring import quarantine_rows
from basketlens.operators import outliers, prices, quality
from basketlens.operators.reporting import (
    materialize_candidate_totals,
    with_product_category,
)
from basketlens.plans import inputs
from basketlens.schema import PARSE_ERROR_COLUMNS
from basketlens.sources.scratch import materialize, releasing_scratch


@releasing_scratch
def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, complete sales lines with parsed dates and line totals."""
    return cast_decimals_to_double(inputs.load_valid_lines(spark, data_dir))


@releasing_scratch
def scoring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines with text cleaned for scoring, plus year, month, weekday and season."""
    return cast_decimals_to_double(inputs.load_scoring_lines(spark, data_dir))


@releasing_scratch
def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorized lines used in reports, excluding outliers and non-products."""
    return cast_decimals_to_double(
        with_product_category(inputs.load_reporting_lines(spark, data_dir))
    )


@releasing_scratch
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarantined raw row with its rejection reason."""
    store = inputs.run_job(quarantine_rows, spark, data_dir)
    return store.latest("rejected_lines").drop(*PARSE_ERROR_COLUMNS)


@releasing_scratch
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, customer count and revenue remaining after each cleaning rule."""
    return cast_decimals_to_double(
        quality.build_cleaning_funnel(inputs.load_raw_lines(spark, data_dir))
    )


@releasing_scratch
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per input column, and the rows where only that column is missing."""
    return quality.profile_missing_values(inputs.load_raw_lines(spark, data_dir))


@releasing_scratch
def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles and IQR fences of line totals, with outlier counts and revenue."""
    totals = materialize_candidate_totals(inputs.load_valid_lines(spark, data_dir))
    report = outliers.build_fence_report(totals, outliers.exact_quartiles(totals))
    return cast_decimals_to_double(report.drop("lines_kept"))


@releasing_scratch
def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quartiles and IQR fences of line totals, with an exact inlier count."""
    totals = materialize_candidate_totals(inputs.load_valid_lines(spark, data_dir))
    report = outliers.build_fence_report(totals, outliers.approx_quartiles(totals))
    return cast_decimals_to_double(
        report.drop("iqr", "lines_below", "lines_above", "revenue_outside")
    )


@releasing_scratch
def non_product_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines removed by non-product keywords, to help identify false positives."""
    return cast_decimals_to_double(
        quality.audit_non_products(inputs.load_valid_lines(spark, data_dir))
    )


@releasing_scratch
def stock_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct stock codes that normalize to the same value."""
    return quality.find_stock_code_collisions(inputs.load_valid_lines(spark, data_dir))


@releasing_scratch
def product_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median unit price per product."""
    lines = inputs.load_reporting_lines(spark, data_dir, ["stock_code", "unit_price"])
    return cast_decimals_to_double(
        prices.compute_median_prices(prices.count_prices(lines))
    )


@releasing_scratch
def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median unit price per product using a quantile sketch."""
    lines = inputs.load_reporting_lines(spark, data_dir, ["stock_code", "unit_price"])
    return cast_decimals_to_double(prices.approx_median_prices(lines))


@releasing_scratch
def price_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price has a misplaced decimal point, with the repaired price and total."""
    columns = [
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_date",
        "quantity",
        "unit_price",
    ]
    lines = inputs.load_reporting_lines(spark, data_dir, columns)
    medians = materialize(prices.compute_median_prices(prices.count_prices(lines)))
    return cast_decimals_to_double(prices.price_repairs(lines, medians))
