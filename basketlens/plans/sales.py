"""Queries for the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs.reporting import dashboard_figures, write_dashboard
from basketlens.operators import sales, statistics
from basketlens.operators.customers import ACTIVITY_COLUMNS
from basketlens.operators.reporting import LineEnricher
from basketlens.plans import inputs
from basketlens.sources.scratch import releasing_scratch


def _load_numeric_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    columns = [*ACTIVITY_COLUMNS, "stock_code", "quantity", "unit_price"]
    return LineEnricher(inputs.load_reporting_lines(spark, data_dir, columns)).numbers()


@releasing_scratch
def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, transaction count and revenue as numbers and formatted strings."""
    return cast_decimals_to_double(
        sales.key_metrics(inputs.load_reporting_lines(spark, data_dir, ["customer_id"]))
    )


@releasing_scratch
def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and its growth from the previous month with sales."""
    return cast_decimals_to_double(
        sales.compute_monthly_growth(
            inputs.load_reporting_lines(spark, data_dir, ["invoice_date"])
        )
    )


@releasing_scratch
def approx_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall customer and invoice counts, with exact line counts and revenue."""
    lines = inputs.load_reporting_lines(
        spark, data_dir, ["invoice_date", "customer_id", "invoice_no"]
    )
    return cast_decimals_to_double(sales.approx_monthly_metrics(lines))


@releasing_scratch
def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units sold and revenue per product."""
    lines = inputs.load_reporting_lines(spark, data_dir, ["description", "quantity"])
    return cast_decimals_to_double(sales.aggregate_product_revenue(lines))


@releasing_scratch
def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return cast_decimals_to_double(
        sales.top_products(
            inputs.load_reporting_lines(spark, data_dir, ["description"])
        )
    )


@releasing_scratch
def seasonal_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year, season, product category and customer spend tier."""
    lines = inputs.load_reporting_lines(
        spark, data_dir, ["customer_id", "invoice_date", "description"]
    )
    return cast_decimals_to_double(sales.compute_seasonal_mix(lines))


@releasing_scratch
def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric prepared-line column."""
    return statistics.summary_statistics(*_load_numeric_tables(spark, data_dir))


@releasing_scratch
def approx_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary statistics with approximate quartiles."""
    return statistics.approx_summary_statistics(*_load_numeric_tables(spark, data_dir))


@releasing_scratch
def prepared_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest prepared lines, as shown on the dashboard."""
    return cast_decimals_to_double(
        LineEnricher(inputs.load_reporting_lines(spark, data_dir)).preview()
    )


@releasing_scratch
def sales_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job and read back its metrics, one row per report and label."""
    return dashboard_figures(inputs.run_job(write_dashboard, spark, data_dir))
