"""Sales reports over reporting lines. A transaction is a line, not an invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns, quoted
from basketlens.functions.dates import season, year_month
from basketlens.functions.formatting import format_count, format_dollars
from basketlens.functions.money import growth_percent, ratio, spend_tier, sum_or_zero
from basketlens.functions.products import product_category
from basketlens.operators.ranking import get_top_rows

TOP_PRODUCTS = 10
PREVIEW_LINES = 5

# HyperLogLog sketches use 2**14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def key_metric_exprs() -> list[Column]:
    """Return the ``customers``, ``transactions`` and ``revenue`` aggregates, which ignore nulls."""
    return [
        F.count_distinct("customer_id").alias("customers"),
        F.count("total_price").alias("transactions"),
        sum_or_zero("total_price").alias("revenue"),
    ]


def key_metrics(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute customers, transactions and revenue, as numbers and as formatted strings."""
    metrics_df = lines.groupBy(group_columns(by)).agg(*key_metric_exprs())
    return metrics_df.withColumns(
        {
            "customers_text": format_count("customers"),
            "transactions_text": format_count("transactions"),
            "revenue_text": format_dollars("revenue"),
        }
    )


def with_year_month(lines: DataFrame) -> DataFrame:
    """Add the month of the sale as ``year_month``."""
    return lines.withColumn("year_month", year_month("invoice_date"))


def monthly_sales(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` for each month with sales."""
    return (
        with_year_month(lines)
        .groupBy(*group_columns(by), "year_month")
        .agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    )


def with_growth(monthly_df: DataFrame, by: str | None = None) -> DataFrame:
    """Add the percentage revenue ``growth`` over the previous month present in the data.

    The window has one row per month, so its size is bounded by the date range.
    """
    previous_revenue = F.lag("revenue").over(
        Window.partitionBy(group_columns(by)).orderBy("year_month")
    )
    return monthly_df.withColumn(
        "growth", growth_percent(F.col("revenue"), previous_revenue)
    )


def compute_monthly_growth(lines: DataFrame, by: str | None = None) -> DataFrame:
    """Compute ``revenue`` and ``growth`` for each month with sales."""
    return with_growth(monthly_sales(lines, by).drop("lines"), by)


def aggregate_product_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by description, the product key used in reports."""
    return lines.groupBy("description").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )


def rank_top_products(
    products_df: DataFrame, by: str | None = None, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``limit`` products by ``revenue``, breaking ties by description."""
    leading_cols = [*group_columns(by), "position"]
    other_cols = [name for name in products_df.columns if name not in leading_cols]
    return get_top_rows(
        products_df, [F.desc("revenue"), "description"], limit, by
    ).select(*leading_cols, *other_cols)


def top_products(
    lines: DataFrame, by: str | None = None, limit: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the ``position``, ``description`` and ``revenue`` of the top products by revenue."""
    products_df = lines.groupBy(*group_columns(by), "description").agg(
        F.sum("total_price").alias("revenue")
    )
    return rank_top_products(products_df, by, limit)


def get_earliest_lines(lines: DataFrame, limit: int = PREVIEW_LINES) -> DataFrame:
    """Return the earliest lines for a preview, breaking ties by customer, then all other columns."""
    sort_keys = dict.fromkeys(["invoice_date", "customer_id", *lines.columns])
    return lines.orderBy(*map(quoted, sort_keys)).limit(limit)


def compute_seasonal_mix(lines: DataFrame) -> DataFrame:
    """Compute sales and share of seasonal revenue by year, season, product category and spend tier.

    Lines are pre-aggregated to at most twelve rows per customer and year. The spend tier is derived
    from those rows, which avoids a join back to the lines.
    """
    customer_sales_df = lines.groupBy(
        "customer_id",
        F.year("invoice_date").alias("year"),
        season(F.month("invoice_date")).alias("season"),
        product_category("description").alias("product_category"),
    ).agg(F.count("*").alias("lines"), F.sum("total_price").alias("revenue"))
    customer_spend = F.sum("revenue").over(Window.partitionBy("customer_id"))
    mix_df = (
        customer_sales_df.withColumn("spend_tier", spend_tier(customer_spend))
        .groupBy("year", "season", "product_category", "spend_tier")
        .agg(
            F.sum("lines").alias("lines"),
            F.count("*").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    season_revenue = F.sum("revenue").over(Window.partitionBy("year", "season"))
    return mix_df.withColumn("season_share", ratio(F.col("revenue"), season_revenue))


def approx_monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute approximate customer and invoice counts and exact transactions and revenue per month.

    An additional ``all`` row merges the monthly sketches instead of rescanning the lines.
    """
    # Hash invoice numbers because sketches skip the empty string, which is a valid invoice number.
    monthly_df = lines.groupBy(year_month("invoice_date").alias("period")).agg(
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        F.hll_sketch_agg(F.xxhash64("invoice_no"), _SKETCH_BITS).alias("invoices"),
        F.count("*").alias("transactions"),
        F.sum("total_price").alias("revenue"),
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("invoices").alias("invoices"),
        sum_or_zero("transactions").alias("transactions"),
        sum_or_zero("revenue").alias("revenue"),
    )
    estimates = {
        name: F.hll_sketch_estimate(name) for name in ("customers", "invoices")
    }
    return monthly_df.unionByName(overall_df).withColumns(estimates)
