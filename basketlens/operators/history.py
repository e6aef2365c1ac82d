"""Month-end RFM snapshots and customer migration between scores."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_days
from basketlens.operators.customers import with_scores
from basketlens.operators.sales import with_year_month
from basketlens.sources.scratch import materialize


def build_monthly_snapshots(
    lines: DataFrame, year_months: Collection[str] | None = None
) -> DataFrame:
    """Snapshot the metrics and scores of all customers to date for each month with sales.

    ``month_revenue`` is the customer's spend in that month. ``year_months`` restricts the result
    to the given months (``yyyy-MM``); earlier lines still count towards them.

    The lines are scanned once and aggregated by customer and month. Running totals are then
    forward-filled across months without a purchase, and all months are ranked in one sort.
    """
    activity = materialize(_aggregate_monthly_activity(lines))
    # One row per calendar month, so a single-partition window and a broadcast are both safe.
    months = materialize(
        activity.groupBy("year_month")
        .agg(F.max("last_purchase").alias("latest"))
        .withColumn("month_no", F.row_number().over(Window.orderBy("year_month")))
        .withColumn(
            "final_month_no", F.count("*").over(Window.partitionBy()).cast("int")
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_no")
    running_totals = activity.join(F.broadcast(months), "year_month").select(
        "customer_id",
        "last_purchase",
        "revenue",
        F.sum("new_invoices").over(customer_window).alias("frequency"),
        F.sum("revenue").over(customer_window).alias("monetary"),
        F.col("month_no").alias("bought_in"),
        F.coalesce(
            F.lead("month_no").over(customer_window) - 1, "final_month_no"
        ).alias("holds_until"),
    )
    selected_months = (
        months
        if year_months is None
        else months.where(F.col("year_month").isin(*year_months))
    )
    snapshots = (
        running_totals.withColumn(
            "month_no", F.explode(F.sequence("bought_in", "holds_until"))
        )
        .join(F.broadcast(selected_months), "month_no")
        .select(
            "year_month",
            "customer_id",
            calendar_days(F.col("last_purchase"), F.col("latest")).alias("recency"),
            "frequency",
            "monetary",
            F.expr("if(month_no = bought_in, revenue, 0) AS month_revenue"),
        )
    )
    return with_scores(materialize(snapshots), by="year_month")


def _aggregate_monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate the last purchase, revenue and new invoice count per customer and month."""
    invoices = (
        with_year_month(lines)
        .groupBy("customer_id", "invoice_no", "year_month")
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("total_price").alias("revenue"),
        )
    )
    first_month = F.min("year_month").over(
        Window.partitionBy("customer_id", "invoice_no")
    )
    return (
        invoices.withColumn("is_new", F.col("year_month") == first_month)
        .groupBy("customer_id", "year_month")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("revenue").alias("revenue"),
            F.count_if("is_new").alias("new_invoices"),
        )
    )


def compute_score_migration(snapshots: DataFrame) -> DataFrame:
    """Aggregate customer count and spend by month, ``from_score`` (or ``new``) and ``to_score``."""
    customer_window = Window.partitionBy("customer_id").orderBy("year_month")
    return (
        snapshots.withColumn(
            "from_score", F.lag("rfm_score", default="new").over(customer_window)
        )
        .groupBy("year_month", "from_score", F.col("rfm_score").alias("to_score"))
        .agg(
            F.count("*").alias("customers"),
            F.sum("month_revenue").alias("month_revenue"),
        )
    )
