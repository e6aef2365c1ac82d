"""Streaming jobs that count each distinct invoice line once, however late duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.functions.dates import calendar_days
from basketlens.functions.money import line_total, spend_tier
from basketlens.functions.text import scoring_text
from basketlens.operators import cleaning
from basketlens.operators.customers import with_recency
from basketlens.operators.outliers import (
    Quartiles,
    exact_quartiles,
    build_fence_report,
    is_within_fences,
)
from basketlens.operators.reporting import (
    prepare_candidate_lines,
    materialize_candidate_totals,
)
from basketlens.operators.sales import rank_top_products, with_year_month
from basketlens.schema import METRICS, TRANSACTION_COLUMNS
from basketlens.sources.store import Commit, Store
from basketlens.sources.tables import read_table
from basketlens.streaming.runner import StreamJob, deduplicate_stream
from basketlens.streaming.totals import RunningTotals

LATE_AFTER_HOURS = 72

CUSTOMERS = RunningTotals(
    "customers",
    ["customer_id"],
    sums=["frequency", "monetary"],
    maxima=["last_purchase"],
)
DAILY_SALES = RunningTotals(
    "daily_sales", ["sales_date"], ["customers", "transactions", "revenue"]
)
PRODUCT_SALES = RunningTotals(
    "product_sales", ["year_month", "description"], ["revenue"]
)


def clean_lines(job: StreamJob, feed_path: str) -> StreamJob:
    """Deduplicate incoming lines and clean them using the scoring rules.

    Output tables: ``lines`` and ``quarantine`` (invalid deliveries with their rejection reason).
    """
    feed = job.source(feed_path, "invoice_feed")

    def write_batch(sales: DataFrame, commit: Commit) -> None:
        lines = cleaning.prepare_scoring_lines(
            cleaning.valid_lines(sales, keep_repeats=True)
        )
        commit.write("lines", cast_decimals_to_double(lines))

    job.start("lines", _deduplicate_sales(feed), write_batch)
    job.append(
        "quarantine", cleaning.get_failed_rows(cleaning.with_rejection_reason(feed))
    )
    return job


def track_customers(job: StreamJob, feed_path: str) -> StreamJob:
    """Incrementally update each customer's latest purchase, distinct invoice count and spend.

    Output table: ``customers``; read it with :func:`get_current_customers`.
    """
    sales = _filter_dated_sales(job.source(feed_path, "invoice_feed")).select(
        *TRANSACTION_COLUMNS, "sold_at", scoring_text("invoice_no").alias("invoice")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates = batch_df.select(
            "customer_id",
            F.col("sold_at").alias("last_purchase"),
            F.expr("int(NOT is_line) AS frequency"),
            line_total().alias("monetary"),
        )
        CUSTOMERS.add(job.store, commit, updates)

    job.start(
        CUSTOMERS.table,
        _deduplicate_lines_and_pairs(sales, ["customer_id", "invoice"]),
        write_batch,
    )
    return job


def get_current_customers(store: Store) -> DataFrame:
    """Return tracked customers with their spend tier and recency.

    Recency is computed on read because any new sale can change it.
    """
    return with_recency(CUSTOMERS.read(store), calendar_days).select(
        "customer_id",
        "last_purchase",
        *METRICS,
        spend_tier(F.col("monetary")).alias("spend_tier"),
    )


def track_daily_sales(job: StreamJob, feed_path: str) -> StreamJob:
    """Incrementally update daily customers, transactions and revenue, excluding late deliveries.

    Lateness is determined by comparing ``received_at`` with ``sold_at``. A watermark would make the
    results depend on how files are grouped into micro-batches. Output tables: ``daily_sales`` (read
    it with ``DAILY_SALES.read``) and ``late_deliveries``.
    """
    sales = _filter_dated_sales(job.source(feed_path, "invoice_feed"))
    is_late = F.expr(f"received_at > sold_at + INTERVAL {LATE_AFTER_HOURS} HOURS")
    on_time_sales = sales.where(~is_late).select(
        *TRANSACTION_COLUMNS, F.to_date("sold_at").alias("sales_date")
    )

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        updates = batch_df.select(
            "sales_date",
            F.expr("int(NOT is_line) AS customers"),
            F.expr("int(is_line) AS transactions"),
            line_total().alias("revenue"),
        )
        DAILY_SALES.add(job.store, commit, updates)

    lines_and_visits = _deduplicate_lines_and_pairs(
        on_time_sales, ["sales_date", "customer_id"]
    )
    job.start(DAILY_SALES.table, lines_and_visits, write_batch)
    job.append("late_deliveries", sales.where(is_late).drop("sold_at"))
    return job


def track_top_products(job: StreamJob, feed_path: str, history_path: str) -> StreamJob:
    """Incrementally rank each month's top products, filtering by historical outlier fences.

    Revenue only increases, so only products in the current micro-batch can displace the previous
    top products. Output tables: ``top_products``, the underlying ``product_sales`` and the static
    ``fences``.
    """

    def compute_fences() -> DataFrame:
        history = read_table(job.spark, history_path, "invoice_lines")
        totals = materialize_candidate_totals(cleaning.valid_lines(history))
        return build_fence_report(totals, exact_quartiles(totals))

    quartiles = Quartiles(
        *job.fixed("fences", compute_fences).select("q1", "q3").first()
    )

    def write_batch(sales: DataFrame, commit: Commit) -> None:
        candidates = prepare_candidate_lines(
            cleaning.valid_lines(sales, keep_repeats=True)
        )
        lines = with_year_month(
            candidates.where(is_within_fences(quartiles)).where("keyword IS NULL")
        )
        updates = lines.selectExpr(
            "year_month", "description", "total_price AS revenue"
        )
        PRODUCT_SALES.add(job.store, commit, updates)
        products = PRODUCT_SALES.changed_by(job.store, updates)
        if job.store.newest("top_products"):
            combined = products.unionByName(
                job.store.latest("top_products").drop("position")
            )
            products = combined.groupBy(PRODUCT_SALES.keys).agg(
                F.max("revenue").alias("revenue")
            )
        commit.write("top_products", rank_top_products(products, by="year_month"))

    job.start(
        "top_products",
        _deduplicate_sales(job.source(feed_path, "invoice_feed")),
        write_batch,
    )
    return job


def _deduplicate_sales(feed: DataFrame) -> DataFrame:
    return deduplicate_stream(
        cleaning.filter_complete_sales(feed.select(*TRANSACTION_COLUMNS))
    )


def _filter_dated_sales(feed: DataFrame) -> DataFrame:
    return cleaning.with_sale_time(cleaning.filter_complete_sales(feed)).where(
        "sold_at IS NOT NULL"
    )


def _deduplicate_lines_and_pairs(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit the first occurrence of each sales line (``is_line``) and of each ``keys`` combination.

    Structured Streaming has no exact distinct count. The key rows, which are null in all other
    columns, provide one using the same state store and the same pass as the lines.
    """
    masked = {
        name: F.expr(f"if(is_line, {name}, NULL)") for name in sales.drop(*keys).columns
    }
    exploded = sales.withColumn("is_line", F.expr("explode(array(true, false))"))
    return deduplicate_stream(exploded.withColumns(masked))
