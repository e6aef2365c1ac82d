"""Queries that replay the feed through an incremental or streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs import incremental
from basketlens.plans import inputs
from basketlens.sources.scratch import releasing_scratch, scratch_path
from basketlens.sources.store import Store
from basketlens.sources.tables import table_path
from basketlens.streaming import lookups, sales
from basketlens.streaming.runner import StreamJob


def _run_stream(
    start: Callable[..., StreamJob], spark: SparkSession, data_dir: str, *tables: str
) -> Store:
    paths = [table_path(data_dir, table) for table in tables]
    return start(StreamJob(spark, scratch_path(spark)), *paths).wait()


@releasing_scratch
def merge_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the ledger and return each line with the batch it first arrived in."""
    return cast_decimals_to_double(
        incremental.read_ledger_lines(inputs.build_merged_ledger(spark, data_dir))
    )


@releasing_scratch
def upsert_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored scores after all batches, along with each customer's initial score."""
    ledger = inputs.build_merged_ledger(spark, data_dir)
    store = incremental.refresh_customer_scores(
        spark, ledger.folder, scratch_path(spark)
    )
    return cast_decimals_to_double(store.latest("customers").drop("last_purchase"))


@releasing_scratch
def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly sales after all batches, with the portion added by the feed."""
    ledger = inputs.build_merged_ledger(spark, data_dir)
    store = incremental.refresh_monthly_sales(spark, ledger.folder, scratch_path(spark))
    return cast_decimals_to_double(store.latest("monthly_sales"))


@releasing_scratch
def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed as a stream and return the valid lines."""
    return _run_stream(sales.clean_lines, spark, data_dir, "invoice_feed").appended(
        "lines"
    )


@releasing_scratch
def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest purchase, metrics and spend tier at the end of the feed."""
    store = _run_stream(sales.track_customers, spark, data_dir, "invoice_feed")
    return cast_decimals_to_double(sales.get_current_customers(store))


@releasing_scratch
def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, transactions and revenue per sales day, excluding late-arriving records."""
    store = _run_stream(sales.track_daily_sales, spark, data_dir, "invoice_feed")
    return cast_decimals_to_double(sales.DAILY_SALES.read(store))


@releasing_scratch
def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products from feed lines within the ledger's outlier fences."""
    store = _run_stream(
        sales.track_top_products, spark, data_dir, "invoice_feed", "invoice_lines"
    )
    return cast_decimals_to_double(store.latest("top_products"))


@releasing_scratch
def stream_attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid feed record with its customer's score from the ledger."""
    store = _run_stream(
        lookups.tag_sales, spark, data_dir, "invoice_feed", "invoice_lines"
    )
    return store.appended("tagged_sales")


@releasing_scratch
def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records whose price is two orders of magnitude off the ledger's medians."""
    store = _run_stream(
        lookups.alert_prices, spark, data_dir, "invoice_feed", "invoice_lines"
    )
    return store.appended("price_alerts")


@releasing_scratch
def stream_request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per segment request, using the standard centroids."""
    store = _run_stream(
        lookups.segment_requests, spark, data_dir, "segment_requests", "invoice_lines"
    )
    return store.appended("answers")
