"""Streaming jobs that enrich incoming records with static lookups built from past transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.functions.text import reporting_text
from basketlens.models.segmentation import SegmentModel
from basketlens.operators.cleaning import prepare_scoring_lines, valid_lines
from basketlens.operators.customers import attach_scores, score_customers
from basketlens.operators.joins import prune_lookup_for_batch
from basketlens.operators.prices import (
    compute_median_prices,
    count_prices,
    price_repairs,
)
from basketlens.operators.reporting import (
    compute_reporting_customer_metrics,
    prepare_reporting_lines,
)
from basketlens.schema import SCORE_DIGIT_COLUMNS, METRICS
from basketlens.sources.store import Commit
from basketlens.sources.tables import read_table
from basketlens.streaming.runner import StreamJob, deduplicate_stream


def tag_sales(job: StreamJob, feed_path: str, history_path: str) -> StreamJob:
    """Enrich each valid delivery with its customer's metrics and score (null for new customers).

    Output tables: ``tagged_sales`` and the static ``scores``.
    """

    def compute_scores() -> DataFrame:
        return score_customers(
            prepare_scoring_lines(_read_history_lines(job, history_path))
        )

    scores = job.fixed("scores", compute_scores)

    def write_batch(sales: DataFrame, commit: Commit) -> None:
        tagged = attach_scores(
            sales, prune_lookup_for_batch(sales, scores, "customer_id")
        )
        commit.write(
            "tagged_sales",
            cast_decimals_to_double(tagged.drop(*SCORE_DIGIT_COLUMNS.values())),
        )

    deliveries = _stream_feed_lines(job, feed_path).select(
        "delivery_id", "customer_id", "invoice_date", "total_price"
    )
    job.start("tagged_sales", deliveries, write_batch)
    return job


def alert_prices(job: StreamJob, feed_path: str, history_path: str) -> StreamJob:
    """Flag valid deliveries whose price has a misplaced decimal point, with the corrected price.

    Output tables: ``price_alerts`` and the static ``medians``.
    """

    def compute_medians() -> DataFrame:
        lines = prepare_reporting_lines(
            _read_history_lines(job, history_path), ["stock_code", "unit_price"]
        )
        return compute_median_prices(count_prices(lines))

    medians = job.fixed("medians", compute_medians)

    def write_batch(prices: DataFrame, commit: Commit) -> None:
        alerts = price_repairs(
            prices, prune_lookup_for_batch(prices, medians, "stock_code")
        )
        commit.write(
            "price_alerts",
            cast_decimals_to_double(alerts.drop("quantity", "repaired_total")),
        )

    deliveries = _stream_feed_lines(job, feed_path).select(
        "delivery_id",
        reporting_text("stock_code").alias("stock_code"),
        "quantity",
        "unit_price",
    )
    job.start("price_alerts", deliveries, write_batch)
    return job


def segment_requests(
    job: StreamJob, requests_path: str, history_path: str
) -> StreamJob:
    """Answer each distinct segment request using the standard centroids and historical scaling.

    Output tables: ``answers`` and the static ``model``.
    """

    def build_model_table() -> DataFrame:
        customers = compute_reporting_customer_metrics(
            _read_history_lines(job, history_path)
        )
        return SegmentModel.given(customers).to_table(job.spark)

    model = SegmentModel.from_table(job.fixed("model", build_model_table))

    def write_batch(requests: DataFrame, commit: Commit) -> None:
        answers = model.answer(requests).select(
            "request_id", "status", "segment", "segment_color"
        )
        commit.write("answers", answers)

    requests = job.source(requests_path, "segment_requests").select(
        "request_id", *METRICS
    )
    job.start("answers", deduplicate_stream(requests), write_batch)
    return job


def _read_history_lines(job: StreamJob, history_path: str) -> DataFrame:
    return valid_lines(read_table(job.spark, history_path, "invoice_lines"))


def _stream_feed_lines(job: StreamJob, feed_path: str) -> DataFrame:
    return valid_lines(job.source(feed_path, "invoice_feed"), keep_repeats=True)
