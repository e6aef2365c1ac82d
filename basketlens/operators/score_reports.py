"""Reports that explain customer scores and the metrics behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import AMOUNT, ratio, sum_or_zero
from basketlens.functions.products import non_product_keyword
from basketlens.functions.text import reporting_text, scoring_text
from basketlens.operators.cleaning import has_missing_marker
from basketlens.operators.customers import compute_reporting_rfm, compute_scoring_rfm
from basketlens.operators.reporting import filter_reportable_lines
from basketlens.parallel import run_concurrently
from basketlens.schema import SCORE_DIGIT_COLUMNS, METRICS
from basketlens.sources.scratch import materialize


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Aggregate counts, mean metrics and revenue by RFM score (at most 64 groups)."""
    groups = scores.groupBy("rfm_score").agg(
        F.count("*").alias("customers"),
        F.sum("lines").alias("lines"),
        *[
            ratio(F.sum(metric), F.count("*")).alias(f"mean_{metric}")
            for metric in METRICS
        ],
        F.sum("monetary").alias("revenue"),
    )
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return groups.withColumn("revenue_share", ratio(F.col("revenue"), total_revenue))


def compute_quartile_ranges(scores: DataFrame) -> DataFrame:
    """Compute the value range and customer count for each metric and quartile.

    ``split_ties`` counts customers whose exact value also occurs in another quartile, meaning
    the tie was broken by customer ID. Each window partition has at most four rows.
    """
    stack_args = ", ".join(
        f"'{metric}', {digit}, cast({metric} AS {AMOUNT})"
        for metric, digit in SCORE_DIGIT_COLUMNS.items()
    )
    value_counts = (
        scores.selectExpr(
            f"stack({len(SCORE_DIGIT_COLUMNS)}, {stack_args}) AS (metric, quartile, value)"
        )
        .groupBy("metric", "quartile", "value")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "is_split", F.count("*").over(Window.partitionBy("metric", "value")) > 1
        )
    )
    return value_counts.groupBy("metric", "quartile").agg(
        F.sum("customers").alias("customers"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        sum_or_zero(F.when(F.col("is_split"), F.col("customers"))).alias("split_ties"),
    )


def compare_rule_sets(valid_lines: DataFrame) -> DataFrame:
    """Compare each customer's metrics under the scoring and reporting rules.

    Includes the line count and revenue that the reporting rules drop. Both rule sets read the
    same materialized projection of the valid lines.
    """
    lines = materialize(
        valid_lines.select(
            "customer_id",
            "invoice_date",
            "total_price",
            scoring_text("invoice_no").alias("invoice_no"),
            has_missing_marker(valid_lines).alias("is_marked"),
            non_product_keyword(reporting_text("description")).alias("keyword"),
        )
    )
    scoring_rfm, reporting_rfm = run_concurrently(
        valid_lines.sparkSession,
        lambda: compute_scoring_rfm(lines),
        lambda: compute_reporting_rfm(
            filter_reportable_lines(lines.where("NOT is_marked"))
        ),
    )
    joined = scoring_rfm.withColumnsRenamed(
        {metric: f"scoring_{metric}" for metric in METRICS}
    ).join(
        reporting_rfm.withColumnsRenamed(
            {metric: f"reporting_{metric}" for metric in METRICS}
        ),
        "customer_id",
        "left",
    )
    return joined.selectExpr(
        "customer_id",
        *[
            f"{rule_set}_{metric}"
            for rule_set in ("scoring", "reporting")
            for metric in METRICS
        ],
        "lines - coalesce(reporting_frequency, 0) AS dropped_lines",
        "scoring_monetary - coalesce(reporting_monetary, 0) AS dropped_revenue",
    )
