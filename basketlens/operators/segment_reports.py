"""Reports on customers with an assigned ``segment``. Windows operate on one row per segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.functions.formatting import format_dollars, format_decimal
from basketlens.functions.money import mean_to_cents
from basketlens.operators.joins import join_lookup
from basketlens.operators.sales import rank_top_products, with_growth, with_year_month
from basketlens.schema import METRICS

# Text for segment descriptions and for each kind of marketing recommendation.
DESCRIPTION_TEMPLATE = (
    "Customers who spent %s on average, made %s purchases, and last visited %s days ago"
)
RECOMMENDATIONS = {
    "active": "These are active customers. Consider cross-selling and loyalty programs.",
    "reactivate": "These customers need reactivation. Consider special promotions.",
    "vip": "High-value customers. Provide VIP treatment and personalized service.",
}


def compute_segment_distribution(customers: DataFrame) -> DataFrame:
    """Return the customer count and share of each segment, largest first."""
    sizes = build_segment_profiles(customers).select("segment", "customers", "share")
    return sizes.orderBy(F.desc("customers"), "segment")


def build_segment_profiles(customers: DataFrame, by: str | None = None) -> DataFrame:
    """Return each segment's size, share, mean metrics, description and ``recommendations``.

    A segment is ``active`` if its mean recency is below the overall mean, and ``reactivate``
    otherwise. It is also ``vip`` if its mean spend is above the overall mean.
    """
    group_window = Window.partitionBy(group_columns(by))
    totals = customers.groupBy(*group_columns(by), "segment").agg(
        F.count("*").alias("customers"),
        *[F.sum(metric).alias(metric) for metric in METRICS],
    )
    segment_size = F.col("customers")
    total_customers = F.sum("customers").over(group_window)
    means = {
        f"mean_{metric}": mean_to_cents(F.col(metric), segment_size)
        for metric in METRICS
    }
    recency, frequency, monetary = map(F.col, means)
    description = F.format_string(
        DESCRIPTION_TEMPLATE,
        format_dollars(monetary.cast("double")),
        format_decimal(frequency.cast("double"), 1),
        format_decimal(recency.cast("double"), 0),
    )
    # Cross-multiply instead of dividing to keep both comparisons with the overall means exact.
    is_active = recency * total_customers < F.sum("recency").over(group_window)
    is_vip = monetary * total_customers > F.sum("monetary").over(group_window)
    recommendations = F.array(
        F.when(is_active, _recommendation_struct("active")).otherwise(
            _recommendation_struct("reactivate")
        ),
        F.when(is_vip, _recommendation_struct("vip")),
    )
    return totals.withColumns(means).select(
        *group_columns(by),
        "segment",
        "customers",
        (segment_size / total_customers).alias("share"),
        *means,
        description.alias("description"),
        F.array_compact(recommendations).alias("recommendations"),
    )


def _recommendation_struct(kind: str) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(RECOMMENDATIONS[kind]).alias("advice")
    )


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Return the size, share, mean metrics and description of each segment."""
    return build_segment_profiles(customers).drop("recommendations")


def build_segment_recommendations(customers: DataFrame) -> DataFrame:
    """Explode recommendations into one row per segment and recommendation ``kind``."""
    return build_segment_profiles(customers).select(
        "segment", F.inline("recommendations")
    )


def aggregate_scatter_cells(customers: DataFrame) -> DataFrame:
    """Count customers per segment and RFM bin, so plots scale to any number of customers.

    Each metric is floored to one significant digit, so ``monetary_from`` 300 covers [300, 400).
    """
    bin_exprs = []
    for metric in METRICS:
        digits = f"string(floor({metric}))"
        bin_exprs.append(
            F.expr(f"double(rpad(left({digits}, 1), len({digits}), '0')) {metric}_from")
        )
    return customers.groupBy("segment", "segment_color", *bin_exprs).agg(
        F.expr("count(*) customers")
    )


def aggregate_scatter_points(customers: DataFrame) -> DataFrame:
    """Return one scatter point per segment and RFM bin, with its customer count and mean metrics.

    Bins are logarithmic to limit their number: a value falls in the smallest bin ``c >= 0`` for
    which ``2 ** c`` exceeds it.
    """
    bin_exprs = []
    for metric in METRICS:
        high = f"{metric} DIV {2**62}"
        low = f"{metric} DIV 1"
        bit_length_cases = f"WHEN {high} > 0 THEN 62 + len(bin({high})) WHEN {low} > 0 THEN len(bin({low}))"
        bin_exprs.append(F.expr(f"CASE {bit_length_cases} ELSE 0 END AS {metric}_cell"))
    means = [
        F.expr(f"double(sum({metric})) / count(*) AS mean_{metric}")
        for metric in METRICS
    ]
    return customers.groupBy("segment", *bin_exprs).agg(
        F.count("*").alias("customers"), *means
    )


def _aggregate_segment_sales(
    lines: DataFrame, customers: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate customer count and revenue by segment and ``group_col``.

    Lines are pre-aggregated per customer before the join.
    """
    purchases = lines.groupBy("customer_id", group_col).agg(
        F.sum("total_price").alias("revenue")
    )
    segments = customers.select("customer_id", "segment", "frequency")
    return (
        join_lookup(purchases, segments, "customer_id", weight="frequency")
        .groupBy("segment", group_col)
        .agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def compute_segment_monthly_growth(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute customer count, revenue and growth per segment and month."""
    monthly = _aggregate_segment_sales(with_year_month(lines), customers, "year_month")
    return with_growth(monthly, by="segment")


def get_segment_top_products(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each segment's top products, with the number of its customers who bought them."""
    top_products = rank_top_products(
        _aggregate_segment_sales(lines, customers, "description"), by="segment"
    )
    return top_products.select(
        "segment", "position", "description", "revenue", "customers"
    )
