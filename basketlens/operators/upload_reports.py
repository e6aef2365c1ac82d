"""Per-upload reports: key metrics, statistics and a reconciliation of every input line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import parse_invoice_date
from basketlens.functions.money import sum_or_zero
from basketlens.operators import sales
from basketlens.operators.cleaning import get_accepted_lines, with_rejection_reason
from basketlens.operators.outliers import with_fence_flag
from basketlens.operators.reporting import LineEnricher, prepare_candidate_lines
from basketlens.operators.statistics import grouped_statistics
from basketlens.operators.uploads import VALUE_COLUMNS
from basketlens.sources.scratch import materialize

# Maps each reconciliation counter to the drop reasons it counts.
DROP_COUNTERS = {
    "broken": ("malformed", "bad_number"),
    "repeats": ("repeat",),
    "incomplete": ("incomplete",),
    "bad_date": ("bad_date",),
    "not_a_sale": ("not_a_sale",),
    "outliers": ("outlier",),
    "non_products": ("non_product",),
}


def get_accepted_upload_ids(layouts: DataFrame) -> DataFrame:
    """Return the IDs of accepted uploads, which get reports even if all their lines are dropped."""
    return layouts.where("accepted").select("upload_id")


def validate_upload_lines(
    parsed: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate and validate each upload's successfully parsed rows.

    Each row has its first ``line_no``, occurrence count (``copies``) and any rejection ``reason``.
    """
    deduplicated = (
        parsed.where("status = 'ok'")
        .groupBy("upload_id", *VALUE_COLUMNS)
        .agg(F.min("line_no").alias("line_no"), F.count("*").alias("copies"))
        .select("upload_id", "line_no", *VALUE_COLUMNS, "copies")
    )
    return with_rejection_reason(deduplicated, date_formats)


def classify_candidates(validated: DataFrame) -> DataFrame:
    """Clean the valid lines and add an exclusion ``reason``, which is null for reportable lines."""
    candidates = materialize(prepare_candidate_lines(get_accepted_lines(validated)))
    reason = F.when(~F.col("is_within"), "outlier").when(
        F.isnotnull("keyword"), "non_product"
    )
    classified = with_fence_flag(candidates, "upload_id").withColumn("reason", reason)
    return classified.drop("is_within", "keyword")


def get_dropped_lines(
    parsed: DataFrame, validated: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return every line excluded from reports, with its raw text and first drop ``reason``."""
    join_keys = ["upload_id", "line_no"]
    rejected = validated.where("reason IS NOT NULL").select(*join_keys, "reason")
    first_occurrences = rejected.union(
        candidates.selectExpr(*join_keys, "coalesce(reason, 'counted')")
    )
    reason = "coalesce(nullif(status, 'ok'), reason, 'repeat') AS reason"
    classified = parsed.join(first_occurrences, join_keys, "left").selectExpr(
        *join_keys, reason, "line_text"
    )
    return classified.where("reason <> 'counted'")


def build_upload_reconciliation(
    layouts: DataFrame, dropped: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each upload's ``outcome``, dropped line counts, transaction count and ``revenue``.

    These counts and the revenue are null for refused uploads.
    """
    line_outcomes = dropped.select("upload_id", "reason")
    for df in lines.select("upload_id", "total_price"), get_accepted_upload_ids(
        layouts
    ):
        line_outcomes = line_outcomes.unionByName(df, allowMissingColumns=True)
    reason = F.col("reason")
    counts = line_outcomes.groupBy("upload_id").agg(
        *[
            F.count_if(reason.isin(*reasons)).alias(name)
            for name, reasons in DROP_COUNTERS.items()
        ],
        F.count("total_price").alias("transactions"),
        sum_or_zero("total_price").alias("revenue"),
    )
    outcome = "CASE WHEN NOT accepted THEN 'refused' WHEN transactions = 0 THEN 'empty'"
    return layouts.join(counts, "upload_id", "left").selectExpr(
        "upload_id",
        f"{outcome} ELSE 'analysed' END AS outcome",
        "missing_columns",
        "data_lines",
        *counts.drop("upload_id").columns,
    )


def compute_upload_key_metrics(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute key metrics for every accepted upload, with zeros if it has no reporting lines."""
    return sales.key_metrics(_with_placeholder_rows(lines, layouts), by="upload_id")


def compute_upload_statistics(layouts: DataFrame, enricher: LineEnricher) -> DataFrame:
    """Compute summary statistics for every accepted upload's enriched lines."""
    numeric_tables = [table.drop("line_no") for table in enricher.numbers()]
    return grouped_statistics(get_accepted_upload_ids(layouts), *numeric_tables)


def unreadable_dates(validated: DataFrame) -> DataFrame:
    """Return the rows whose date is non-null but matches no accepted format."""
    return validated.where("invoice_date IS NOT NULL AND sold_at IS NULL").drop(
        "sold_at", "reason"
    )


def date_report(
    layouts: DataFrame, validated: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return row counts by date format, key metrics and sales date range per accepted upload."""
    is_standard = parse_invoice_date(F.col("invoice_date")).isNotNull()
    format_category = F.when(is_standard, "standard").when(
        F.isnotnull("sold_at"), "further"
    )
    format_counts = (
        validated.where("invoice_date IS NOT NULL")
        .groupBy("upload_id", format_category.otherwise("unreadable").alias("form"))
        .agg(F.sum("copies").alias("copies"))
    )
    count_exprs = [
        F.expr(
            f"coalesce(sum(copies) FILTER (WHERE form = '{format_category}'), 0) AS {format_category}_dates"
        )
        for format_category in ("standard", "further", "unreadable")
    ]
    date_range = F.min("invoice_date").alias("first_sale"), F.max("invoice_date").alias(
        "last_sale"
    )
    format_counts, lines = (
        _with_placeholder_rows(df, layouts).groupBy("upload_id")
        for df in (format_counts, lines)
    )
    return format_counts.agg(*count_exprs).join(
        lines.agg(*sales.key_metric_exprs(), *date_range), "upload_id"
    )


def _with_placeholder_rows(df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add a row of nulls for each accepted upload, so that all appear in grouped results."""
    return df.unionByName(get_accepted_upload_ids(layouts), allowMissingColumns=True)
