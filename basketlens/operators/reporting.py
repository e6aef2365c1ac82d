"""Filter and enrich invoice lines for reporting.

The order of the rules affects the results: quartiles are computed before non-products are removed,
medians after, and customer totals last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.functions.products import non_product_keyword, product_category
from basketlens.functions.text import reporting_text
from basketlens.operators.cleaning import (
    clean_text,
    has_missing_marker,
    with_calendar_columns,
)
from basketlens.operators.customers import compute_reporting_rfm, compute_spend_tiers
from basketlens.operators.joins import join_lookup
from basketlens.operators.outliers import drop_outliers
from basketlens.operators.prices import (
    compute_median_prices,
    prune_medians_for_repairs,
    count_prices,
    repair_prices,
)
from basketlens.operators.ranking import get_top_rows
from basketlens.operators.sales import PREVIEW_LINES, get_earliest_lines
from basketlens.parallel import run_concurrently
from basketlens.sources.scratch import ZSTD_OPTIONS, materialize


def prepare_candidate_lines(valid_df: DataFrame) -> DataFrame:
    """Return valid lines without missing-value markers, with text cleaned for reporting.

    Column ``keyword`` holds the matched non-product keyword, and is null for products.
    """
    cleaned_df = clean_text(
        valid_df.where(~has_missing_marker(valid_df)), reporting_text
    )
    return cleaned_df.withColumn("keyword", non_product_keyword("description"))


def materialize_candidate_totals(valid_df: DataFrame) -> DataFrame:
    """Materialize the candidate lines' ``total_price``, the only column outlier fences need."""
    return materialize(prepare_candidate_lines(valid_df).select("total_price"))


def filter_reportable_lines(
    candidates_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Drop outliers and non-products from a materialized table of candidate lines."""
    return drop_outliers(candidates_df, by).where("keyword IS NULL").drop("keyword")


def prepare_reporting_lines(
    valid_df: DataFrame, columns: Sequence[str] | None = None, by: str | None = None
) -> DataFrame:
    """Return the valid lines to include in reports.

    The outlier fences depend on all candidates, so these are materialized once and the result is
    cheap to reread. Pass the ``columns`` needed besides ``total_price`` to avoid cleaning or
    writing the others. With ``by``, fences are computed per group.
    """
    candidates_df = prepare_candidate_lines(valid_df)
    if columns is not None:
        required_cols = dict.fromkeys(
            [*group_columns(by), *columns, "total_price", "keyword"]
        )
        candidates_df = candidates_df.select(*required_cols)
    return filter_reportable_lines(materialize(candidates_df, ZSTD_OPTIONS), by)


def with_product_category(lines: DataFrame) -> DataFrame:
    """Add ``product_category``: Gift, Set or Regular."""
    return lines.withColumn("product_category", product_category("description"))


def compute_reporting_customer_metrics(
    valid_df: DataFrame, by: str | None = None
) -> DataFrame:
    """Compute reporting metrics per customer, for callers that do not need the lines themselves."""
    return compute_reporting_rfm(
        prepare_reporting_lines(valid_df, ["customer_id", "invoice_date"], by), by
    )


class LineEnricher:
    """Repairs prices and enriches reporting lines using product and customer lookups built from them.

    With ``by``, the lookups are computed per group.
    """

    def __init__(self, lines: DataFrame, by: str | None = None):
        def build_product_tables() -> tuple[DataFrame, DataFrame]:
            price_counts_df = materialize(count_prices(lines, by))
            return price_counts_df, prune_medians_for_repairs(
                price_counts_df,
                materialize(compute_median_prices(price_counts_df, by)),
                by,
            )

        self._lines, self._by = lines, by
        (self._prices, self._medians), self._tiers = run_concurrently(
            lines.sparkSession,
            build_product_tables,
            lambda: materialize(compute_spend_tiers(lines, by).drop("spend")),
        )

    def lines(self) -> DataFrame:
        """Return all lines enriched with calendar, product and customer attributes.

        Weekdays run from Monday 0 to Sunday 6.
        """
        return self._prepare(self._lines)

    def preview(self) -> DataFrame:
        """Return the earliest enriched lines. The limit is applied before any joins."""
        return self._prepare(get_earliest_lines(self._lines))

    def leading(self, order_by: str) -> DataFrame:
        """Like :meth:`preview`, but return the first lines of each group, ordered by ``order_by``."""
        top_df = get_top_rows(self._lines, [order_by], PREVIEW_LINES, self._by)
        return self._prepare(top_df.drop("position"))

    def numbers(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the numeric columns of the enriched lines as three DataFrames, for statistics.

        Repaired prices and purchase frequencies come from the product and customer tables, weighted
        by a ``lines`` count, which avoids joining either table to the lines.
        """
        return (
            with_calendar_columns(self._lines, F.weekday).drop("unit_price"),
            repair_prices(self._prices, self._medians, by=self._by),
            self._tiers.select(*group_columns(self._by), "purchase_frequency", "lines"),
        )

    def _prepare(self, lines: DataFrame) -> DataFrame:
        repaired_df = repair_prices(lines, self._medians, by=self._by)
        enriched_df = with_product_category(
            with_calendar_columns(repaired_df, F.weekday)
        )
        return join_lookup(
            enriched_df, self._tiers, [*group_columns(self._by), "customer_id"]
        )
