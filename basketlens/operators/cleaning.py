"""Data cleaning shared by scoring and reporting, and preparation of sales lines for scoring.

Every rule applies to all input columns, including extra ones: they are part of the deduplication
key, a missing value in them drops the row, and their text is cleaned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import dates
from basketlens.functions.columns import (
    quoted,
    text_columns,
    with_column_evaluated_once,
)
from basketlens.functions.money import line_total
from basketlens.functions.text import is_missing_marker_sql, scoring_text
from basketlens.operators.repeats import count_copies, count_rare_copies
from basketlens.schema import PARSE_ERROR_COLUMNS
from basketlens.sizing import fits_broadcast, repartition_large_splits
from basketlens.sources.scratch import ZSTD_OPTIONS, materialize, releasing_scratch

# Returns and free items are not sales. The upper bound keeps prices within their decimal type.
SALE_TEST = "quantity > 0 AND unit_price > 0 AND unit_price < 1e12"

# Completeness predicates by data type, applied in addition to the null check.
_PRESENCE_TESTS = {
    "string": "{} <> ''",
    "float": "NOT isnan({})",
    "double": "NOT isnan({})",
    "array<string>": "forall({}, item -> item IS NOT NULL)",
}


def is_complete(raw: DataFrame) -> Column:
    """Return a predicate matching rows with no null, NaN or empty string values."""
    predicates = []
    for name, dtype in raw.dtypes:
        predicates.append(f"{quoted(name)} IS NOT NULL")
        if dtype in _PRESENCE_TESTS:
            predicates.append(_PRESENCE_TESTS[dtype].format(quoted(name)))
    return F.expr(" AND ".join(predicates))


def has_missing_marker(rows: DataFrame) -> Column:
    """Return a predicate matching complete rows with a missing-value marker such as ``NA``."""
    predicates = [is_missing_marker_sql(quoted(name)) for name in text_columns(rows)]
    return F.expr(" OR ".join(predicates) or "false")


def filter_complete_sales(raw: DataFrame) -> DataFrame:
    """Filter raw rows to complete sales. These checks are cheap enough to run during the scan."""
    return raw.where(is_complete(raw)).where(SALE_TEST)


def with_sale_time(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Parse ``invoice_date`` into a ``sold_at`` timestamp, which is null if parsing fails.

    ``date_formats`` are datetime patterns to accept in addition to the two default formats.
    """
    date_col = F.col("invoice_date")
    if "invoice_date" not in text_columns(raw):
        return raw.withColumn("sold_at", date_col.cast("timestamp_ntz"))
    if date_formats:
        raw = with_column_evaluated_once(
            raw, "sold_at", dates.normalize_to_iso(date_col, date_formats)
        )
        date_col = F.col("sold_at")
    return with_column_evaluated_once(
        raw, "sold_at", dates.parse_invoice_date(date_col)
    )


def with_rejection_reason(
    raw: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Add ``sold_at`` and ``reason``: the first check a raw row fails, or null if it is valid.

    Malformed records use their parse error as the reason.
    """
    reason = (
        F.when(~is_complete(raw.drop(*PARSE_ERROR_COLUMNS)), "incomplete")
        .when(F.isnull("sold_at"), "bad_date")
        .when(~F.expr(SALE_TEST), "not_a_sale")
    )
    if "record_fault" in raw.columns:
        reason = F.coalesce("record_fault", reason)
    return (
        with_sale_time(raw, date_formats)
        .withColumn("reason", reason)
        .drop("record_fault")
    )


def to_sales_lines(parsed_df: DataFrame) -> DataFrame:
    """Convert valid rows to lines: move ``sold_at`` to ``invoice_date`` and add ``total_price``."""
    columns = {"invoice_date": F.col("sold_at"), "total_price": line_total()}
    return parsed_df.withColumns(columns).drop("sold_at")


def valid_lines(
    raw: DataFrame, keep_repeats: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated, complete sales lines with valid dates. Supports streaming input.

    Deduplication uses the raw values, so rows that differ only in date format are both kept.
    Dates are parsed after the shuffle, once per distinct row.
    """
    sales = filter_complete_sales(raw)
    if not keep_repeats:
        sales = repartition_large_splits(sales).distinct()
    return to_sales_lines(
        with_sale_time(sales, date_formats).where("sold_at IS NOT NULL")
    )


def get_valid_lines_low_shuffle(raw: DataFrame) -> DataFrame:
    """Return :func:`valid_lines` for a materialized table, shuffling only potential duplicates.

    Data locality is preserved, so downstream aggregations shuffle less too. This takes three
    scans, so a table within the broadcast threshold uses a full shuffle instead.
    """
    if fits_broadcast(raw):
        return valid_lines(raw)
    return valid_lines(
        count_rare_copies(filter_complete_sales(raw)).drop("copies"), keep_repeats=True
    )


def screen_rows(
    raw: DataFrame, count: Callable[[DataFrame], DataFrame] = count_copies
) -> DataFrame:
    """Deduplicate and validate raw rows, adding a ``copies`` count and a rejection ``reason``.

    One pass over the input then serves both :func:`get_accepted_lines` and :func:`get_failed_rows`.
    """
    return with_rejection_reason(count(raw))


@releasing_scratch
def write_screened_rows(raw: DataFrame, needs_parsing: bool = True) -> DataFrame:
    """Materialize the result of :func:`screen_rows`, shuffling only potential duplicates.

    The rows are scanned three times, so input that ``needs_parsing`` is first staged as Parquet.
    """
    staged_df = materialize(raw, ZSTD_OPTIONS) if needs_parsing else raw
    return materialize(screen_rows(staged_df, count_rare_copies), ZSTD_OPTIONS)


def get_accepted_lines(screened_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation; equivalent to :func:`valid_lines` on raw rows."""
    return to_sales_lines(
        screened_df.where("reason IS NULL").drop(
            "copies", "reason", *PARSE_ERROR_COLUMNS
        )
    )


def get_failed_rows(screened_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values, ``copies`` and ``reason``."""
    return screened_df.where("reason IS NOT NULL").drop("sold_at")


def clean_text(
    lines: DataFrame, clean_fn: Callable[[Column | str], Column]
) -> DataFrame:
    """Clean all strings, including arrays and keys, so ``A-1`` and ``A1`` become the same code."""
    cleaned_columns = {name: clean_fn(quoted(name)) for name in text_columns(lines)}
    array_columns = [name for name, dtype in lines.dtypes if dtype == "array<string>"]
    return lines.withColumns(
        cleaned_columns
        | {name: F.transform(quoted(name), clean_fn) for name in array_columns}
    )


def with_calendar_columns(
    lines: DataFrame, day_of_week: Callable[[str], Column]
) -> DataFrame:
    """Add ``year``, ``month``, ``day_of_week`` in the given numbering, and ``season``."""
    month = F.month("invoice_date")
    return lines.withColumns(
        {
            "year": F.year("invoice_date"),
            "month": month,
            "day_of_week": day_of_week("invoice_date"),
            "season": dates.season(month),
        }
    )


def prepare_scoring_lines(valid_df: DataFrame) -> DataFrame:
    """Clean text for scoring and add calendar columns (Sunday = 1, Saturday = 7)."""
    return with_calendar_columns(clean_text(valid_df, scoring_text), F.dayofweek)
