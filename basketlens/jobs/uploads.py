"""Jobs that process uploaded files from the ``uploads`` and ``upload_lines`` input tables.

``date_formats`` lists Spark datetime patterns to accept in addition to the two default formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.functions.money import spend_tier
from basketlens.models.group_segments import fit_group_segments, group_segment_report
from basketlens.operators import sales
from basketlens.operators import upload_reports as reports
from basketlens.operators.cleaning import get_accepted_lines
from basketlens.operators.customers import compute_reporting_rfm
from basketlens.operators.joins import join_lookup
from basketlens.operators.reporting import LineEnricher, prepare_reporting_lines
from basketlens.operators.uploads import (
    resolve_file_layouts,
    parse_lines,
    get_header_validation_results,
)
from basketlens.parallel import run_concurrently
from basketlens.sources.scratch import materialize, scratch_scope
from basketlens.sources.store import Store
from basketlens.sources.tables import load_table

_UPLOAD_KEY = "upload_id"


@scratch_scope()
def ingest_uploads(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    upload_ids: Sequence[int] | None = None,
) -> Store:
    """Ingest all or selected uploads into one typed table. Reloading an upload replaces its rows.

    Writes ``uploads`` (header validation result per file), ``transactions`` (valid lines) and
    ``quarantine`` (raw text of invalid lines). Read them with :func:`read_latest_load`.
    """
    layouts, parsed = read_uploads(spark, input_path, upload_ids)
    parsed = materialize(
        parsed.withColumn("line_text", F.expr("if(status = 'ok', '', line_text)"))
    )
    transactions = parsed.where("status = 'ok'").drop("status", "line_text")
    invalid_lines = parsed.where("status <> 'ok'").select(
        "upload_id", "line_no", "status", "line_text"
    )
    store = Store(spark, output_path)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.write("transactions", transactions),
            lambda: commit.write("quarantine", invalid_lines),
            lambda: commit.write("uploads", get_header_validation_results(layouts)),
        )
    return store


def read_latest_load(store: Store, table: str) -> DataFrame:
    """Read a table written by :func:`ingest_uploads`, keeping only each upload's latest load."""
    commits = list(store.commits("uploads"))
    df = store.read(table, commits)
    if len(commits) > 1:
        latest_commits = (
            store.read("uploads", commits)
            .groupBy("upload_id")
            .agg(F.max("commit").alias("newest"), F.sum("data_lines").alias("lines"))
        )
        df = join_lookup(df, materialize(latest_commits), "upload_id").where(
            "commit = newest"
        )
    return df.drop("commit", "newest")


@scratch_scope()
def analyse_uploads(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    upload_ids: Sequence[int] | None = None,
    date_formats: Sequence[str] = (),
) -> Store:
    """Validate, clean and compute customer metrics for each upload independently.

    Writes ``customers``, ``refused_uploads`` (missing columns per rejected upload),
    ``date_report`` (date counts by upload and format) and ``unreadable_dates`` (rows whose date
    could not be parsed).
    """
    return write_analysis(
        *read_uploads(spark, input_path, upload_ids), output_path, date_formats
    )


@scratch_scope()
def write_analysis(
    layouts: DataFrame,
    parsed: DataFrame,
    output_path: str,
    date_formats: Sequence[str] = (),
) -> Store:
    """Write the :func:`analyse_uploads` tables from the output of :func:`read_uploads`."""
    spark = parsed.sparkSession
    validated = materialize(reports.validate_upload_lines(parsed, date_formats))
    rejected_uploads = layouts.where("NOT accepted").select(
        "upload_id", "missing_columns"
    )
    store = Store(spark, output_path)
    with store.commit() as commit:
        lines, *_ = run_concurrently(
            spark,
            lambda: prepare_reporting_lines(
                get_accepted_lines(validated),
                ["customer_id", "invoice_date"],
                _UPLOAD_KEY,
            ),
            lambda: commit.write(
                "unreadable_dates", reports.unreadable_dates(validated)
            ),
            lambda: commit.write("refused_uploads", rejected_uploads),
        )
        date_report = reports.date_report(layouts, validated, lines)
        run_concurrently(
            spark,
            lambda: commit.write(
                "customers", cast_decimals_to_double(_tiered_customers(lines))
            ),
            lambda: commit.write("date_report", cast_decimals_to_double(date_report)),
        )
    return store


def _tiered_customers(lines: DataFrame) -> DataFrame:
    return compute_reporting_rfm(lines, _UPLOAD_KEY).withColumn(
        "spend_tier", spend_tier(F.col("monetary"))
    )


@scratch_scope()
def write_upload_dashboards(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    date_formats: Sequence[str] = (),
) -> Store:
    """Write the dashboard tables and a line reconciliation report for each upload.

    All tables are keyed by ``upload_id`` and share one cleaning pass: ``accounts`` (upload status
    and line counts by outcome), ``quarantine`` (all dropped lines), ``preview``,
    ``summary_statistics``, ``key_metrics``, ``monthly_sales``, ``top_products``,
    ``segment_report`` and its ``models``.
    """
    layouts, parsed = read_uploads(spark, input_path)
    parsed = materialize(parsed)
    validated = materialize(reports.validate_upload_lines(parsed, date_formats))
    candidates = materialize(reports.classify_candidates(validated))
    lines = candidates.where("reason IS NULL").drop("reason")
    store = Store(spark, output_path)
    with store.commit() as commit:

        def write(table: str, report: DataFrame) -> DataFrame:
            return commit.write(table, cast_decimals_to_double(report))

        def write_reconciliation() -> None:
            dropped = write(
                "quarantine", reports.get_dropped_lines(parsed, validated, candidates)
            )
            write(
                "accounts", reports.build_upload_reconciliation(layouts, dropped, lines)
            )

        def write_overview() -> None:
            enricher = LineEnricher(lines, _UPLOAD_KEY)
            write("preview", enricher.leading("line_no"))
            write(
                "summary_statistics",
                reports.compute_upload_statistics(layouts, enricher),
            )

        def write_sales_reports() -> None:
            write("key_metrics", reports.compute_upload_key_metrics(layouts, lines))
            write("monthly_sales", sales.compute_monthly_growth(lines, _UPLOAD_KEY))
            write("top_products", sales.top_products(lines, _UPLOAD_KEY))

        def write_segments() -> None:
            customers = compute_reporting_rfm(lines, _UPLOAD_KEY)
            models = write("models", fit_group_segments(customers, _UPLOAD_KEY))
            write(
                "segment_report", group_segment_report(customers, models, _UPLOAD_KEY)
            )

        run_concurrently(
            spark,
            write_reconciliation,
            write_overview,
            write_sales_reports,
            write_segments,
        )
    return store


def read_uploads(
    spark: SparkSession, input_path: str, upload_ids: Sequence[int] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the file layout of each upload and the parsed lines of the accepted uploads."""
    tables = [
        load_table(spark, input_path, name) for name in ("uploads", "upload_lines")
    ]
    if upload_ids is not None:
        tables = [table.where(F.col("upload_id").isin(*upload_ids)) for table in tables]
    uploads, upload_lines = tables
    layouts = materialize(resolve_file_layouts(uploads, upload_lines))
    return layouts, parse_lines(upload_lines, layouts)
