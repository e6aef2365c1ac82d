"""Jobs that clean transactions using the reporting rules and write sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.operators import sales
from basketlens.operators.cleaning import (
    get_accepted_lines,
    get_failed_rows,
    valid_lines,
    write_screened_rows,
)
from basketlens.operators.customers import compute_reporting_rfm
from basketlens.operators.reporting import LineEnricher, prepare_reporting_lines
from basketlens.operators.statistics import summary_statistics
from basketlens.parallel import run_concurrently
from basketlens.sources.scratch import scratch_scope
from basketlens.sources.store import Store
from basketlens.sources.transactions import (
    TransactionSource,
    quarantine_corrupt_records,
)


@scratch_scope()
def prepare_lines(
    spark: SparkSession, source: TransactionSource, output_path: str
) -> Store:
    """Clean transactions for reporting, repair prices, and add calendar and customer attributes.

    Tables: ``prepared_lines``, ``customers`` with the reporting metrics, and ``quarantine`` with
    corrupt records and rows that fail validation, such as those with an unparseable date.
    """
    validated_df = write_screened_rows(source.read_with_faults(spark))
    lines_df = prepare_reporting_lines(get_accepted_lines(validated_df))
    store = Store(spark, output_path)
    with store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.write(
                "prepared_lines",
                cast_decimals_to_double(LineEnricher(lines_df).lines()),
            ),
            lambda: commit.write(
                "customers", cast_decimals_to_double(compute_reporting_rfm(lines_df))
            ),
            lambda: commit.write("quarantine", get_failed_rows(validated_df)),
        )
    return store


@scratch_scope()
def write_dashboard(
    spark: SparkSession, source: TransactionSource, output_path: str
) -> Store:
    """Clean the input once and write all sales dashboard tables.

    Tables: ``key_metrics``, ``monthly_sales``, ``top_products``, ``summary_statistics``,
    ``preview`` and ``unreadable``.
    """
    raw_df = source.read_with_faults(spark)
    store = Store(spark, output_path)
    with store.commit() as commit:
        lines_df = prepare_reporting_lines(
            valid_lines(quarantine_corrupt_records(raw_df, commit))
        )

        def write_report(table: str, report_df: DataFrame) -> None:
            commit.write(table, cast_decimals_to_double(report_df))

        enricher, *_ = run_concurrently(
            spark,
            lambda: LineEnricher(lines_df),
            lambda: write_report("key_metrics", sales.key_metrics(lines_df)),
            lambda: write_report(
                "monthly_sales", sales.compute_monthly_growth(lines_df)
            ),
            lambda: write_report("top_products", sales.top_products(lines_df)),
        )
        run_concurrently(
            spark,
            lambda: write_report(
                "summary_statistics", summary_statistics(*enricher.numbers())
            ),
            lambda: write_report("preview", enricher.preview()),
        )
    return store


def dashboard_figures(store: Store) -> DataFrame:
    """Return a saved dashboard's chart data, unpivoted to ``report``, ``label`` and ``value``."""
    metric_names = ("customers", "transactions", "revenue")
    stack_args = ", ".join(f"'{name}', double({name})" for name in metric_names)
    monthly_expr = "stack(2, 'monthly_sales', year_month, revenue, 'monthly_growth', year_month, growth)"
    return (
        store.latest("key_metrics")
        .selectExpr(
            "'key_metrics' AS report", f"stack(3, {stack_args}) AS (label, value)"
        )
        .union(store.latest("monthly_sales").selectExpr(monthly_expr))
        .union(
            store.latest("top_products").selectExpr(
                "'top_products'", "description", "revenue"
            )
        )
    )
