"""Input loaders shared by the named queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketlens.jobs.incremental import merge_batches, start_ledger
from basketlens.operators.cleaning import (
    prepare_scoring_lines,
    valid_lines,
    get_valid_lines_low_shuffle,
)
from basketlens.operators.customers import ACTIVITY_COLUMNS
from basketlens.operators.reporting import prepare_reporting_lines
from basketlens.sources.scratch import materialize, scratch_path
from basketlens.sources.store import Store
from basketlens.sources.tables import load_table, table_path
from basketlens.sources.transactions import TransactionSource


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales ledger from the ``invoice_lines`` table."""
    return load_table(spark, data_dir, "invoice_lines")


def load_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger's valid lines."""
    return valid_lines(load_raw_lines(spark, data_dir))


def load_scoring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring lines without materializing them, for single-pass queries."""
    return prepare_scoring_lines(load_valid_lines(spark, data_dir))


def materialize_scoring_lines(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Materialize scoring lines for reuse, selecting ``ACTIVITY_COLUMNS`` and ``extra_columns``."""
    lines = prepare_scoring_lines(
        get_valid_lines_low_shuffle(load_raw_lines(spark, data_dir))
    )
    return materialize(lines.select(*ACTIVITY_COLUMNS, *extra_columns))


def load_reporting_lines(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Load the reporting lines, optionally selecting only ``columns`` and ``total_price``."""
    return prepare_reporting_lines(load_valid_lines(spark, data_dir), columns)


def run_job(job: Callable[..., Store], spark: SparkSession, data_dir: str) -> Store:
    """Run a transaction job on the ledger, writing its output to a scratch directory."""
    source = TransactionSource(table_path(data_dir, "invoice_lines"), "parquet")
    return job(spark, source, scratch_path(spark))


def build_merged_ledger(spark: SparkSession, data_dir: str) -> Store:
    """Initialize the ledger store and merge all feed batches into it."""
    ledger_store = run_job(start_ledger, spark, data_dir)
    return merge_batches(
        spark, table_path(data_dir, "invoice_feed"), ledger_store.folder
    )
