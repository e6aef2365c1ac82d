"""Tests that incremental jobs produce the same tables when batches are regrouped, replayed or interrupted."""

import re
from datetime import datetime

import pytest

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs import incremental
from basketlens.plans import customers_sql, feeds_sql
from basketlens.sources.store import Commit
from basketlens.sources.tables import table_path
from basketlens.sources.transactions import TransactionSource
from tests.support import Line, assert_matches_sql, write_table


def interrupt_after_write(job, *args):
    original_write = Commit.write

    def write_then_raise(*write_args, **options):
        original_write(*write_args, **options)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", write_then_raise)
        job(*args)


def test_incremental_load_matches_sql_after_replays_and_interruptions(
    spark, awkward_dir, tmp_path
):
    history_source = TransactionSource(
        table_path(awkward_dir, "invoice_lines"), "parquet"
    )
    feed_path = table_path(awkward_dir, "invoice_feed")
    ledger_path, scores_path, sales_path = (str(tmp_path / name) for name in "abc")

    def refresh():
        scores_store = incremental.refresh_customer_scores(
            spark, ledger_path, scores_path
        )
        sales_store = incremental.refresh_monthly_sales(spark, ledger_path, sales_path)
        customers_df = scores_store.latest("customers").drop("last_purchase")
        return cast_decimals_to_double(customers_df), cast_decimals_to_double(
            sales_store.latest("monthly_sales")
        )

    ledger = incremental.start_ledger(spark, history_source, ledger_path)
    initial_scores_df = refresh()[0].drop("initial_score")
    assert_matches_sql(
        initial_scores_df, customers_sql.CUSTOMER_RFM_SCORES, awkward_dir
    )

    incremental.merge_batches(spark, feed_path, ledger_path, [1])
    interrupt_after_write(
        incremental.refresh_customer_scores, spark, ledger_path, scores_path
    )
    interrupt_after_write(
        incremental.refresh_monthly_sales, spark, ledger_path, sales_path
    )
    refresh()
    incremental.start_ledger(spark, history_source, ledger_path)
    incremental.merge_batches(spark, feed_path, ledger_path, [1])
    interrupt_after_write(incremental.merge_batches, spark, feed_path, ledger_path, [2])
    interrupt_after_write(incremental.compact_tables, spark, ledger_path, ["lines"])
    incremental.compact_tables(spark, ledger_path, ["lines"])
    incremental.compact_tables(spark, scores_path, ["invoices"])
    incremental.merge_batches(spark, feed_path, ledger_path)
    refresh()

    last_commit = ledger.newest("lines").number
    incremental.merge_batches(spark, feed_path, ledger_path)
    assert ledger.newest("lines").number == last_commit

    customers_df, monthly_sales_df = refresh()
    lines_df = cast_decimals_to_double(incremental.read_ledger_lines(ledger))
    assert_matches_sql(lines_df, feeds_sql.MERGE_FEED_LINES, awkward_dir)
    assert_matches_sql(customers_df, feeds_sql.UPSERT_CUSTOMER_SCORES, awkward_dir)
    assert_matches_sql(monthly_sales_df, feeds_sql.REFRESH_MONTHLY_SALES, awkward_dir)


@pytest.fixture
def small_ledger(spark, tmp_path):
    """Seed a ledger with invoice 1; return a function that adds lines to batch 1 and merges the feed."""
    history_path = write_table(
        tmp_path / "history.parquet", "invoice_lines", [Line("1")]
    )
    source = TransactionSource(history_path, "parquet")
    ledger = incremental.start_ledger(spark, source, str(tmp_path / "out"))

    def write_and_merge(file_stem, *lines, **options):
        rows = [(0, 1, datetime(2024, 3, 8), *line) for line in lines]
        write_table(tmp_path / "feed" / f"{file_stem}.parquet", "invoice_feed", rows)
        incremental.merge_batches(
            spark, str(tmp_path / "feed"), ledger.folder, **options
        )
        ledger_df = incremental.read_ledger_lines(ledger)
        return sorted(ledger_df.select("invoice_no", "first_batch").collect())

    return write_and_merge


def test_merges_late_arriving_rows_of_processed_batch(small_ledger):
    assert small_ledger("early", Line("1"), Line("2")) == [("1", 0), ("2", 1)]
    late_lines = Line("2"), Line("3", invoice_date="2024-03-07")
    actual = small_ledger("late", *late_lines, date_formats=["yyyy-MM-dd"])
    assert actual == [("1", 0), ("2", 1), ("3", 1)]


@pytest.mark.usefixtures("cluster_like")
def test_merge_scans_only_key_columns_of_affected_month_partitions(
    small_ledger, monkeypatch
):
    plans, original_write = [], Commit.write

    def write_spy(commit, table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(commit, table, df, **options)

    monkeypatch.setattr(Commit, "write", write_spy)
    small_ledger("batch", Line("2"))
    pruned_scan_pattern = (
        r"FileScan parquet \[([^]]*commit[^]]*)\].*PartitionFilters: \[[^]]"
    )
    (scanned_columns,) = re.findall(pruned_scan_pattern, plans[0])
    assert "Broadcast" not in plans[0]
    assert set(re.sub(r"#\w+", "", scanned_columns).split(",")) == {
        "key_0",
        "key_1",
        "commit",
        "year_month",
    }


def test_merge_requires_initialized_ledger(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        incremental.merge_batches(
            spark, table_path(awkward_dir, "invoice_feed"), str(tmp_path)
        )
