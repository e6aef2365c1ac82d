"""Jobs that update tables incrementally as invoice feed batches arrive.

The *ledger* is an append-only, deduplicated table of valid lines. Customer scores and monthly
sales are derived from it: each of their commits checkpoints the last ledger commit processed, and
the next run reads only the lines appended since. This gives exactly-once processing, even when a
run is interrupted or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import updates
from basketlens.operators.cleaning import (
    to_sales_lines,
    filter_complete_sales,
    with_sale_time,
)
from basketlens.operators.joins import find_new_rows
from basketlens.operators.repeats import count_rare_copies
from basketlens.operators.sales import with_year_month
from basketlens.schema import HEADER_COLUMNS, TRANSACTION_COLUMNS
from basketlens.sources.scratch import ZSTD_OPTIONS, materialize, scratch_scope
from basketlens.sources.store import Commit, Store
from basketlens.sources.tables import read_table
from basketlens.sources.transactions import (
    TransactionSource,
    quarantine_corrupt_records,
    with_iso_dates,
)

# The deduplication key is two independent 64-bit hashes of a line's eight raw values, including
# the date string, so a merge reads only 16 bytes per stored line. With a trillion lines, the
# probability of any collision on both hashes is about 1e-15.
_LINE_KEY = ("key_0", "key_1")

# Computes a table's next state from ledger lines and may write auxiliary tables to the commit.
_Step = Callable[[DataFrame, Commit], DataFrame]


@scratch_scope()
def start_ledger(
    spark: SparkSession, source: TransactionSource, ledger_path: str
) -> Store:
    """Initialize the ledger with valid historical lines, unless it already exists.

    Tables: ``lines``, partitioned by month (see :func:`read_ledger_lines`), and ``unreadable``.
    """
    ledger = Store(spark, ledger_path)
    if ledger.newest("lines") is None:
        raw_df = source.read_with_faults(spark, list(HEADER_COLUMNS))
        with ledger.commit(deliveries={}) as commit:
            parsed_df = quarantine_corrupt_records(raw_df, commit)
            sales_df = filter_complete_sales(parsed_df.select(*TRANSACTION_COLUMNS))
            if source.file_format != "parquet":
                sales_df = materialize(sales_df, ZSTD_OPTIONS)
            deduplicated_df = count_rare_copies(sales_df).drop("copies")
            ledger_df = _to_ledger_rows(
                deduplicated_df.withColumn("first_batch", F.lit(0))
            )
            commit.write("lines", ledger_df, partition_by=["year_month"])
    return ledger


@scratch_scope()
def merge_batches(
    spark: SparkSession,
    feed_path: str,
    ledger_path: str,
    batches: Sequence[int] | None = None,
    date_formats: Sequence[str] = (),
) -> Store:
    """Append new valid lines from feed batches to the ledger (default: new or changed batches).

    The ledger records each batch's row count at merge time, so late-arriving rows with an old
    batch number are picked up. Pending batches are merged in a single pass, with the same result
    as merging them in order: ``first_batch`` is the earliest batch containing the line. Only keys
    in the affected month partitions are read. ``date_formats`` lists extra date formats to accept.
    """
    ledger = Store(spark, ledger_path)
    ledger_df = ledger.appended("lines")
    merged_counts = ledger.require("lines").notes["deliveries"]
    feed_df = with_iso_dates(read_table(spark, feed_path, "invoice_feed"), date_formats)
    batch_counts = dict(feed_df.groupBy("batch_no").count().collect())
    if batches is None:
        batches = [
            batch
            for batch, count in batch_counts.items()
            if count != merged_counts.get(str(batch))
        ]
    if not batches:
        return ledger

    incoming_df = materialize(
        _to_ledger_rows(
            filter_complete_sales(feed_df.where(F.col("batch_no").isin(*batches)))
            .groupBy(*TRANSACTION_COLUMNS)
            .agg(F.min("batch_no").alias("first_batch"))
        ),
        ZSTD_OPTIONS,
    )
    months = [
        row.year_month for row in incoming_df.select("year_month").distinct().collect()
    ]
    new_df = find_new_rows(
        incoming_df, ledger_df.where(F.col("year_month").isin(months)), _LINE_KEY
    )
    updated_counts = merged_counts | {
        str(batch): batch_counts.get(batch, 0) for batch in batches
    }
    with ledger.commit(deliveries=updated_counts) as commit:
        commit.write(
            "lines", new_df.select(ledger_df.columns), partition_by=["year_month"]
        )
    return ledger


def read_ledger_lines(ledger: Store) -> DataFrame:
    """Read all valid ledger lines with their ``first_batch`` (0 for the initial load)."""
    return ledger.appended("lines").select(
        *TRANSACTION_COLUMNS, "total_price", "first_batch"
    )


@scratch_scope()
def refresh_customer_scores(
    spark: SparkSession, ledger_path: str, output_path: str
) -> Store:
    """Upsert customers from new ledger lines, then recompute recency and ranks for all customers.

    Tables: ``customers``, and ``invoices``, which prevents double-counting invoices that span
    multiple batches.
    """
    store = Store(spark, output_path)

    def start(lines_df: DataFrame, commit: Commit) -> DataFrame:
        invoices_df = commit.write("invoices", updates.get_customer_invoices(lines_df))
        return updates.build_initial_scores(lines_df, invoices_df)

    def update(lines_df: DataFrame, commit: Commit) -> DataFrame:
        incoming_df = materialize(updates.get_customer_invoices(lines_df))
        new_df = find_new_rows(
            incoming_df, store.appended("invoices"), incoming_df.columns
        )
        invoices_df = commit.write("invoices", new_df)
        return updates.update_scores(store.latest("customers"), lines_df, invoices_df)

    return _refresh_table(Store(spark, ledger_path), store, "customers", start, update)


def refresh_monthly_sales(
    spark: SparkSession, ledger_path: str, output_path: str
) -> Store:
    """Add new ledger lines to the totals for their sale month and recompute growth.

    Table: ``monthly_sales``.
    """
    store = Store(spark, output_path)
    return _refresh_table(
        Store(spark, ledger_path),
        store,
        "monthly_sales",
        start=lambda df, _: updates.build_initial_monthly_sales(df),
        update=lambda df, _: updates.update_monthly_sales(
            store.latest("monthly_sales"), df
        ),
    )


def compact_tables(
    spark: SparkSession, output_path: str, tables: Sequence[str]
) -> Store:
    """Compact the small files that batch or streaming jobs have appended to the given tables.

    Run this between runs of the job that writes them. Reads then scan one directory per
    compaction and per subsequent batch, instead of one for every batch ever written.
    """
    store = Store(spark, output_path)
    for table in tables:
        store.compact(table)
    return store


def _to_ledger_rows(sales_df: DataFrame) -> DataFrame:
    hash_inputs = [name for name in TRANSACTION_COLUMNS if name != "invoice_date"]
    hash_inputs.append(F.col("invoice_date").cast("string"))
    key_cols = {
        name: F.xxhash64(F.lit(seed), *hash_inputs)
        for seed, name in enumerate(_LINE_KEY)
    }
    timestamped_df = with_sale_time(sales_df.withColumns(key_cols))
    return with_year_month(to_sales_lines(timestamped_df.where("sold_at IS NOT NULL")))


def _refresh_table(
    ledger: Store, store: Store, table: str, start: _Step, update: _Step
) -> Store:
    """Refresh ``table``, using ``start`` for the initial load and ``update`` for later commits."""
    ledger.require("lines")
    if store.newest(table) is None:
        *_, initial_commit = ledger.commits("lines")
        with store.commit(ledger_commit=initial_commit.number) as commit:
            commit.write(table, start(ledger.read("lines", [initial_commit]), commit))
    checkpoint = store.require(table).notes["ledger_commit"]
    if pending := list(
        takewhile(lambda commit: commit.number > checkpoint, ledger.commits("lines"))
    ):
        with store.commit(ledger_commit=pending[0].number) as commit:
            commit.write(table, update(ledger.read("lines", pending), commit))
    return store
