"""Jobs that clean transactions using the scoring rules and compute customer scores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.operators.cleaning import (
    get_accepted_lines,
    get_failed_rows,
    prepare_scoring_lines,
    screen_rows,
    valid_lines,
    write_screened_rows,
)
from basketlens.operators.customers import attach_scores, score_customers
from basketlens.operators.history import build_monthly_snapshots
from basketlens.operators.quality import get_rejected_rows
from basketlens.parallel import run_concurrently
from basketlens.schema import SCORE_COLUMNS, SCORING_HEADERS
from basketlens.sources.scratch import scratch_scope
from basketlens.sources.store import Store
from basketlens.sources.transactions import (
    TransactionSource,
    quarantine_corrupt_records,
)


@scratch_scope()
def score_lines(
    spark: SparkSession, source: TransactionSource, output_path: str
) -> Store:
    """Clean transactions and write every line with its customer's metrics and score.

    Tables: ``scored_lines``, and ``quarantine`` with rows that fail validation, such as those with
    an unparseable date. Corrupt records are quarantined with their source file and raw text.
    """
    raw_df = source.read_with_faults(spark, SCORING_HEADERS)
    validated_df = write_screened_rows(raw_df, source.needs_parsing)
    lines_df = prepare_scoring_lines(get_accepted_lines(validated_df))
    store = Store(spark, output_path)
    with store.commit() as commit:
        scores_df, _ = run_concurrently(
            spark,
            lambda: score_customers(lines_df),
            lambda: commit.write("quarantine", get_failed_rows(validated_df)),
        )
        commit.write(
            "scored_lines", cast_decimals_to_double(attach_scores(lines_df, scores_df))
        )
    return store


def quarantine_rows(
    spark: SparkSession, source: TransactionSource, output_path: str
) -> Store:
    """Write all raw rows dropped by cleaning, including duplicates, with the rejection reason.

    Table: ``rejected_lines``.
    """
    raw_df = source.read_with_faults(spark, SCORING_HEADERS)
    store = Store(spark, output_path)
    with store.commit() as commit:
        commit.write("rejected_lines", get_rejected_rows(screen_rows(raw_df)))
    return store


@scratch_scope()
def backfill_snapshots(
    spark: SparkSession,
    source: TransactionSource,
    output_path: str,
    months: Sequence[str] | None = None,
) -> Store:
    """Backfill month-end customer score snapshots for all months, or overwrite the given months.

    Tables: ``snapshots``, partitioned by month (see :func:`read_snapshots`), and
    ``unreadable``.
    """
    raw_df = source.read_with_faults(spark, SCORING_HEADERS)
    store = Store(spark, output_path)
    with store.commit(months=months) as commit:
        lines_df = prepare_scoring_lines(
            valid_lines(quarantine_corrupt_records(raw_df, commit))
        )
        snapshots_df = build_monthly_snapshots(lines_df, months)
        output_df = cast_decimals_to_double(
            snapshots_df.select("year_month", "customer_id", *SCORE_COLUMNS)
        )
        commit.write("snapshots", output_df, partition_by=["year_month"])
    return store


def read_snapshots(store: Store) -> DataFrame:
    """Read the score history, taking each month from the latest commit that covers it."""
    snapshot_dfs, seen_months = [], set()
    for commit in store.commits("snapshots"):
        snapshot_dfs.append(
            store.read("snapshots", [commit]).where(
                ~F.col("year_month").isin(seen_months)
            )
        )
        if commit.notes["months"] is None:
            break
        seen_months.update(commit.notes["months"])
    return reduce(DataFrame.union, snapshot_dfs or [store.latest("snapshots")]).drop(
        "commit"
    )
