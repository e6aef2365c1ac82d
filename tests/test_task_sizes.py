"""Test that the number of rows per task stays bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from basketlens import sizing
from basketlens.jobs.scoring import quarantine_rows
from basketlens.operators.cleaning import (
    screen_rows,
    valid_lines,
    get_valid_lines_low_shuffle,
)
from basketlens.sources.scratch import materialize
from basketlens.sources.tables import read_table
from basketlens.sources.transactions import TransactionSource
from tests.support import Line, collect_multiset, session_settings, write_table

FILES, LINES_PER_FILE = 24, 50


@pytest.fixture
def large_ledger(spark, tmp_path, monkeypatch):
    """A ledger in which each file fills one input split."""
    for file_no in range(FILES):
        lines = [Line(f"{file_no:02}{line_no:02}") for line_no in range(LINES_PER_FILE)]
        write_table(tmp_path / f"{file_no}.parquet", "invoice_lines", lines)
    max_file_bytes = max(file.stat().st_size for file in tmp_path.iterdir())
    monkeypatch.setattr(sizing, "LINE_SPLIT_BYTES", max_file_bytes)
    return str(tmp_path)


@pytest.fixture
def coarse_ledger(tmp_path):
    """A single-row-group ledger with duplicates, missing values, returns and an unparseable date."""
    lines = [Line(str(i), quantity=i % 9 - 1) for i in range(1000)]
    invalid_lines = [
        Line(customer_id=None),
        Line(unit_price=float("nan")),
        Line(invoice_date="soon"),
    ]
    zero_price_lines = [Line(unit_price=0.0), Line(unit_price=-0.0)]
    rows = [*lines, *lines[::10], *invalid_lines * 2, *zero_price_lines]
    return write_table(tmp_path / "ledger.parquet", "invoice_lines", rows)


def set_large_split_threshold(monkeypatch, num_rows):
    monkeypatch.setattr(sizing, "LINE_SPLIT_BYTES", 1024)
    monkeypatch.setattr(sizing, "LARGE_SPLIT_ROWS", num_rows)


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_large_table_is_read_in_small_splits_without_changing_session_config(
    spark, large_ledger
):
    original_conf = spark.conf.getAll
    df = read_table(spark, large_ledger, "invoice_lines")
    assert count_rows_per_partition(df) == [LINES_PER_FILE] * FILES
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_deduplication_parallelism_scales_with_table_size(spark, large_ledger):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}
        ):
            valid_df = materialize(
                valid_lines(read_table(spark, large_ledger, "invoice_lines"))
            )
    assert (
        len(valid_df.inputFiles()) == FILES
        and valid_df.count() == FILES * LINES_PER_FILE
    )


@pytest.mark.parametrize("clean", [valid_lines, screen_rows])
def test_large_row_group_is_not_aggregated_in_scan_stage(
    spark, coarse_ledger, monkeypatch, clean
):
    def get_scan_stage(df):
        return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]

    baseline_df = clean(read_table(spark, coarse_ledger, "invoice_lines"))
    set_large_split_threshold(monkeypatch, 400)
    repartitioned_df = clean(read_table(spark, coarse_ledger, "invoice_lines"))
    assert "Aggregate" in get_scan_stage(
        baseline_df
    ) and "Aggregate" not in get_scan_stage(repartitioned_df)
    assert collect_multiset(repartitioned_df.fillna(-1)) == collect_multiset(
        baseline_df.fillna(-1)
    )


def test_large_row_groups_produce_same_valid_and_rejected_lines(
    spark, coarse_ledger, monkeypatch, tmp_path
):
    def collect_results():
        source = TransactionSource(coarse_ledger, "parquet")
        rejected_df = quarantine_rows(spark, source, str(tmp_path / "out")).latest(
            "rejected_lines"
        )
        return collect_multiset(
            get_valid_lines_low_shuffle(source.read(spark))
        ), collect_multiset(rejected_df.fillna(-1))

    expected = collect_results()
    set_large_split_threshold(monkeypatch, 400)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_results() == expected


def test_large_row_groups_are_repartitioned_evenly_despite_skew(
    spark, tmp_path, monkeypatch
):
    for file_no in range(FILES):
        lines = [Line(f"{file_no}-{line_no}") for line_no in range(180)] + [Line()] * 30
        write_table(tmp_path / f"{file_no}.parquet", "invoice_lines", lines)
    set_large_split_threshold(monkeypatch, 200)
    row_counts = count_rows_per_partition(
        sizing.repartition_large_splits(
            read_table(spark, str(tmp_path), "invoice_lines")
        )
    )
    assert max(row_counts) <= 200 and sum(row_counts) == FILES * 210
