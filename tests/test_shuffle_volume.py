"""Test that jobs shuffle only a small share of their input. Descriptions are synthetic."""

import random

import pytest

from basketlens.jobs.incremental import start_ledger
from basketlens.jobs.reporting import prepare_lines
from basketlens.jobs.scoring import score_lines
from basketlens.operators import prices
from basketlens.operators.repeats import count_copies, count_rare_copies
from basketlens.sizing import estimate_size_in_bytes
from basketlens.sources import csv_records
from basketlens.sources.scratch import materialize
from basketlens.sources.transactions import TransactionSource, write_transactions
from tests.support import (
    Line,
    collect_multiset,
    make_invoice_lines_df,
    session_settings,
    measure_shuffle_bytes,
)

LINES, TEXT_BYTES = 2000, 1000


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """A single CSV file of incompressible rows, including a duplicated multiline record."""
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("wide") / "csv")
    lines = [
        Line(description=rng.randbytes(TEXT_BYTES // 2).hex()) for _ in range(LINES - 1)
    ]
    lines += [Line(description="A\nB")] * 2
    write_transactions(make_invoice_lines_df(spark, lines).coalesce(1), path)
    return TransactionSource(path)


def assert_lines_not_shuffled(spark, job, source, output_dir, table):
    stores = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stores.append(job(spark, source, str(output_dir)))
    )
    assert 0 < shuffle_bytes < LINES * TEXT_BYTES / 4
    assert stores[0].latest(table).count() == LINES


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_duplicate_counts_are_exact_regardless_of_filter_saturation(
    spark, filter_words
):
    lines = [Line(str(i)) for i in range(300) for _ in range(1 + i % 3)]
    # Hashing skips nulls, so the first two rows collide.
    lines += [
        Line("A", None),
        Line(None, "A"),
        Line(unit_price=0.0),
        Line(unit_price=-0.0),
    ]
    df = make_invoice_lines_df(spark, [*lines, *[[None] * 8] * 2])
    assert collect_multiset(count_rare_copies(df, filter_words)) == collect_multiset(
        count_copies(df)
    )


@pytest.mark.usefixtures("cluster_like")
def test_reads_multiline_records_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_BROADCAST_LINES", 0)
    df = make_invoice_lines_df(
        spark, [Line(str(n), description="A" + "\nB" * (n % 3)) for n in range(90)]
    )
    write_transactions(df.repartition(9), str(tmp_path / "csv"), compression="gzip")
    assert collect_multiset(
        TransactionSource(str(tmp_path / "csv")).read(spark)
    ) == collect_multiset(df)


def test_scoring_shuffles_only_duplicate_or_multiline_records(spark, source, tmp_path):
    assert_lines_not_shuffled(spark, score_lines, source, tmp_path, "scored_lines")


def test_preparation_shuffles_only_duplicate_or_multiline_records(
    spark, source, tmp_path
):
    assert_lines_not_shuffled(spark, prepare_lines, source, tmp_path, "prepared_lines")


def test_large_median_lookup_is_pruned_to_products_needing_price_repair(spark):
    normal_lines = [Line(stock_code=f"K{i}") for i in range(2000)]
    lines_df = make_invoice_lines_df(
        spark, [*normal_lines * 2, Line(stock_code="K7", unit_price=300.0)]
    )
    counts_df = materialize(prices.count_prices(lines_df))
    medians_df = materialize(prices.compute_median_prices(counts_df))
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": estimate_size_in_bytes(medians_df) - 1
    }
    with session_settings(spark, broadcast_conf):
        pruned_df = prices.prune_medians_for_repairs(counts_df, medians_df)
    assert [row.stock_code for row in pruned_df.collect()] == ["K7"]
    assert collect_multiset(
        prices.repair_prices(lines_df, pruned_df)
    ) == collect_multiset(prices.repair_prices(lines_df, medians_df))


def test_start_ledger_shuffles_only_duplicate_or_multiline_records(
    spark, source, tmp_path
):
    assert_lines_not_shuffled(spark, start_ledger, source, tmp_path, "lines")
