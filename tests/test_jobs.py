"""End-to-end job tests from input files to tables: side outputs, extra columns and reruns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketlens.cli import BATCH_JOBS, STREAMS, build_parser, main
from basketlens.jobs import reporting, scoring, uploads
from basketlens.operators.cleaning import screen_rows, valid_lines
from basketlens.operators.prices import (
    compute_median_prices,
    count_prices,
    repair_prices,
)
from basketlens.operators.quality import get_rejected_rows
from basketlens.plans import customers_sql, inputs, lines_sql, sales_sql
from basketlens.sources.store import Commit, Store
from basketlens.sources.transactions import (
    MissingColumnsError,
    TransactionSource,
    write_transactions,
)
from tests.awkward_data import BAD_DATES, HEADER
from tests.support import (
    Line,
    assert_matches_sql,
    collect_multiset,
    make_invoice_lines_df,
    write_table,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward_csv(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("csv") / "transactions")
    write_transactions(inputs.load_raw_lines(spark, awkward_dir).repartition(3), path)
    return TransactionSource(path)


def test_scoring_job_recovers_from_interrupted_commit(
    spark, awkward_csv, awkward_dir, tmp_path
):
    original_write = Commit.write

    def write_then_interrupt(commit, table, df):
        original_write(commit, table, df)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "write", write_then_interrupt)
        scoring.score_lines(spark, awkward_csv, str(tmp_path))
    assert Store(spark, tmp_path).newest("quarantine") is None

    store = scoring.score_lines(spark, awkward_csv, str(tmp_path))
    assert_matches_sql(
        store.latest("scored_lines"), lines_sql.SCORED_LINES, awkward_dir
    )
    bad_date_rows = store.latest("quarantine").where("reason = 'bad_date'").collect()
    assert sorted(row.invoice_date for row in bad_date_rows) == sorted(
        [*BAD_DATES, "soon"]
    )


@pytest.mark.usefixtures("cluster_like")
def test_preparation_job_writes_lines_and_customers(
    spark, awkward_csv, awkward_dir, tmp_path
):
    store = reporting.prepare_lines(spark, awkward_csv, str(tmp_path))
    assert_matches_sql(
        store.latest("prepared_lines"), lines_sql.PREPARED_LINES, awkward_dir
    )
    assert_matches_sql(
        store.latest("customers"), customers_sql.REPORTING_RFM, awkward_dir
    )
    assert (
        store.latest("quarantine").where("reason = 'bad_date'").count()
        == len(BAD_DATES) + 1
    )


def test_dashboard_job_writes_statistics_and_preview(
    spark, awkward_csv, awkward_dir, tmp_path
):
    store = reporting.write_dashboard(spark, awkward_csv, str(tmp_path))
    statistics_df = store.latest("summary_statistics")
    assert_matches_sql(statistics_df, sales_sql.SUMMARY_STATISTICS, awkward_dir)
    assert_matches_sql(
        store.latest("preview"), sales_sql.PREPARED_LINES_PREVIEW, awkward_dir
    )


@pytest.mark.parametrize(
    ("command", "table", "cleaned"),
    [
        ("score-lines", "scored_lines", "web"),
        ("prepare-lines", "prepared_lines", "web "),
    ],
)
def test_cleaning_includes_extra_columns(spark, tmp_path, command, table, cleaned):
    line = "1,K,MUG,2,3/7/2024 9:05,1.5,7,X,"
    header = HEADER.replace("CustomerID", "Account No") + ",sales.channel"
    input_path = tmp_path / "in.csv"
    input_path.write_text(
        "\n".join([header, line + "web !", line + "web !", line + "till", line])
    )
    path_args = [
        "--input-path",
        str(input_path),
        "--output-path",
        str(tmp_path / "out"),
    ]
    main([command, *path_args, "--mapping", "CustomerID=Account No"])
    result_df = (
        Store(spark, tmp_path / "out")
        .latest(table)
        .select("customer_id", "`sales.channel`")
    )
    assert sorted(result_df.collect()) == [(7, "till"), (7, cleaned)]


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_lines,
        reporting.prepare_lines,
        reporting.write_dashboard,
    ],
)
def test_jobs_fail_on_missing_columns_before_writing(spark, tmp_path, job):
    (tmp_path / "in.csv").write_text(
        "InvoiceNo,StockCode,Description,InvoiceDate,UnitPrice\n"
    )
    with pytest.raises(MissingColumnsError, match="CustomerID, Quantity"):
        job(spark, TransactionSource(str(tmp_path / "in.csv")), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    def run_backfill(dir_name, price, sale_months, months=None):
        lines = [
            Line(str(m), invoice_date=f"{m}/5/2024 9:00", unit_price=price)
            for m in sale_months
        ]
        source = TransactionSource(
            write_table(tmp_path / dir_name, "invoice_lines", lines), "parquet"
        )
        store = scoring.backfill_snapshots(spark, source, str(tmp_path / "out"), months)
        return sorted(
            scoring.read_snapshots(store).select("year_month", "monetary").collect()
        )

    assert run_backfill("a", 1.0, (1, 2, 4)) == [
        ("2024-01", 1),
        ("2024-02", 2),
        ("2024-04", 3),
    ]
    assert run_backfill("b", 5.0, (1, 2), ["2024-02", "2024-04"]) == [
        ("2024-01", 1),
        ("2024-02", 10),
    ]


def test_reingesting_upload_replaces_its_rows(spark, tmp_path):
    valid = "1,K,MUG,2,3/7/2024 9:05,1.5,7,X"
    malformed = '"cut off'

    def ingest(dir_name, files, upload_ids=None):
        data_dir = write_tables(
            tmp_path / dir_name,
            uploads=[(n, "a.csv", datetime(2025, 1, 1)) for n in files],
            upload_lines=[
                (n, i + 1, text) for n in files for i, text in enumerate(files[n])
            ],
        )
        store = uploads.ingest_uploads(
            spark, data_dir, str(tmp_path / "out"), upload_ids
        )
        loaded_df = uploads.read_latest_load(store, "transactions").select(
            "upload_id", "line_no"
        )
        quarantined_df = uploads.read_latest_load(store, "quarantine").select(
            "upload_id", "line_text"
        )
        return sorted(loaded_df.collect()), sorted(quarantined_df.collect())

    files = {
        1: [HEADER, valid, malformed],
        2: [HEADER, malformed, valid],
        3: [HEADER, valid],
    }
    assert ingest("a", files) == (
        [(1, 2), (2, 3), (3, 2)],
        [(1, malformed), (2, malformed)],
    )
    files = {1: [HEADER], 2: [HEADER, valid], 3: ["no,header", valid]}
    assert ingest("b", files, [2, 3]) == ([(1, 2), (2, 2)], [(1, malformed)])


def test_upload_analysis_is_independent_of_other_uploads(spark, awkward_dir, tmp_path):
    full_store = uploads.analyse_uploads(spark, awkward_dir, str(tmp_path / "all"))
    subset_store = uploads.analyse_uploads(
        spark, awkward_dir, str(tmp_path / "some"), [2, 5]
    )
    expected_df = full_store.latest("customers").where("upload_id = 2")
    assert collect_multiset(subset_store.latest("customers")) == collect_multiset(
        expected_df
    )
    assert subset_store.latest("refused_uploads").collect() == [
        (5, "CustomerID, InvoiceDate, Quantity")
    ]


@pytest.mark.usefixtures("cluster_like")
def test_rejected_duplicates_are_spread_across_partitions(spark):
    rejected_df = get_rejected_rows(
        screen_rows(make_invoice_lines_df(spark, [Line()] * 1000)), copies_per_chunk=16
    )
    partition_sizes = [
        size
        for _, size in rejected_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 999 and max(partition_sizes) < 450


def test_price_repair_recomputes_totals_only_when_enabled(spark):
    prices = (2.0, 2.0, 2.0, 250.0, 0.01)
    raw_df = make_invoice_lines_df(
        spark, [Line(str(n), unit_price=price) for n, price in enumerate(prices)]
    )
    lines_df = valid_lines(raw_df)
    medians_df = compute_median_prices(count_prices(lines_df))

    def collect_repaired_prices(recompute_total):
        repaired_df = repair_prices(
            lines_df.where("invoice_no > '2'"), medians_df, recompute_total
        )
        return (
            repaired_df.orderBy("invoice_no")
            .selectExpr("unit_price", "double(total_price)")
            .collect()
        )

    assert collect_repaired_prices(False) == [(2.5, 250.0), (1.0, 0.01)]
    assert collect_repaired_prices(True) == [(2.5, 2.5), (1.0, 1.0)]


def test_cli_writes_named_query_result(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "valid_lines", "--data-dir", sample_dir, "--output-path", output_path]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), lines_sql.VALID_LINES, sample_dir
    )


def test_cli_reports_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("InvoiceNo,InvoiceDate,UnitPrice\n")
    with pytest.raises(SystemExit, match="CustomerID, Quantity"):
        main(
            [
                "score-lines",
                "--input-path",
                str(tmp_path),
                "--output-path",
                str(tmp_path / "out"),
            ]
        )


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(
        job.__name__.replace("_", "-") in help_text for job in (*BATCH_JOBS, *STREAMS)
    )
