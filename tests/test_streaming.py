"""Test that streams match batch results despite out-of-order data, restarts and batch replays."""

import random
from datetime import datetime

import pytest

from basketlens.cli import main
from basketlens.functions.columns import cast_decimals_to_double
from basketlens.plans import feeds_sql, rules_sql
from basketlens.sources import files
from basketlens.sources.store import Store
from basketlens.sources.tables import table_path
from basketlens.streaming import lookups, sales
from basketlens.streaming.runner import StreamJob
from basketlens.streaming.totals import RunningTotals
from tests import awkward_data
from tests.support import Line, assert_matches_sql, make_df, write_table


@pytest.fixture
def in_two_runs(spark, tmp_path):
    """Run a stream on a third of the rows, then resume with the rest, one file per micro-batch."""

    def run_with_restart(
        start_stream, table="invoice_feed", first_args=(), second_args=(), between=None
    ):
        rows = awkward_data.tables()[table]
        random.Random(0).shuffle(rows)
        source_dir = tmp_path / "source"
        output_dir = str(tmp_path / "output")

        def run_stream(*args):
            job = StreamJob(spark, output_dir, files_per_batch=1)
            return start_stream(job, str(source_dir), *args).wait()

        write_table(source_dir / "0.parquet", table, rows[0::3])
        run_stream(*first_args)
        for part in (1, 2):
            write_table(source_dir / f"{part}.parquet", table, rows[part::3])
        if between:
            between(run_stream)
        return run_stream(*second_args)

    return run_with_restart


def run_failing_stream(marker_suffix):
    """Return a callback that runs a stream and fails it after the given commit marker is written."""
    operation_name = {".json": "create_text", ".done": "rename"}[marker_suffix]
    operation = getattr(files, operation_name)

    def write_and_crash(spark, *args):
        operation(spark, *args)
        if any(arg.endswith(marker_suffix) for arg in args):
            raise InterruptedError("simulated crash")

    def run_and_crash(run_stream):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="simulated"
        ):
            patch.setattr(files, operation_name, write_and_crash)
            run_stream()

    return run_and_crash


def test_clean_lines_recovers_from_crash_before_commit(in_two_runs, awkward_dir):
    store = in_two_runs(sales.clean_lines, between=run_failing_stream(".json"))
    assert_matches_sql(
        store.appended("lines"), feeds_sql.STREAM_CLEAN_LINES, awkward_dir
    )
    validated_sql = rules_sql.validate_rows_sql("FROM invoice_feed")
    rejected_sql = (
        f"SELECT * EXCLUDE (sold_at) FROM ({validated_sql}) WHERE reason IS NOT NULL"
    )
    assert_matches_sql(store.appended("quarantine"), rejected_sql, awkward_dir)


def test_track_customers_is_idempotent_on_committed_batch_replay(
    in_two_runs, awkward_dir
):
    store = in_two_runs(sales.track_customers, between=run_failing_stream(".done"))
    customers_df = cast_decimals_to_double(sales.get_current_customers(store))
    assert_matches_sql(customers_df, feeds_sql.STREAM_CUSTOMER_RFM, awkward_dir)


def test_daily_sales_and_late_deliveries_match_batch_results(in_two_runs, awkward_dir):
    store = in_two_runs(sales.track_daily_sales)
    daily_sales_df = cast_decimals_to_double(sales.DAILY_SALES.read(store))
    assert_matches_sql(daily_sales_df, feeds_sql.STREAM_DAILY_SALES, awkward_dir)
    late_sql = f"""SELECT delivery_id FROM ({rules_sql.valid_lines_sql("FROM invoice_feed")})
        WHERE received_at > invoice_date + INTERVAL 3 DAYS"""
    assert_matches_sql(
        store.appended("late_deliveries").select("delivery_id"), late_sql, awkward_dir
    )


@pytest.mark.parametrize(
    ("start", "table", "read", "sql"),
    [
        (
            sales.track_top_products,
            "invoice_feed",
            lambda store: cast_decimals_to_double(store.latest("top_products")),
            feeds_sql.STREAM_TOP_PRODUCTS,
        ),
        (
            lookups.tag_sales,
            "invoice_feed",
            lambda store: store.appended("tagged_sales"),
            feeds_sql.STREAM_ATTACH_SCORES,
        ),
        (
            lookups.alert_prices,
            "invoice_feed",
            lambda store: store.appended("price_alerts"),
            feeds_sql.STREAM_PRICE_ALERTS,
        ),
        (
            lookups.segment_requests,
            "segment_requests",
            lambda store: store.appended("answers"),
            feeds_sql.STREAM_REQUEST_SEGMENTS,
        ),
    ],
    ids=["top_products", "tagged_sales", "price_alerts", "answers"],
)
def test_history_snapshot_is_reused_on_restart(
    in_two_runs, awkward_dir, empty_dir, start, table, read, sql
):
    history_path, empty_path = (
        table_path(data_dir, "invoice_lines") for data_dir in (awkward_dir, empty_dir)
    )
    assert_matches_sql(
        read(in_two_runs(start, table, [history_path], [empty_path])), sql, awkward_dir
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    def ingest_file(delivery_id, *invoices):
        rows = [
            (delivery_id, 1, datetime(2024, 3, 8), *Line(invoice))
            for invoice in invoices
        ]
        write_table(tmp_path / "ready.parquet", "invoice_feed", rows)
        (tmp_path / "ready.parquet").rename(
            tmp_path / "feed" / f"{delivery_id}.parquet"
        )
        job.queries[0].processAllAvailable()
        return (
            sales.get_current_customers(job.store)
            .select("frequency", "monetary")
            .collect()
        )

    (tmp_path / "feed").mkdir()
    job = StreamJob(spark, str(tmp_path / "output"), interval="100 milliseconds")
    try:
        sales.track_customers(job, str(tmp_path / "feed"))
        assert ingest_file(1, "1", "#1") == [(1, 5)]
        assert ingest_file(2, "1", "2") == [(2, 7.5)]
    finally:
        job.stop()


def test_feed_supports_custom_date_formats(spark, tmp_path):
    rows = [
        (0, 1, datetime(2024, 3, 8), *Line(invoice_date=text))
        for text in ("7.3.2024", "soon")
    ]
    feed_path = write_table(tmp_path / "feed.parquet", "invoice_feed", rows)
    output_dir = tmp_path / "out"
    path_args = ["--feed-path", feed_path, "--output-path", str(output_dir)]
    main(["clean-lines", *path_args, "--date-formats", "d.M.yyyy"])
    store = Store(spark, output_dir)
    assert [row.invoice_date for row in store.appended("lines").collect()] == [
        datetime(2024, 3, 7)
    ]
    assert [row.invoice_date for row in store.appended("quarantine").collect()] == [
        "soon"
    ]


def test_stream_rejects_existing_table_with_missing_checkpoint(
    spark, sample_dir, tmp_path
):
    job = StreamJob(spark, str(tmp_path))
    with job.store.commit(batch_id=7) as commit:
        commit.write("deliveries", spark.range(1))
    job.append(
        "deliveries", job.source(table_path(sample_dir, "invoice_feed"), "invoice_feed")
    )
    with pytest.raises(Exception, match="older than the table"):
        job.wait()


def test_running_totals_compact_partial_aggregates(spark, tmp_path):
    totals = RunningTotals(
        "totals", ["key"], sums=["amount"], maxima=["latest"], max_parts=2
    )
    store = Store(spark, tmp_path)
    for step in range(1, 5):
        with store.commit() as commit:
            totals.add(
                store,
                commit,
                make_df(spark, key=[0, step], amount=[1, 5], latest=[step, 0]),
            )
    assert [commit.notes["whole"] for commit in store.commits("totals")] == [
        False,
        True,
    ] * 2
    assert sorted(totals.read(store).collect()) == [
        (0, 4, 4),
        *[(n, 0, 5) for n in range(1, 5)],
    ]


def test_stream_runs_from_cli_and_preserves_session_config(spark, sample_dir, tmp_path):
    original_conf = spark.conf.getAll
    feed_path = table_path(sample_dir, "invoice_feed")
    main(
        ["track-daily-sales", "--feed-path", feed_path, "--output-path", str(tmp_path)]
    )
    daily_sales_df = cast_decimals_to_double(
        sales.DAILY_SALES.read(Store(spark, tmp_path))
    )
    assert_matches_sql(daily_sales_df, feeds_sql.STREAM_DAILY_SALES, sample_dir)
    assert spark.conf.getAll == original_conf
    assert list(tmp_path.rglob("*.changelog"))
