"""Test per-upload dashboards, exports and saved models. The uploaded files are synthetic."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from basketlens.cli import main
from basketlens.jobs import uploads
from basketlens.plans import uploads_sql
from basketlens.sources.store import Store
from tests import awkward_data
from tests.awkward_data import HEADER
from tests.support import (
    assert_matches_sql,
    write_tables,
)


def write_upload_tables(data_dir, files):
    return write_tables(
        data_dir,
        uploads=[(upload_id, "a.csv", datetime(2025, 1, 1)) for upload_id in files],
        upload_lines=[
            (upload_id, i + 1, text)
            for upload_id in files
            for i, text in enumerate(files[upload_id])
        ],
    )


def test_dates_are_reported_as_unparseable_unless_format_is_configured(spark, tmp_path):
    dates = [
        "2024-03-07",
        "2024-03-07",
        "2024-03-10T02:30:00",
        "2024-03-10t02:30:00",
        "2024-02-30",
    ]
    csv_lines = [f"1,K,MUG,2,{date},1.5,7,X" for date in dates]
    input_dir = write_upload_tables(tmp_path, {1: [HEADER, *csv_lines]})
    command = [
        "analyse-uploads",
        "--input-path",
        input_dir,
        "--output-path",
        str(tmp_path / "out"),
    ]
    store = Store(spark, tmp_path / "out")

    main(command)
    assert store.latest("date_report").collect() == [(1, 0, 0, 5, 0, 0, 0, None, None)]
    assert {
        row.invoice_date for row in store.latest("unreadable_dates").collect()
    } == set(dates)

    main([*command, "--date-formats", "yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss"])
    date_range = datetime(2024, 3, 7), datetime(2024, 3, 10, 2, 30)
    assert store.latest("date_report").collect() == [(1, 0, 3, 2, 1, 2, 6, *date_range)]
    assert {row.invoice_date for row in store.latest("unreadable_dates").collect()} == {
        *dates[3:]
    }
    assert store.latest("customers").collect() == [(1, 7, 0, 2, 6, "Low")]


def test_dashboard_tables_are_computed_independently_per_upload(
    spark, awkward_dir, tmp_path
):
    store = uploads.write_upload_dashboards(spark, awkward_dir, str(tmp_path / "out"))
    tables = awkward_data.tables()
    single_upload_tables = {
        name: [row for row in rows if row[0] == 2] for name, rows in tables.items()
    }
    single_upload_dir = write_tables(tmp_path / "alone", **single_upload_tables)
    for table, sql in {
        "preview": uploads_sql.UPLOAD_PREVIEW,
        "summary_statistics": uploads_sql.UPLOAD_SUMMARY_STATISTICS,
        "key_metrics": uploads_sql.UPLOAD_KEY_METRICS,
        "monthly_sales": uploads_sql.UPLOAD_MONTHLY_GROWTH,
        "top_products": uploads_sql.UPLOAD_TOP_PRODUCTS,
    }.items():
        assert_matches_sql(store.latest(table), sql, awkward_dir)
        assert_matches_sql(
            store.latest(table).where("upload_id = 2"), sql, single_upload_dir
        )

    quarantined_rows = (
        store.latest("quarantine").select("upload_id", "line_no", "line_text").collect()
    )
    assert set(quarantined_rows) <= set(tables["upload_lines"])
    rejected_count_df = store.latest("accounts").selectExpr(
        "sum(data_lines - transactions)"
    )
    assert len(quarantined_rows) == rejected_count_df.first()[0]
    segment_totals_df = (
        store.latest("segment_report").groupBy("upload_id").sum("customers")
    )
    customer_counts_df = (
        store.latest("key_metrics")
        .where("customers > 0")
        .select("upload_id", "customers")
    )
    assert dict(segment_totals_df.collect()) == dict(customer_counts_df.collect())
