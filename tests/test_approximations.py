"""Tests that sketch-based approximations stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from basketlens.plans import (
    customers,
    customers_sql,
    lines,
    lines_sql,
    rules_sql,
    sales,
    sales_sql,
)
from basketlens.schema import SCORE_DIGIT_COLUMNS, METRICS
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, values, quantile, rank_error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_outlier_fences(spark, data_dir):
    totals = run_sql(
        f"SELECT total::DOUBLE FROM ({rules_sql.LINES_WITH_FENCES})", data_dir
    )[0].to_pandas()
    actual = lines.approx_outlier_fences(spark, data_dir).first()
    assert_within_rank_error(actual.q1, totals, 0.25, 0.001)
    assert_within_rank_error(actual.q3, totals, 0.75, 0.001)
    iqr_margin = 1.5 * (actual.q3 - actual.q1)
    fences = actual.lower_fence, actual.upper_fence
    assert fences == pytest.approx((actual.q1 - iqr_margin, actual.q3 + iqr_margin))
    assert (actual.lines, actual.lines_kept) == (
        len(totals),
        totals.between(*fences).sum(),
    )


def test_product_medians(spark, data_dir):
    sql = f"SELECT stock_code, price::DOUBLE AS price FROM ({rules_sql.REPORTING})"
    prices = run_sql(sql, data_dir).to_pandas().groupby("stock_code").price
    actual = lines.approx_product_medians(spark, data_dir).collect()
    assert {row.stock_code: row.lines for row in actual} == dict(prices.size())
    for row in actual:
        assert_within_rank_error(
            row.median_price, prices.get_group(row.stock_code), 0.5, 0.01
        )


def test_summary_statistics(spark, data_dir):
    prepared_lines = run_sql(lines_sql.PREPARED_LINES, data_dir).to_pandas()
    actual_df = sales.approx_summary_statistics(spark, data_dir)
    exact_sql = (
        f"SELECT * EXCLUDE (p25, p50, p75) FROM ({sales_sql.SUMMARY_STATISTICS})"
    )
    assert_matches_sql(actual_df.drop("p25", "p50", "p75"), exact_sql, data_dir)
    for row in actual_df.collect():
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert_within_rank_error(
                estimate, prepared_lines[row.column_name], quantile, 0.001
            )


def test_rfm_scores(spark, data_dir):
    scores_df = customers.approx_rfm_scores(spark, data_dir)
    exact_sql = f"SELECT customer_id, {', '.join(METRICS)} FROM ({customers_sql.CUSTOMER_RFM_SCORES})"
    assert_matches_sql(scores_df.select("customer_id", *METRICS), exact_sql, data_dir)
    actual = scores_df.toPandas()
    assert list(actual.rfm_score) == list(
        (100 * actual.r + 10 * actual.f + actual.m).astype(str)
    )
    for metric, digit_column in SCORE_DIGIT_COLUMNS.items():
        thresholds = [
            actual[metric][actual[digit_column] <= quartile].max()
            for quartile in (1, 2, 3)
        ]
        assert list(actual[digit_column]) == list(
            1 + np.searchsorted(thresholds, actual[metric])
        )
        for threshold, quantile in zip(thresholds, (0.25, 0.5, 0.75)):
            assert_within_rank_error(threshold, actual[metric], quantile, 0.01)


def test_monthly_metrics(spark, data_dir):
    sql = f"""
        SELECT coalesce(month, 'all') AS period, count(DISTINCT customer_id) AS customers,
            count(DISTINCT invoice_no) AS invoices, count(*) AS transactions,
            sum(total)::DOUBLE AS revenue
        FROM (SELECT *, {rules_sql.YEAR_MONTH} AS month FROM ({rules_sql.REPORTING}))
        GROUP BY ROLLUP (month)"""
    exact = run_sql(sql, data_dir).to_pandas().set_index("period").sort_index()
    actual = sales.approx_monthly_metrics(spark, data_dir).toPandas()
    actual = actual.set_index("period").sort_index()
    approx_columns = ["customers", "invoices"]
    pd.testing.assert_frame_equal(
        actual.drop(columns=approx_columns), exact.drop(columns=approx_columns)
    )
    errors = (actual[approx_columns] - exact[approx_columns]).abs()
    assert (errors <= np.maximum(0.05 * exact[approx_columns], 3)).all(axis=None)


def test_empty_input(spark, empty_dir):
    assert lines.approx_outlier_fences(spark, empty_dir).first() == (
        0,
        None,
        None,
        None,
        None,
        0,
    )
    assert sales.approx_monthly_metrics(spark, empty_dir).collect() == [
        ("all", 0, 0, 0, 0)
    ]
    assert customers.approx_rfm_scores(spark, empty_dir).isEmpty()
    statistics = sales.approx_summary_statistics(spark, empty_dir).collect()
    assert [row[1:] for row in statistics] == [(0, *[None] * 7)] * 8
