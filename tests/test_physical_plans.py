"""Test the physical plan properties that determine how the operators scale."""

import re

import pytest

from basketlens.operators import sales
from basketlens.operators.customers import aggregate_customer_activity
from basketlens.plans import inputs


def get_executed_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def lines(spark, sample_dir):
    return inputs.load_reporting_lines(spark, sample_dir)


def test_cleaning_shuffles_once_avoids_python_udfs_and_parses_dates_once(
    spark, sample_dir
):
    plan = get_executed_plan(inputs.load_scoring_lines(spark, sample_dir))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Python" not in plan
    assert (
        "HashAggregate" in before_shuffle
        and "PushedFilters: [IsNotNull" in before_shuffle
    )
    assert after_shuffle.count("$3-$1-$2") == plan.count("$3-$1-$2") == 1


def test_reports_materialize_only_required_columns(spark, sample_dir):
    parquet_files = inputs.load_reporting_lines(
        spark, sample_dir, ["customer_id"]
    ).inputFiles()
    assert spark.read.parquet(*parquet_files).columns == [
        "customer_id",
        "total_price",
        "keyword",
    ]


def test_customer_activity_aggregates_by_invoice_before_shuffling_by_customer(lines):
    plan = get_executed_plan(aggregate_customer_activity(lines))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\).*\n.*?(\w+)\(keys", plan
    )
    assert [
        (re.sub(r"#\w+", "", keys), child_node) for keys, child_node in shuffles
    ] == [
        ("customer_id", "HashAggregate"),
        ("customer_id, invoice_no", "HashAggregate"),
    ]


def test_top_products_apply_limit_within_partitions_first(lines):
    assert "TakeOrderedAndProject" in get_executed_plan(sales.top_products(lines))
    per_country_df = sales.top_products(lines, by="country")
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(per_country_df))


def test_overall_and_monthly_sketches_share_one_scan(lines):
    assert get_executed_plan(sales.approx_monthly_metrics(lines)).count("FileScan") == 1
