"""Test that ranks and salted joins stay correct when stages are recomputed."""

import pytest

from basketlens.plans import customers, customers_sql, lines, lines_sql
from tests.executor_loss import losing_shuffles
from tests.support import assert_matches_sql


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (customers.customer_rfm_scores, customers_sql.CUSTOMER_RFM_SCORES),
        (lines.price_repairs, lines_sql.PRICE_REPAIRS),
    ],
    ids=["customer_rfm_scores", "price_repairs"],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, awkward_dir, query, sql
):
    with losing_shuffles(spark, every=2) as retried_stages:
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
    if not retried_stages:
        pytest.skip("Every loss came after the output had been read")
