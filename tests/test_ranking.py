"""Test distributed row numbers, ntiles and percentiles against a non-distributed sort."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators.outliers import drop_outliers
from basketlens.operators.percentiles import (
    exact_percentiles,
    grouped_percentiles,
    value_counts,
)
from basketlens.operators.ranking import get_top_rows, with_positions, with_tiles
from tests.support import collect_multiset, make_df

pytestmark = pytest.mark.usefixtures("cluster_like")

amounts = st.one_of(
    st.integers(0, 5), st.integers(10**20, 10**20 + 50), st.integers(-(10**9), 10**9)
).map(lambda millionths: Decimal(millionths).scaleb(-6))


def percentile(values, percent):
    ordered = sorted(map(Fraction, values))
    index, fraction = divmod(Fraction(percent, 100) * (len(ordered) - 1), 1)
    return ordered[index] + fraction * (
        ordered[min(index + 1, len(ordered) - 1)] - ordered[index]
    )


@pytest.fixture
def groups(spark):
    """Return groups of every size from 1 to 9 and one of 203 rows, with many tied values."""
    rng = random.Random(0)
    group_keys = [size for size in (*range(1, 10), 203) for _ in range(size)]
    return make_df(
        spark,
        grp=group_keys,
        id=rng.sample(range(-500, 500), len(group_keys)),
        few=[rng.randrange(3) for _ in group_keys],
        many=[Decimal(rng.randrange(10**4)) / 100 for _ in group_keys],
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_positions_match_row_number(groups, group_by):
    window = Window.partitionBy(group_by)
    expected_df = groups.select(
        "*",
        F.row_number().over(window.orderBy("few", "id")) - 1,
        F.count("*").over(window),
    )
    assert collect_multiset(
        with_positions(groups, ["few", "id"], group_by)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize(("by", "tiles"), [(None, 4), ("grp", 4), ("grp", 5)])
def test_tiles_match_ntile(groups, by, tiles):
    window = Window.partitionBy([by] if by else [])
    expected_df = groups.select(
        "*",
        *[
            F.ntile(tiles).over(window.orderBy(column, "id"))
            for column in ("few", "many")
        ]
    )
    assert collect_multiset(
        with_tiles(groups, {"few": "a", "many": "b"}, "id", tiles, by)
    ) == collect_multiset(expected_df)


def test_top_rows_break_ties_by_code_point(spark):
    df = make_df(spark, name=["a", "B", "é", "A", "z"], revenue=[1, 1, 1, 1, 2])
    top_df = get_top_rows(df, [F.desc("revenue"), "name"], 4).select("position", "name")
    assert sorted(top_df.collect()) == [(1, "z"), (2, "A"), (3, "B"), (4, "a")]


@given(st.lists(amounts, min_size=1, max_size=60))
def test_exact_percentiles(spark, values):
    percents = (0, 25, 50, 75, 100)
    actual = exact_percentiles(make_df(spark, x=[*values, None]), "x", percents)
    assert actual == [percentile(values, percent) for percent in percents]


def test_exact_percentiles_distinguish_values_beyond_double_precision(spark):
    values = [Decimal(10**26 + 3**power).scaleb(-6) for power in range(46)]
    actual = exact_percentiles(make_df(spark, x=values), "x", (25, 75))
    assert actual == [percentile(values, 25), percentile(values, 75)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    "value", ["{} % 7", "floor({} % 3) * 1.0"], ids=["few ties", "many ties"]
)
def test_grouped_percentiles(spark, groups, value, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    counts_df = value_counts(groups, "grp", F.col("many"))
    counts_df = counts_df.withColumn("value", F.expr(value.format("value")))
    actual_df = grouped_percentiles(counts_df, "grp", {"q1": 25, "median": 50})
    grouped_values = (
        groups.groupBy("grp")
        .agg(F.collect_list(F.expr(value.format("many"))))
        .collect()
    )
    assert sorted(actual_df.collect()) == [
        (group_key, len(values), percentile(values, 25), percentile(values, 50))
        for group_key, values in sorted(grouped_values)
    ]


@pytest.mark.parametrize("by", [None, "grp"])
@pytest.mark.parametrize(
    ("ends", "kept"), [(("7", "15"), 5), (("6.999999", "15.000001"), 3)]
)
def test_outlier_bounds_are_inclusive(spark, by, ends, kept):
    totals = [Decimal(total) for total in (*ends, "10", "11", "12")]
    assert (
        drop_outliers(make_df(spark, grp=[1] * 5, total_price=totals), by).count()
        == kept
    )
