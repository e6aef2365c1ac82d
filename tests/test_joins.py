"""Test that lookup joins match a plain join above and below the broadcast threshold."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.operators.joins import (
    attach_scalars,
    join_lookup,
    prune_lookup_for_batch,
    find_new_rows,
)
from basketlens.sizing import fits_broadcast
from basketlens.sources.scratch import materialize
from tests.support import CLUSTER_LIKE_CONF, collect_multiset, make_df, session_settings

parametrize_join_settings = pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["small", "large"]
)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which two thirds of the rows have key 0."""
    return spark.range(6000).selectExpr("id", "if(id % 3 = 0, id % 200, 0) AS key")


@pytest.fixture
def lookup(facts):
    key_counts_df = (
        facts.where("key <> 9").groupBy("key").agg(F.count("*").alias("lines"))
    )
    return materialize(
        key_counts_df.withColumn("name", F.format_string("key %d", "key"))
    )


@parametrize_join_settings
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, facts, lookup, settings, how):
    expected = collect_multiset(
        facts.join(lookup, "key", how).select("id", "key", "name")
    )
    with session_settings(spark, settings):
        assert fits_broadcast(lookup) == (not settings)
        assert collect_multiset(join_lookup(facts, lookup, "key", how=how)) == expected


@pytest.mark.usefixtures("cluster_like")
def test_skewed_key_is_spread_across_partitions(facts, lookup):
    partition_sizes_df = (
        join_lookup(facts, lookup, "key").groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 0.45 * facts.count()


def test_duplicate_rows_of_skewed_key_are_spread_across_partitions(spark):
    duplicates_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id DIV 60000 AS key", "'MUG' AS text"
    )
    lookup_df = materialize(
        make_df(spark, key=[0, 1], lines=[60_000, 1], name=["a", "b"])
    )
    with session_settings(spark, CLUSTER_LIKE_CONF):
        partition_sizes = (
            join_lookup(duplicates_df, lookup_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 60_000
        and max(size for _, size in partition_sizes) < 27_000
    )


@pytest.mark.usefixtures("cluster_like")
def test_salting_is_independent_of_row_order(spark, lookup):
    def get_partition_assignments(ids):
        df = materialize(make_df(spark, id=ids, key=[0] * len(ids)).coalesce(1))
        return collect_multiset(
            join_lookup(df, lookup, "key").select("id", F.spark_partition_id())
        )

    assert get_partition_assignments([*range(300)] * 2) == get_partition_assignments(
        sorted([*range(300)] * 2, reverse=True)
    )


@pytest.mark.usefixtures("cluster_like")
def test_key_skewed_only_in_batch_is_spread_across_partitions(facts, lookup):
    history_df = lookup.where("key <> 0")
    joined_df = join_lookup(
        facts, prune_lookup_for_batch(facts, history_df, "key"), "key", how="left"
    )
    assert collect_multiset(joined_df) == collect_multiset(
        facts.join(history_df, "key", "left").select("id", "key", "name")
    )
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("name")
    )
    assert (
        max(size for _, size, _ in partition_sizes_df.collect()) < 0.45 * facts.count()
    )


def test_attach_scalars_preserves_exact_values(spark):
    scalars_df = spark.sql(
        "SELECT 123456789012345678901.000001 AS a, TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS b,"
        " 0.1D + 0.2D AS c, int(NULL) AS d"
    )
    assert attach_scalars(spark.range(1), scalars_df).first()[1:] == (
        Decimal("123456789012345678901.000001"),
        datetime(2024, 3, 10, 2, 30, 0, 1),
        0.1 + 0.2,
        None,
    )


@parametrize_join_settings
def test_find_new_rows_compares_all_key_columns(spark, settings):
    existing_df = make_df(spark, a=["x", "y", "ab"], b=["1", "2", "c"])
    incoming_df = make_df(spark, a=["x", "y", "a"], b=["1", "1", "bc"], batch=[1, 2, 3])
    with session_settings(spark, settings):
        new_df = find_new_rows(incoming_df, existing_df, ["a", "b"])
        assert sorted(new_df.collect()) == [("a", "bc", 3), ("y", "1", 2)]
