"""Join helpers that handle data skewed toward one customer, product or upload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    group_columns,
    quoted,
    with_column_evaluated_once,
)
from basketlens.sizing import broadcast_limit, fits_broadcast, get_shuffle_partitions
from basketlens.sources.scratch import materialize


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    weight: str = "lines",
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df`` to ``lookup_df``, a materialized table with one row per ``join_key``.

    The lookup's ``weight`` column holds the fact row count per key and is left out of the result.
    A lookup within the broadcast limit is broadcast. Otherwise both sides are shuffled, and hot
    keys are salted into buckets of at most a quarter of the average partition size.
    """
    join_keys = group_columns(join_key)
    if fits_broadcast(lookup_df):
        joined_df = fact_df.join(F.broadcast(lookup_df.drop(weight)), join_keys, how)
    else:
        joined_df = _salted_join(fact_df, lookup_df, join_keys, weight, how)
    return joined_df.select(
        *map(quoted, fact_df.columns + lookup_df.drop(*join_keys, weight).columns)
    )


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    weight: str,
    how: str,
) -> DataFrame:
    num_buckets = 4 * get_shuffle_partitions(fact_df.sparkSession)
    total_rows, max_key_rows = lookup_df.agg(F.sum(weight), F.max(weight)).first()
    if not total_rows or max_key_rows * num_buckets <= total_rows:
        return fact_df.join(lookup_df.drop(weight), join_keys, how)
    salt_counts_df = lookup_df.withColumn(
        "_salts", F.ceil(F.col(weight) * (num_buckets / total_rows))
    ).drop(weight)
    # Each hot key has over 1/num_buckets of the rows, so there are fewer than `num_buckets` of them.
    hot_keys_df = F.broadcast(
        salt_counts_df.where("_salts > 1").select(*join_keys, "_salts")
    )
    # Salt by row position so that duplicate rows are spread out too. Sorting hot-key rows by their
    # hash first keeps the positions deterministic across task retries.
    row_hash = F.when(F.isnotnull("_salts"), F.xxhash64(*map(quoted, fact_df.columns)))
    salted_df = (
        fact_df.join(hot_keys_df, join_keys, "left")
        .sortWithinPartitions(row_hash)
        .withColumn("_serial", F.monotonically_increasing_id())
        .withColumn("_salt", F.expr("coalesce(pmod(xxhash64(_serial), _salts), 0)"))
    )
    replicated_df = salt_counts_df.withColumn(
        "_salt", F.expr("explode(sequence(0, greatest(_salts, 1) - 1))")
    )
    return salted_df.drop("_salts", "_serial").join(
        replicated_df, [*join_keys, "_salt"], how
    )


def prepare_for_skewed_join(agg_df: DataFrame, join_key: str) -> DataFrame:
    """Prepare an aggregate by ``join_key`` to be joined back to rows that may have hot keys.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. An aggregate is already partitioned by its key and would not be shuffled, so
    this hides its partitioning from the planner, at the cost of reshuffling one row per key.
    """
    return with_column_evaluated_once(agg_df, join_key, F.col(join_key))


def prune_lookup_for_batch(
    batch_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Prune a lookup that is too large to broadcast to the join keys of a much smaller batch.

    If those keys can be broadcast, the lookup is scanned without a shuffle. After pruning, ``lines``
    counts the batch's rows, even for keys missing from the lookup, so that every hot key is salted.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    key_counts_df = materialize(
        batch_df.groupBy(join_key).agg(F.count("*").alias("lines"))
    )
    matched_df = lookup_df.drop("lines").join(key_counts_df, join_key, "left_semi")
    return materialize(key_counts_df.join(matched_df, join_key, "left"))


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row aggregate and add its columns to ``df`` as literals."""
    # Collect values as strings to keep decimals exact and avoid time zone conversion.
    values = scalars_df.selectExpr(
        *[f"string({quoted(name)})" for name in scalars_df.columns]
    ).first()
    return df.withColumns(
        {
            field.name: F.lit(value).cast(field.dataType)
            for field, value in zip(scalars_df.schema, values)
        }
    )


def attach_aggregates(df: DataFrame, agg_df: DataFrame, by: str | None) -> DataFrame:
    """Add per-group aggregates to ``df``, or global aggregates if ``by`` is ``None``.

    This replaces a window over the group, which would shuffle the whole group into one task.
    ``agg_df`` has one row per group, with the group's row count in ``group_size``.
    """
    if by is None:
        return attach_scalars(df, agg_df.drop("group_size"))
    return join_lookup(df, materialize(agg_df), by, "group_size")


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows of materialized ``incoming_df`` whose non-null ``join_keys`` match no existing row.

    A plain anti-join would shuffle the whole existing table for every small batch. If the incoming
    8-byte key hashes fit the broadcast limit, they prefilter the existing table without a shuffle,
    and only the few candidate matches are compared on the full key.
    """
    key_cols = [quoted(name) for name in join_keys]
    existing_df = existing_df.select(key_cols)
    if 8 * incoming_df.count() <= broadcast_limit(incoming_df.sparkSession):
        hashes_df = F.broadcast(
            incoming_df.select(F.xxhash64(*key_cols).alias("_hash"))
        )
        existing_df = existing_df.join(
            hashes_df, F.xxhash64(*key_cols) == F.col("_hash"), "left_semi"
        )
    return incoming_df.join(existing_df, list(join_keys), "left_anti")
