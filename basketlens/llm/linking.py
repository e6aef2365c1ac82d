"""Cluster similar documents from candidate buckets without enumerating every pair in a bucket.

1. Deduplicate documents with identical sets, using the minimum id as their representative.
2. Compare each bucket member with the bucket's minimum id (the pivot). This takes linear time and
   links almost all of a large cluster of near-duplicates.
3. Revisit only the buckets that still span multiple components, comparing members outside the
   largest component with all other members. The comparisons are split into tiles of bounded size,
   so a large bucket is distributed across many tasks.

Bucket size is not capped: any two documents in a bucket are either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.operators.joins import prepare_for_skewed_join
from basketlens.sources.scratch import materialize

TILE_SIDE = 512


def select_representatives(sets_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, keeping the minimum ``doc_id``.

    The input needs ``doc_id``, ``digest`` and ``size``. Any other columns are preserved and must be
    functionally dependent on the set.
    """
    valid_df = sets_df.where("size > 0 AND doc_id IS NOT NULL")
    return valid_df.groupBy(sets_df.drop("doc_id").columns).agg(
        F.min("doc_id").alias("doc_id")
    )


def find_shared_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has multiple ``doc_id`` values; add the minimum as ``pivot``."""
    id_bounds_df = entries_df.groupBy("bucket").agg(F.min("doc_id"), F.max("doc_id"))
    pivots_df = (
        id_bounds_df.toDF("bucket", "pivot", "last").where("pivot < last").drop("last")
    )
    return entries_df.join(prepare_for_skewed_join(pivots_df, "bucket"), "bucket")


def label_components(
    sets_df: DataFrame,
    representatives_df: DataFrame,
    members_df: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    tile_side: int,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``component_id`` and ``kept`` for every row of ``sets_df``.

    ``representatives_df`` comes from :func:`select_representatives`, and ``members_df`` holds their
    buckets from :func:`find_shared_buckets`. ``verify_pairs`` compares the candidate pairs in each
    tile and returns the matching id pairs. Tile rows have ``tile``, ``bucket`` (null in step 2),
    ``doc_id``, ``component_id``, ``is_left`` and ``is_right``.
    """
    # Materialize edges before shuffling: a retried task may emit different edges for a component.
    pivot_components_df = connected_components(
        materialize(verify_pairs(_pivot_tiles(members_df, tile_side)))
    )
    unresolved_df = _unresolved_pair_tiles(
        materialize(_with_components(members_df, pivot_components_df)), tile_side
    )
    extra_edges_df = materialize(verify_pairs(unresolved_df))
    min_ids_df = representatives_df.select("digest", F.col("doc_id").alias("first_id"))
    duplicate_edges_df = (
        sets_df.select("doc_id", "digest")
        .join(min_ids_df, "digest")
        .select("doc_id", "first_id")
    )
    labelled_df = _with_components(
        sets_df,
        connected_components(
            pivot_components_df.union(extra_edges_df).union(duplicate_edges_df)
        ),
    )
    return labelled_df.selectExpr(
        "doc_id", "size", "component_id", "doc_id <=> component_id AS kept"
    )


def _with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _pivot_tiles(members_df: DataFrame, tile_side: int) -> DataFrame:
    """Build tiles of one pivot and about ``tile_side`` documents that share a bucket with it."""
    pairs_df = members_df.select("pivot", "doc_id").distinct()
    part_counts_df = pairs_df.groupBy("pivot").agg(
        F.ceil(F.count("*") / tile_side).alias("parts")
    )
    parts_sql = "if(doc_id = pivot, sequence(0, parts - 1), array(pmod(xxhash64(doc_id), parts)))"
    return (
        pairs_df.join(prepare_for_skewed_join(part_counts_df, "pivot"), "pivot")
        .withColumn("part", F.explode(F.expr(parts_sql)))
        .selectExpr(
            "xxhash64(pivot, part) AS tile",
            "CAST(NULL AS long) AS bucket",
            "doc_id",
            "doc_id AS component_id",
            "doc_id = pivot AS is_left",
            "doc_id != pivot AS is_right",
        )
    )


def _unresolved_pair_tiles(members_df: DataFrame, tile_side: int) -> DataFrame:
    """Build tiles covering every pair in a bucket except those within its largest component.

    Members are hash-partitioned into parts, with the largest component's parts numbered last. Each
    tile pairs a part from outside that component with itself or with a later part.
    """
    layouts_df = (
        members_df.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component_id")).alias("largest"),
            F.sum("count").alias("all"),
        )
        .where("largest.count < all")
        .selectExpr(
            "bucket",
            "largest.component_id AS inside",
            f"ceil((all - largest.count) / {tile_side}) AS outer_parts",
            f"ceil(largest.count / {tile_side}) AS inner_parts",
        )
    )
    part_sql = """if(component_id = inside,
        outer_parts + pmod(xxhash64(doc_id), inner_parts), pmod(xxhash64(doc_id), outer_parts))"""
    other_parts_sql = (
        "sequence(0, outer_parts + if(component_id = inside, 0, inner_parts) - 1)"
    )
    return (
        members_df.join(prepare_for_skewed_join(layouts_df, "bucket"), "bucket")
        .withColumn("part", F.expr(part_sql))
        .withColumn("other", F.explode(F.expr(other_parts_sql)))
        .selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
            "bucket",
            "doc_id",
            "component_id",
            "part <= other AS is_left",
            "part >= other AS is_right",
        )
    )


def deduplicate_tiles(tiles_df: DataFrame) -> DataFrame:
    """Deduplicate tiles that define the same comparisons, and drop the ``bucket`` column."""
    member = F.struct("doc_id", "component_id", "is_left", "is_right")
    grouped_df = tiles_df.groupBy("tile").agg(
        F.sort_array(F.collect_set(member)).alias("members")
    )
    deduplicated_df = grouped_df.groupBy("members").agg(F.min("tile").alias("tile"))
    return deduplicated_df.select("tile", F.inline("members"))


def by_tile(tiles_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    """Join tiles to document payloads, then repartition and sort so each tile is contiguous."""
    return (
        tiles_df.join(payloads_df, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
