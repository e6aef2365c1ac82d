"""Deduplicate rows and count their occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import quoted
from basketlens.sizing import repartition_large_splits
from basketlens.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter of duplicate rows, regardless of table size.
FILTER_WORDS = 1 << 20


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its number of ``copies``, in one pass with a full shuffle."""
    columns = [quoted(name) for name in rows.columns]
    return (
        repartition_large_splits(rows)
        .groupBy(columns)
        .agg(F.count("*").alias("copies"))
    )


def count_rare_copies(rows: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """Like :func:`count_copies`, but optimized for a materialized table with few duplicates.

    Only row hashes are shuffled at first, and duplicate hashes are added to a Bloom filter. Rows
    that match the filter are compared in full, so false positives cost time but do not affect the
    result. All other rows skip the shuffle and keep their order, which also compresses better.
    """
    columns = [quoted(name) for name in rows.columns]
    hashed_df = rows.withColumn("_hash", F.xxhash64(*columns))
    word_index = F.pmod("_hash", F.lit(filter_words))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    duplicate_hashes_df = count_copies(hashed_df.select("_hash")).where("copies > 1")
    bloom_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined_df = hashed_df.join(
        F.broadcast(materialize(bloom_df)), word_index == F.col("_word"), "left"
    )
    maybe_duplicate = F.expr(f"(_bits & ({bitmask})) <=> ({bitmask})")
    unique_df = joined_df.where(~maybe_duplicate).selectExpr(*columns, "1L AS copies")
    return unique_df.union(
        count_copies(joined_df.where(maybe_duplicate).select(columns))
    )
