"""Size-based broadcast and partitioning helpers. Thresholds come from the session config."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import quoted
from basketlens.session import default_setting

# A Parquet split of this size holds about a million invoice lines, or 200 MB in a hash table.
LINE_SPLIT_BYTES = 16 << 20
# Splits above this row count justify a shuffle into partitions of a quarter as many rows.
LARGE_SPLIT_ROWS = 2_500_000

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes for stored tables."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def split_size(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jconf.filesMaxPartitionBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimate_size_in_bytes(rows) <= broadcast_limit(rows.sparkSession)


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` across all cores if it is too small to fill one split per core.

    The shuffle only pays off before work that is much more expensive per row. A unique ``key``
    avoids the sort required by round-robin partitioning.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if estimate_size_in_bytes(rows) < cores * split_size(spark):
        return rows.repartition(cores, *key)
    return rows


def read_in_fixed_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame], split_bytes: int
) -> DataFrame:
    """Call ``read`` with input splits of at most ``split_bytes`` that are stable across scans.

    Spark plans splits using the config of the session that opened the files. They are opened in a
    cloned session and shared through a global temp view, so the caller's config is unchanged.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    if cloned_session.conf.get("spark.sql.files.minPartitionNum", None) is None:
        cloned_session.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    view_name = f"basketlens_{uuid.uuid4().hex}"
    read(cloned_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load Parquet data with ``read``, in input splits of at most ``LINE_SPLIT_BYTES``.

    A deduplication task holds all distinct rows of its split in memory, at over ten times their
    size on disk.
    """
    df = read(spark)
    if (
        split_size(spark) <= LINE_SPLIT_BYTES
        or estimate_size_in_bytes(df) <= LINE_SPLIT_BYTES
    ):
        return df
    return read_in_fixed_splits(spark, read, LINE_SPLIT_BYTES)


def repartition_large_splits(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if any of its Parquet input splits exceeds ``LARGE_SPLIT_ROWS``.

    Spark cannot split a row group, so a small split size alone does not bound the rows per task.
    Rows are hash-partitioned by source partition ID and all columns. This needs no sort, is
    deterministic across task retries, and avoids skew from heavily duplicated rows.
    """
    spark, num_partitions = rows.sparkSession, 0
    for source in _get_source_relations(rows):
        relation = source.relation()
        if (
            relation.toString().lower() == "parquet"
            and relation.sizeInBytes() > LINE_SPLIT_BYTES
        ):
            source_df = DataFrame(
                spark._jsparkSession.baseRelationToDataFrame(relation), spark
            )
            # The count needs no columns, so only the Parquet footers are read.
            split_counts_df = source_df.groupBy(F.spark_partition_id()).count()
            max_split_rows, total_rows = split_counts_df.agg(
                F.max("count"), F.sum("count")
            ).first()
            if total_rows and max_split_rows > LARGE_SPLIT_ROWS:
                num_partitions += math.ceil(4 * total_rows / LARGE_SPLIT_ROWS)
    if not num_partitions:
        return rows
    return rows.repartition(
        num_partitions, F.spark_partition_id(), *map(quoted, rows.columns)
    )


def size_shuffles_for(rows: DataFrame) -> AbstractContextManager:
    """Return a context with at least one shuffle partition per ``LINE_SPLIT_BYTES`` of input.

    AQE coalesces partitions that turn out small. An ``initialPartitionNum`` already set on the
    session takes precedence.
    """
    spark = rows.sparkSession
    input_bytes = sum(
        source.computeStats().sizeInBytes() for source in _get_source_relations(rows)
    )
    target_partitions = math.ceil(input_bytes / LINE_SPLIT_BYTES)
    # A source of unknown size yields a target above Spark's limit on shuffle partitions.
    if get_shuffle_partitions(spark) < target_partitions < 1 << 24:
        return default_setting(spark, _FIRST_PARTITIONS, str(target_partitions))
    return nullcontext()


def _get_source_relations(rows: DataFrame) -> list:
    """Return the JVM ``LogicalRelation`` nodes for the batch sources of ``rows``."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return [node for node in nodes if node.nodeName() == "LogicalRelation"]
