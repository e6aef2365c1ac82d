"""Cache numeric DataFrames as NumPy blocks on the executors for iterative training."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 100_000

_BLOCKS_PER_TASK = 16


@contextmanager
def cached_blocks(
    rows: DataFrame,
    dtype: type,
    prepare: Callable | None = None,
    size: int | None = None,
) -> Iterator[RDD]:
    """Cache ``rows`` as an RDD of arrays of shape (columns, about ``size``), preserving lineage.

    ``size`` defaults to ``BLOCK_ROWS``. If given, ``prepare`` transforms each array before caching.
    """
    num_columns = len(rows.columns)
    block_size = size or BLOCK_ROWS

    def serialize_block(batches):
        columns = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        return pa.record_batch({"block": [np.array(columns, dtype).tobytes()]})

    def batches_to_blocks(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= block_size:
                yield serialize_block(buffer)
                buffer = []
        if buffer:
            yield serialize_block(buffer)

    blocks = rows.mapInArrow(batches_to_blocks, "block binary").rdd.map(
        lambda row: np.frombuffer(row.block, dtype).reshape(num_columns, -1)
    )
    if prepare:
        blocks = blocks.map(prepare)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


@contextmanager
def dealt_blocks(blocks: RDD) -> Iterator[RDD]:
    """Repartition cached ``blocks`` evenly, preserving their order, and cache the result.

    The partition count is a multiple of the core count. File splits are skewed and rarely match
    the number of cores, which would leave every pass waiting on a straggler task.
    """
    num_blocks = blocks.count()
    num_cores = blocks.context.defaultParallelism
    num_tasks = num_cores * math.ceil(
        max(num_blocks, 1) / (num_cores * _BLOCKS_PER_TASK)
    )
    indexed = blocks.zipWithIndex().map(lambda pair: pair[::-1])
    balanced = indexed.partitionBy(
        num_tasks, lambda i: i * num_tasks // num_blocks
    ).mapPartitions(lambda partition: [block for _, block in sorted(partition)])
    try:
        yield balanced.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        balanced.unpersist()
