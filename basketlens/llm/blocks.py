"""Pack a corpus into blocks of whole documents and count keys across all blocks.

Some operators need a statistic for every word or window in the corpus. One Spark row per key would
be many times larger than the text. Instead, each block pre-aggregates its keys and sends each hash
bucket one request row with an array of keys. The bucket returns one response row per block, which
identifies keys by slot (their index in the block's sorted key list). This limits skew: even a hot
key that makes up a third of the corpus reaches its bucket only once per block, and its responses
are streamed. The number of buckets scales with the corpus.

Blocks are materialized to shared storage before they are referenced, so a retried task sees the
same documents at the same positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import rebatch_by_size
from basketlens.llm.kernels.arrays import (
    Ragged,
    change_mask,
    distinct,
    sizes_to_offsets,
    concat_ranges,
)
from basketlens.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
KEYS_PER_BUCKET = 1 << 20

# Parquet options for multi-megabyte rows whose content is already compressed.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Block(NamedTuple):
    number: int
    doc_ids: pa.Array
    texts: Ragged


def assign_block_ids(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each of a task's blocks with an id that is unique across partitions."""
    return enumerate(blocks, TaskContext.get().partitionId() << 24)


def write_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Write a scratch table with one row per block of about ``block_bytes`` of text.

    Null texts are treated as empty.
    """

    def pack(batches):
        for block_id, batch in assign_block_ids(
            rebatch_by_size(batches, "text", block_bytes)
        ):
            texts = Ragged.of_bytes(batch["text"])
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "n_bytes": [len(texts.values)],
                    "doc_ids": _to_single_row_list(batch["doc_id"]),
                    "sizes": _to_single_row_list(texts.sizes),
                    "texts": [zstandard.compress(texts.values, 1)],
                }
            )

    schema = (
        "block long, n_bytes long, doc_ids array<long>, sizes array<long>, texts binary"
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return materialize(texts.mapInArrow(pack, schema), LARGE_ROW_WRITE_OPTIONS)


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def _unpack_block(batch: pa.RecordBatch | pa.Table, index: int) -> Block:
    data = np.frombuffer(
        zstandard.decompress(batch["texts"][index].as_buffer()), np.uint8
    )
    offsets = sizes_to_offsets(batch["sizes"][index].values.to_numpy())
    return Block(
        batch["block"][index].as_py(),
        batch["doc_ids"][index].values,
        Ragged(data, offsets),
    )


def map_blocks(
    blocks: DataFrame, func: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows."""

    def apply(batches):
        for batch in batches:
            for index in range(len(batch)):
                yield from func(_unpack_block(batch, index)).to_batches()

    return blocks.mapInArrow(apply, schema)


def join_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its responses, which may be empty, and apply ``func``."""

    def apply(block, block_responses):
        return func(_unpack_block(block, 0), block_responses)

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply, schema)
    )


def total(df: DataFrame, expression: str) -> int:
    """Return the sum of a SQL expression over ``df``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(F.expr(expression))).first()[0] or 0


def bucket_count(df: DataFrame, num_keys: float) -> int:
    """Return a bucket count that lets each bucket fit in memory, with at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(num_keys / KEYS_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so sorted hashes are also sorted by bucket."""
    return ((hashes >> 32) * buckets >> 32).astype(np.int64)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive ``values``."""
    return np.append(np.flatnonzero(change_mask(values)), len(values))


def build_bucket_requests(
    block_id: int, keys: np.ndarray, buckets: int, **fields: np.ndarray
) -> pa.Table:
    """Build a block's requests: one row per bucket, with the ``fields`` of that bucket's keys.

    ``keys`` must be sorted and distinct.
    """
    bucket_ids = assign_buckets(keys, buckets)
    offsets = run_offsets(bucket_ids)
    first_slots = offsets[:-1]
    return pa.table(
        {
            "bucket": bucket_ids[first_slots],
            "block": np.full(len(first_slots), block_id),
            "first_slot": first_slots,
            **{
                name: Ragged(values, offsets).to_lists()
                for name, values in fields.items()
            },
        }
    )


class KeyCounts(NamedTuple):
    """Parallel arrays of the block, slot, checksum, count and origin of each key in a bucket."""

    blocks: np.ndarray
    slots: np.ndarray
    checks: np.ndarray
    counts: np.ndarray
    origins: np.ndarray

    def take(self, selection: np.ndarray) -> KeyCounts:
        return KeyCounts(*(field[selection] for field in self))


def find_repeated_keys(
    requests: Iterable[pa.RecordBatch],
    enough: int,
    portion_keys: int = 2 * KEYS_PER_BUCKET,
) -> Iterator[KeyCounts]:
    """Yield the keys in a bucket's requests that occur more than once, with corpus-wide counts.

    Requests have the fields ``checks`` (checksums that identify keys), ``counts`` and optionally
    ``places``. A key's origin is its minimum block and position. Once a count exceeds the threshold
    ``enough``, entries are emitted with the running count and only one entry is retained for that
    key, so hot keys do not accumulate in memory.
    """
    buffered = []
    for batch in rebatch_by_size(requests, "checks", 8 * portion_keys):
        entries = KeyCounts(
            *map(np.concatenate, zip(*buffered, _unpack_requests(batch)))
        )
        keys = distinct(entries.checks)
        origins = entries.origins[keys.first]
        np.minimum.at(origins, keys.slots, entries.origins)
        totals = keys.totals(entries.counts)
        aggregated = entries._replace(
            counts=totals[keys.slots], origins=origins[keys.slots]
        )
        above_threshold = aggregated.counts > enough
        yield aggregated.take(above_threshold & (aggregated.blocks >= 0))
        emitted_keys = aggregated.take(keys.first[totals > enough])
        emitted_keys.blocks[:] = -1
        buffered = [emitted_keys, entries.take(~above_threshold)]
    if buffered:
        yield aggregated.take(~above_threshold & (aggregated.counts > 1))


def _unpack_requests(batch: pa.RecordBatch) -> KeyCounts:
    checksums = Ragged.of_lists(batch["checks"])
    block_ids = np.repeat(batch["block"].to_numpy(), checksums.sizes)
    positions = (
        Ragged.of_lists(batch["places"]).values if "places" in batch.column_names else 0
    )
    return KeyCounts(
        block_ids,
        concat_ranges(batch["first_slot"].to_numpy(), checksums.sizes).astype(np.int32),
        checksums.values.astype(np.uint64) << (64 - 8 * checksums.values.itemsize),
        Ragged.of_lists(batch["counts"]).values,
        (block_ids << 16) + positions,
    )


def build_block_responses(block_ids: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Build one response row per run of equal ``block_ids``, with an array for each field."""
    offsets = run_offsets(block_ids)
    list_columns = {
        name: Ragged(values, offsets).to_lists() for name, values in fields.items()
    }
    return pa.table({"block": block_ids[offsets[:-1]], **list_columns})


SPANS_TYPE = "array<struct<start: long, end: long>>"


def spans_column(
    starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    """Group a block's sorted spans into one list per document, relative to the document's start."""
    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)
