"""Rebatch a task's rows into size-bounded Arrow batches, independent of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 1 << 19
_BYTES_PER_ROW = 64
_BYTES_PER_ELEMENT = 8


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        lengths = pc.list_value_length(column)
        item_bytes = _BYTES_PER_ELEMENT
    else:
        lengths, item_bytes = pc.binary_length(column), 1
    return (
        lengths.fill_null(0).to_numpy().astype(np.int64) * item_bytes + _BYTES_PER_ROW
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch once ``column`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(_row_bytes(batch[column]))
        start, consumed_bytes = 0, 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                output_batch = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = target_bytes
                yield output_batch
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    target_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch like :func:`rebatch_by_size`, keeping rows with the same key in one batch.

    Rows must be sorted by the numeric column ``key``.
    """
    buffered, buffered_key = [], None
    for batch in rebatch_by_size(batches, column, target_bytes):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered_key != keys[-1]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: str | Column, result_type: str
) -> Column:
    """Apply ``func`` to the string column ``text`` in size-bounded batches using an Arrow UDF.

    Nulls are replaced with empty strings and invalid UTF-8 with U+FFFD before ``func`` is called.
    """

    def apply(texts):
        batches = rebatch_by_size([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return F.arrow_udf(apply, result_type)(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
