"""Byte-level substring deduplication against earlier documents, using sharded suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so the corpus is partitioned such
that all occurrences of a window are in the same shard:

1. Key each window by its minimizer, which identical windows share, and count minimizers across the
   corpus. A window whose minimizer occurs once is unique and is skipped.
2. Assign each remaining minimizer a route (shuffle key). Merge consecutive windows with the same
   route into a passage, and deduplicate passages within each block, keeping the minimum doc id.
3. Build a suffix array for each shard, a group of routes with half a megabyte of passages. Backward
   extension on its Burrows-Wheeler transform finds the suffixes that match for a full window.
4. Join the first document id of each window back to its block, and remove the duplicate spans.

Routing depends on minimizer frequency, which bounds the shard size:

- Rare minimizers are routed by the text segment where they first occur, so a copied page is not
  split across shards.
- Frequent minimizers each get their own route.
- Hot minimizers get no route. Their windows are shuffled individually by content hash and matched
  as identical passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.batches import rebatch_by_group
from basketlens.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Block,
    KeyCounts,
    bucket_count,
    join_blocks,
    map_blocks,
    build_bucket_requests,
    find_repeated_keys,
    build_block_responses,
    spans_column,
    total,
    write_blocks,
)
from basketlens.llm.kernels.arrays import (
    Ragged,
    change_mask,
    window_coverage_mask,
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    gather_slices,
)
from basketlens.llm.kernels.bwt import min_over_equal_windows
from basketlens.llm.kernels.minimizers import WindowRuns, minimizer_runs, kmer_length
from basketlens.llm.kernels.words import span_hashes, split_words, valid_window_mask
from basketlens.sources.scratch import materialize

_STRETCH_BYTES = 2048
_SINGLE_WINDOWS_PER_BATCH = 1 << 16
_NO_DOCUMENT = np.iinfo(np.int64).max
# Passage routes are non-negative. This sentinel and single-window routes are negative.
_PER_WINDOW_ROUTE = -1

_REQUESTS_SCHEMA = (
    "bucket long, block long, first_slot long, "
    "checks array<int>, counts array<int>, places array<short>"
)
_ROUTES_SCHEMA = "block long, slots array<int>, routes array<long>"
_PASSAGES_SCHEMA = (
    "route long, passage binary, doc_id long, block long, first_window long"
)
_FIRST_DOCUMENTS_SCHEMA = "block long, windows array<long>, first_ids array<long>"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)


class _PassageBatch(NamedTuple):
    """Window runs from a block, each mapped to one of the distinct ``passages``.

    Windows in the distinct passages get consecutive ids across the block; ``first_windows`` holds
    each passage's offset in that sequence.
    """

    runs: WindowRuns
    passage_of_run: np.ndarray
    passages: pa.Array
    first_windows: np.ndarray


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    frequent: int = 256,
    hot: int = 16_384,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared exactly, as unnormalized UTF-8 bytes; hashes are only used for partitioning.
    The other parameters only affect performance. ``frequent`` and ``hot`` are the occurrence counts
    above which a minimizer is treated as frequent or hot.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal
    removed ranges as byte offsets, end exclusive) and ``kept`` (the remaining bytes). ``kept`` is
    binary because a span boundary may fall inside a multibyte character.

    Null texts are treated as empty. Repeats within a document, or between rows with the same id,
    are preserved. Rows with a null id have no ordering, so they are unchanged and do not affect
    other rows. Other columns are ignored. Empty input gives empty output. A very long text gets
    its own block.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    blocks = write_blocks(docs, block_bytes)
    estimated_minimizers = (
        2 * total(blocks, "n_bytes") / (_windows_per_kmer(min_length) + 1)
    )
    build_requests = partial(
        _build_minimizer_requests,
        width=min_length,
        buckets=bucket_count(blocks, estimated_minimizers),
    )

    def assign_routes(
        key: tuple[pa.Scalar], bucket: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for key_counts in find_repeated_keys(bucket, enough=max(hot, 1)):
            yield from _choose_routes(
                key_counts, key[0].as_py(), frequent, hot
            ).to_batches()

    requests = map_blocks(blocks, build_requests, _REQUESTS_SCHEMA)
    routes = materialize(
        requests.groupBy("bucket").applyInArrow(assign_routes, _ROUTES_SCHEMA)
    )

    def search_shards(batches):
        for shard in rebatch_by_group(batches, "route", "passage"):
            yield from _find_first_documents(shard, min_length).to_batches()

    first_documents = materialize(
        join_blocks(
            blocks, routes, partial(_emit_passages, width=min_length), _PASSAGES_SCHEMA
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_shards, _FIRST_DOCUMENTS_SCHEMA)
    )
    responses = routes.unionByName(first_documents, allowMissingColumns=True)
    return join_blocks(
        blocks,
        responses,
        partial(_remove_repeats_from_block, width=min_length),
        _RESULT_SCHEMA,
    )


def _windows_per_kmer(width: int) -> int:
    return width - kmer_length(width) + 1


def _minimizers(block: Block, width: int) -> WindowRuns:
    has_id = np.repeat(
        block.doc_ids.is_valid().to_numpy(zero_copy_only=False), block.texts.sizes
    )
    is_window = valid_window_mask(block.texts.offsets, width) & has_id
    return minimizer_runs(block.texts.values, is_window, width)


def _doc_ids_at(block: Block, positions: np.ndarray) -> np.ndarray:
    row_indices = np.searchsorted(block.texts.offsets, positions, "right") - 1
    return block.doc_ids.take(row_indices).to_numpy()


def _build_minimizer_requests(block: Block, width: int, buckets: int) -> pa.Table:
    runs = _minimizers(block, width)
    minimizers = distinct(runs.keys)
    # Periodic text produces one long run, which must count as multiple occurrences.
    occurrences = np.ceil(runs.sizes / _windows_per_kmer(width))
    return build_bucket_requests(
        block.number,
        minimizers.keys,
        buckets,
        checks=minimizers.keys.astype(np.int32),
        counts=minimizers.totals(occurrences).astype(np.int32),
        places=(runs.starts[minimizers.first] // _STRETCH_BYTES).astype(np.int16),
    )


def _choose_routes(
    key_counts: KeyCounts, bucket: int, frequent: int, hot: int
) -> pa.Table:
    route_keys = np.where(
        key_counts.counts > frequent,
        key_counts.checks | bucket,
        key_counts.origins.view(np.uint64),
    )
    routes = np.where(
        key_counts.counts > hot,
        _PER_WINDOW_ROUTE,
        (mix64(route_keys) >> 1).view(np.int64),
    )
    return build_block_responses(
        key_counts.blocks, slots=key_counts.slots, routes=routes
    )


def _routed_runs(block: Block, answers: pa.Table, width: int) -> Iterator[WindowRuns]:
    """Yield the block's candidate duplicate windows as runs keyed by route."""
    runs = _minimizers(block, width)
    minimizers = distinct(runs.keys)
    slots = Ragged.of_lists(answers["slots"]).values
    routes = np.zeros(len(minimizers.keys), np.int64)
    routes[slots] = Ragged.of_lists(answers["routes"]).values
    has_route = window_coverage_mask(len(routes), slots, 1)[minimizers.slots]
    runs = runs._replace(keys=routes[minimizers.slots]).take(has_route).merged()
    yield runs.take(runs.keys != _PER_WINDOW_ROUTE)
    hot_runs = runs.take(runs.keys == _PER_WINDOW_ROUTE)
    hot_starts = concat_ranges(hot_runs.starts, hot_runs.sizes)
    for offset in range(0, len(hot_starts), _SINGLE_WINDOWS_PER_BATCH):
        starts = hot_starts[offset : offset + _SINGLE_WINDOWS_PER_BATCH]
        hashes = span_hashes(block.texts.values, starts, starts + width)
        yield WindowRuns(
            starts, np.ones_like(starts), (hashes | 1 << 63).view(np.int64)
        )


def _iter_passage_batches(
    block: Block, answers: pa.Table, width: int
) -> Iterator[_PassageBatch]:
    """Yield the block's passages deterministically, so responses can be matched back to them."""
    window_offset = 0
    for runs in _routed_runs(block, answers, width):
        run_bytes = gather_slices(
            block.texts.values, runs.starts, runs.starts + runs.sizes + width - 1
        )
        passages = run_bytes.to_binary().dictionary_encode()
        window_counts = Ragged.of_bytes(passages.dictionary).sizes - width + 1
        first_windows = window_offset + sizes_to_offsets(window_counts)
        yield _PassageBatch(
            runs, passages.indices.to_numpy(), passages.dictionary, first_windows
        )
        window_offset = first_windows[-1]


def _min_doc_id_by_group(
    group_ids: np.ndarray, doc_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_doc_ids = np.full(n_groups, _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids


def _emit_passages(block: Block, routes: pa.Table, width: int) -> pa.Table:
    tables = []
    for runs, run_to_passage, passages, first_windows in _iter_passage_batches(
        block, routes, width
    ):
        passage_routes = np.empty(len(passages), np.int64)
        passage_routes[run_to_passage] = runs.keys
        columns = {
            "route": passage_routes,
            "passage": passages,
            "doc_id": _min_doc_id_by_group(
                run_to_passage, _doc_ids_at(block, runs.starts), len(passages)
            ),
            "block": np.full(len(passages), block.number),
            "first_window": first_windows[:-1],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _find_first_documents(shard: pa.RecordBatch, width: int) -> pa.Table:
    """Return the minimum doc id for each window in a shard, run-length encoded per passage."""
    shard = shard.sort_by("block")
    encoded = shard["passage"].dictionary_encode()
    passages = Ragged.of_bytes(encoded.dictionary)
    row_to_passage = encoded.indices.to_numpy()
    min_doc_ids = _min_doc_id_by_group(
        row_to_passage, shard["doc_id"].to_numpy(), len(encoded.dictionary)
    )
    is_window = valid_window_mask(passages.offsets, width)
    first_ids = np.where(
        is_window, np.repeat(min_doc_ids, passages.sizes), _NO_DOCUMENT
    )

    may_overlap = window_coverage_mask(
        len(min_doc_ids), row_to_passage[shard["route"].to_numpy() >= 0], 1
    )
    is_indexed = np.repeat(may_overlap, passages.sizes)
    first_ids[is_indexed] = min_over_equal_windows(
        passages.values[is_indexed], first_ids[is_indexed], width
    )

    is_run_start = change_mask(first_ids) & is_window
    is_run_start[passages.offsets[:-1]] = True
    positions = np.flatnonzero(is_run_start)
    run_starts = Ragged(positions, np.searchsorted(positions, passages.offsets)).take(
        row_to_passage
    )
    shifts = shard["first_window"].to_numpy() - passages.offsets[row_to_passage]
    return build_block_responses(
        np.repeat(shard["block"].to_numpy(), run_starts.sizes),
        windows=run_starts.values + np.repeat(shifts, run_starts.sizes),
        first_ids=first_ids[run_starts.values],
    )


def _remove_repeats_from_block(block: Block, answers: pa.Table, width: int) -> pa.Table:
    boundaries = Ragged.of_lists(answers["windows"]).values
    order = np.argsort(boundaries)
    boundaries = boundaries[order]
    first_ids = Ragged.of_lists(answers["first_ids"]).values[order]
    is_duplicate = np.zeros(len(block.texts.values), bool)
    for runs, run_to_passage, _, first_windows in _iter_passage_batches(
        block, answers, width
    ):
        window_ids = concat_ranges(first_windows[run_to_passage], runs.sizes)
        min_doc_ids = first_ids[np.searchsorted(boundaries, window_ids, "right") - 1]
        doc_ids = np.repeat(_doc_ids_at(block, runs.starts), runs.sizes)
        is_duplicate[concat_ranges(runs.starts, runs.sizes)] = min_doc_ids < doc_ids
    is_removed = window_coverage_mask(len(is_duplicate), is_duplicate, width)
    retained = block.texts.where(~is_removed)
    spans = split_words(block.texts, is_removed)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": block.texts.sizes,
            "n_removed": block.texts.sizes - retained.sizes,
            "spans": spans_column(spans.starts, spans.ends, block.texts.offsets),
            "kept": retained.to_binary(),
        }
    )
