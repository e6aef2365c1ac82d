"""Word-level substring deduplication by iteratively doubling the candidate window length.

A window can only repeat if both of its halves do, so short windows are counted first across the
corpus. Those that repeat are combined into windows of twice the length and counted again, until
the target length is reached or no candidates remain. Most text is pruned at the first level, which
shuffles four bytes per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.blocks import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Block,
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
    DistinctKeys,
    Ragged,
    window_coverage_mask,
    distinct,
    mix64,
)
from basketlens.llm.kernels.words import split_words, valid_window_mask, window_hashes
from basketlens.sources.scratch import materialize

_LEAST_BYTES_PER_WORD = 4


class _CandidateWindows(NamedTuple):
    """Start positions and hashes of a block's candidate windows of one length."""

    starts: np.ndarray
    hashes: DistinctKeys


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    first_window: int = 9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and not normalized. ``first_window`` and ``block_bytes`` only affect performance.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (removed ranges
    as 0-based word offsets, end exclusive) and ``text`` (remaining words, joined by single spaces).

    A null text has no words, and nothing is removed from a text shorter than the window. Ids are
    passed through and may be null; duplicate rows count as repeats of each other. Other columns are
    ignored. Empty input gives empty output. A very long text gets its own block.

    Full-length windows are considered equal if they share a bucket and an independent 64-bit hash.
    The collision probability is below 1e-13 at any corpus size.
    """
    if min(window, first_window) < 1:
        raise ValueError("A window needs at least one word")
    blocks = write_blocks(docs, block_bytes)
    lengths = [min(first_window, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    n_candidates = total(blocks, "n_bytes") / _LEAST_BYTES_PER_WORD
    repeated = None
    for level, length in enumerate(lengths):
        level_repeats = _count_level(
            blocks, repeated, lengths[: level + 1], length == window, n_candidates
        )
        repeated = (
            level_repeats if repeated is None else repeated.unionByName(level_repeats)
        )
        n_candidates = total(level_repeats, "size(slots)")
        if not n_candidates:
            break
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string"
    )
    return join_blocks(
        blocks, repeated, partial(_remove_repeats_from_block, lengths=lengths), schema
    )


def _count_level(
    blocks: DataFrame,
    repeated: DataFrame | None,
    lengths: list[int],
    last: bool,
    candidates: float,
) -> DataFrame:
    """Find each block's candidate windows of length ``lengths[-1]`` that repeat in the corpus."""
    build_requests = partial(
        _build_window_requests,
        lengths=lengths,
        last=last,
        buckets=bucket_count(blocks, candidates),
    )
    schema = (
        "bucket long, block long, first_slot long, "
        f"checks array<{'long' if last else 'int'}>, counts array<byte>"
    )
    if repeated is None:
        requests = map_blocks(blocks, build_requests, schema)
    else:
        requests = join_blocks(blocks, repeated, build_requests, schema)

    def build_responses(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_counts in find_repeated_keys(bucket, enough=1):
            table = build_block_responses(key_counts.blocks, slots=key_counts.slots)
            yield from table.append_column(
                "length", pa.repeat(lengths[-1], len(table))
            ).to_batches()

    responses = requests.groupBy("bucket").applyInArrow(
        build_responses, "block long, slots array<int>, length long"
    )
    return materialize(responses)


def _find_candidate_windows(
    words: Ragged, repeated: pa.Table | None, lengths: list[int]
) -> _CandidateWindows:
    """Return windows of length ``lengths[-1]``; after the first level, both halves must repeat."""
    length = lengths[-1]
    is_valid = valid_window_mask(words.offsets, length)
    if len(lengths) == 1:
        starts = np.flatnonzero(is_valid)
    else:
        half_starts = _repeated_starts(words, repeated, lengths[:-1])
        is_repeated_half = window_coverage_mask(len(is_valid), half_starts, 1)
        starts = half_starts[is_valid[half_starts]]
        starts = starts[is_repeated_half[starts + length - lengths[-2]]]
    return _CandidateWindows(starts, distinct(_hashes_at(words.values, starts, length)))


def _hashes_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the windows at ``starts``, skipping words outside those windows."""
    covered_idx = np.flatnonzero(window_coverage_mask(len(words), starts, length))
    is_start = window_coverage_mask(len(words), starts, 1)
    return window_hashes(words[covered_idx], length)[
        np.flatnonzero(is_start[covered_idx])
    ]


def _repeated_starts(
    words: Ragged, repeated: pa.Table, lengths: list[int]
) -> np.ndarray:
    """Return the start positions of repeated windows of length ``lengths[-1]``."""
    candidates = _find_candidate_windows(words, repeated, lengths)
    responses = repeated.filter(repeated["length"].to_numpy() == lengths[-1])
    is_repeated = window_coverage_mask(
        len(candidates.hashes.keys), Ragged.of_lists(responses["slots"]).values, 1
    )
    return candidates.starts[is_repeated[candidates.hashes.slots]]


def _build_window_requests(
    block: Block,
    repeated: pa.Table | None = None,
    *,
    lengths: list[int],
    last: bool,
    buckets: int,
) -> pa.Table:
    words = split_words(block.texts).hashes()
    starts, hashes = _find_candidate_windows(words, repeated, lengths)
    if last:
        checksums = _hashes_at(mix64(words.values), starts, lengths[-1])[
            hashes.first
        ].view(np.int64)
    else:
        # A collision in the truncated hash only adds a candidate at the next level.
        checksums = hashes.keys.astype(np.int32)
    counts = np.minimum(hashes.totals(), 2).astype(np.int8)
    return build_bucket_requests(
        block.number, hashes.keys, buckets, checks=checksums, counts=counts
    )


def _remove_repeats_from_block(
    block: Block, repeated: pa.Table, lengths: list[int]
) -> pa.Table:
    words = split_words(block.texts)
    starts = _repeated_starts(words.hashes(), repeated, lengths)
    is_removed = window_coverage_mask(len(words.starts), starts, lengths[-1])
    word_indices = Ragged(np.arange(len(is_removed)), words.offsets)
    retained = word_indices.where(~is_removed)
    spans = split_words(word_indices, is_removed)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": word_indices.sizes,
            "n_removed": word_indices.sizes - retained.sizes,
            "spans": spans_column(spans.starts, spans.ends, words.offsets),
            "text": words.joined(retained).to_binary().view(pa.string()),
        }
    )
