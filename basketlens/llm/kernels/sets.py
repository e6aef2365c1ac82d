"""Build and compare per-document sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from basketlens.llm.kernels.arrays import (
    Ragged,
    change_mask,
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

LINKS_SCHEMA = "doc_id long, linked_id long"

_PAIR_BATCH_SIZE = 1 << 14


def to_sorted_sets(lists: Ragged) -> Ragged:
    """Deduplicate the hashes in each list and sort them in ascending order."""
    hashes = distinct(lists.values)
    entries = np.sort(lists.owners() << 32 | hashes.slots)
    entries = Ragged(entries, lists.offsets).where(change_mask(entries))
    return Ragged(hashes.keys[entries.values & 0xFFFFFFFF], entries.offsets)


def set_digests(sets: Ragged) -> pa.Array:
    """Return an order-independent 16-byte digest of each set."""
    mixed = mix64(sets.values)
    halves = np.column_stack(
        [Ragged(values, sets.offsets).sums() for values in (mixed, mix64(mixed))]
    )
    return Ragged(halves.ravel(), 2 * np.arange(len(halves) + 1)).to_binary()


def intersection_sizes(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sets. Pairs should be grouped by ``left``."""
    set_idx, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    sets, (left, right) = sets.take(set_idx), np.split(inverse, 2)
    hashes = distinct(sets.values)
    encoded_sets = Ragged(hashes.slots, sets.offsets)
    is_in_left = np.zeros(len(hashes.keys), bool)
    sizes = np.zeros(len(left), np.int64)
    bounds = np.append(np.flatnonzero(change_mask(left)), len(left))
    for start, end in zip(bounds, bounds[1:]):
        left_set = encoded_sets.values[
            sets.offsets[left[start]] : sets.offsets[left[start] + 1]
        ]
        right_sets = encoded_sets.take(right[start:end])
        is_in_left[left_set] = True
        sizes[start:end] = Ragged(
            is_in_left[right_sets.values], right_sets.offsets
        ).sums(np.int64)
        is_in_left[left_set] = False
    return sizes


def ratio_meets_threshold(
    count: np.ndarray, total: np.ndarray, threshold: float
) -> np.ndarray:
    """Check ``count / total >= threshold`` in integer arithmetic, so that 4 / 5 meets 0.8."""
    min_ratio = Fraction(threshold).limit_denominator(10**6)
    return min_ratio.denominator * count >= min_ratio.numerator * total


def tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of row indices from complete, sorted tiles, in bounded batches.

    Within a tile, ``is_left`` rows pair with ``is_right`` rows of a different ``component_id``. Two
    rows that both have both flags are paired once, in an orientation independent of row order.
    """
    tile = tiles["tile"].to_numpy()
    component = tiles["component_id"].to_numpy()
    is_left = tiles["is_left"].to_numpy(zero_copy_only=False)
    is_right = tiles["is_right"].to_numpy(zero_copy_only=False)
    is_both = is_left & is_right
    left_idx = np.flatnonzero(is_left)
    right_idx = np.flatnonzero(is_right)
    right_starts = np.searchsorted(tile[right_idx], tile[left_idx])
    pair_counts = (
        np.searchsorted(tile[right_idx], tile[left_idx], "right") - right_starts
    )
    splits = np.flatnonzero(
        change_mask(sizes_to_offsets(pair_counts)[:-1] // _PAIR_BATCH_SIZE)
    )[1:]
    for batch in np.split(np.arange(len(left_idx)), splits):
        left = np.repeat(left_idx[batch], pair_counts[batch])
        right = right_idx[concat_ranges(right_starts[batch], pair_counts[batch])]
        is_reverse_pair = (
            is_both[left] & is_both[right] & (component[left] > component[right])
        )
        is_candidate = (component[left] != component[right]) & ~is_reverse_pair
        yield left[is_candidate], right[is_candidate]


def spanning_links(left_ids: np.ndarray, right_ids: np.ndarray) -> pa.RecordBatch:
    """Reduce the given pairs to at most one link per id, preserving their connected components."""
    ids, inverse = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    (left, right), roots = np.split(inverse, 2), np.arange(len(ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    is_non_root = ids != ids[roots]
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "linked_id": ids[roots[is_non_root]]}
    )
