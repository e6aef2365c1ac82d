"""Longest common prefix (LCP) arrays computed from the Burrows-Wheeler transform (BWT).

Uses the breadth-first method of Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), stopping at a threshold.
"""

from __future__ import annotations

import numpy as np

from basketlens.llm.kernels.arrays import change_mask, distinct, concat_ranges

_SYMBOL_BITS = 9
_FIRST_DEPTH = 4


def encode_with_sentinel(data: np.ndarray) -> np.ndarray:
    """Map bytes to the symbols 1 to 256 and append the sentinel 0."""
    return np.pad(data.astype(np.uint16) + 1, (0, 1))


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, using prefix doubling.

    Backward extension of strings up to that length does not depend on the order of deeper ties.
    """
    size = len(symbols)
    padded = np.pad(symbols, (0, _FIRST_DEPTH)).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for offset in range(_FIRST_DEPTH):
        keys |= padded[offset : offset + size] << (64 - _SYMBOL_BITS * (offset + 1))
    ranks = distinct(keys).slots.view(np.uint64)
    prefix_len = _FIRST_DEPTH
    bits = size.bit_length()
    while prefix_len < min(depth, size):
        keys = ranks << (64 - bits)
        keys[:-prefix_len] |= ranks[prefix_len:] << (64 - 2 * bits)
        ranks = distinct(keys).slots.view(np.uint64)
        prefix_len = 2 * prefix_len
    return np.sort(ranks << 32 | np.arange(size, dtype=np.uint64)).astype(np.int32)


def bounded_common_prefixes(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``threshold``.

    Suffixes with a common prefix form an interval. Prepending a symbol maps that symbol's rows in
    the interval to the interval of the longer prefix (LF mapping). Prefixes are visited by
    increasing length, so the first interval to end just before a row determines that row's LCP.
    Intervals that set no new LCP value are not extended.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    is_group_start = change_mask(bwt[by_symbol])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size, dtype=np.int32)
    prev_occurrence[by_symbol] = np.where(is_group_start, -1, np.roll(by_symbol, 1))
    next_occurrence[by_symbol] = np.where(
        np.roll(is_group_start, -1), size, np.roll(by_symbol, -1)
    )

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_of_symbol = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_of_symbol = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        # Intervals for the same prefix length are disjoint, so sorting aligns starts with ends.
        starts = np.sort(lf_mapping[first_of_symbol])
        ends = np.sort(lf_mapping[last_of_symbol]) + 1
        is_unset = lcp[ends] == threshold
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = length
    return lcp[:-1]


def min_over_equal_windows(
    data: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """For each position, return the minimum of ``values`` over identical ``width``-byte windows."""
    symbols = encode_with_sentinel(data)
    suffixes = suffix_array(symbols, width)
    lcp = bounded_common_prefixes(symbols[suffixes - 1], width)
    # Skip the first suffix, which contains only the sentinel.
    suffixes = suffixes[1:]
    is_group_start = lcp[1:] < width
    group_mins = np.minimum.reduceat(values[suffixes], np.flatnonzero(is_group_start))
    result = np.empty_like(values)
    result[suffixes] = group_mins[np.cumsum(is_group_start) - 1]
    return result
