"""Spot signature extraction and Jaccard similarity with length-based pruning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.sets import (
    to_sorted_sets,
    intersection_sizes,
    ratio_meets_threshold,
)
from basketlens.llm.kernels.words import combine_hashes, split_words

_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])

_MIN_ANCHORS = 8
# A word is unanchored if no anchor occurs in the last _ANCHOR_REACH words. Up to _FRAME_SHARE of a
# text, such words count as boilerplate; more suggests a list or a language without known anchors.
_ANCHOR_REACH = 24
_FRAME_SHARE = 0.25


def word_hashes(texts: pa.Array) -> Ragged:
    """Hash each text's lowercased alphanumeric tokens, or its symbol tokens if it has none."""
    data = Ragged.of_bytes(pc.utf8_lower(texts))
    word_mask = _IS_WORD_BYTE[data.values]
    has_no_words = ~Ragged(word_mask, data.offsets).sums()
    if has_no_words.any():
        word_mask |= np.repeat(has_no_words, data.sizes) & (data.values > ord(" "))
    return split_words(data, word_mask).hashes()


def spot_signatures(
    words: Ragged, anchors: np.ndarray, chain_length: int, distance: int
) -> Ragged:
    """Return the set of spot signatures for each text.

    A signature hashes an anchor and every ``distance``-th content word after it, up to
    ``chain_length`` content words or the end of the text. The first word also starts a chain, as do
    the unanchored words of a text that has many of them, and all words of a text with few anchors.
    """
    is_anchor = pc.is_in(words.values, pa.array(anchors)).to_numpy(zero_copy_only=False)
    starts_chain = is_anchor | _fallback_anchors(Ragged(is_anchor, words.offsets))
    starts_chain[words.offsets[:-1][words.sizes > 0]] = True
    spots = Ragged(np.arange(len(starts_chain)), words.offsets).where(starts_chain)

    content_words = words.where(~is_anchor)
    next_content_idx = np.cumsum(~is_anchor)[spots.values]
    ends = np.repeat(content_words.offsets[1:], spots.sizes)
    padded = np.pad(content_words.values, (0, 1))
    signatures = words.values[spots.values]
    for step in range(1, chain_length + 1):
        positions = next_content_idx + step * distance - 1
        signatures = combine_hashes(
            signatures, padded[np.where(positions < ends, positions, -1)]
        )
    return to_sorted_sets(Ragged(signatures, spots.offsets))


def _fallback_anchors(is_anchor: Ragged) -> np.ndarray:
    """Return a mask of the additional words that start a chain where anchors are sparse."""
    positions = np.arange(len(is_anchor.values))
    sizes = is_anchor.sizes
    last_anchor = np.maximum.accumulate(np.where(is_anchor.values, positions, -1))
    window_starts = np.maximum(
        positions - _ANCHOR_REACH, np.repeat(is_anchor.offsets[:-1], sizes)
    )
    unanchored = Ragged(last_anchor < window_starts, is_anchor.offsets)
    is_sparse = np.repeat(unanchored.sums(np.int64) > _FRAME_SHARE * sizes, sizes)
    return unanchored.values & is_sparse | np.repeat(
        is_anchor.sums(np.int64) < _MIN_ANCHORS, sizes
    )


def length_partitions(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Partition sets by size so that similar sets fall in the same or adjacent partitions."""
    bounds = [1]
    while bounds[-1] <= sizes.max(initial=0):
        bounds.append(math.ceil(bounds[-1] / threshold) + 1)
    return np.searchsorted(bounds, sizes, "right")


def pruned_jaccard(
    sets: Ragged, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each pair's Jaccard similarity, or 0 if below ``threshold``. Two empty sets score 1.

    Pairs are pruned by length partition, then by size ratio, before intersections are computed.
    """
    partitions = length_partitions(sets.sizes, threshold)
    sizes = sets.sizes
    pairs = np.flatnonzero(np.abs(partitions[left] - partitions[right]) <= 1)
    min_sizes, max_sizes = np.sort([sizes[left[pairs]], sizes[right[pairs]]], axis=0)
    pairs = pairs[ratio_meets_threshold(min_sizes, max_sizes, threshold)]
    intersection = intersection_sizes(sets, left[pairs], right[pairs])
    union = sizes[left[pairs]] + sizes[right[pairs]] - intersection
    similarities = np.zeros(len(left))
    jaccard = np.divide(intersection, union, out=np.ones(len(pairs)), where=union > 0)
    similarities[pairs] = jaccard * ratio_meets_threshold(
        intersection, union, threshold
    )
    return similarities
