"""Word tokenization of UTF-8 bytes, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from basketlens.llm.kernels.arrays import (
    Ragged,
    doubling_steps,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    gather_slices,
)

# Word delimiters: space, and tab through carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Word spans. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` group words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(span_hashes(self.data, self.starts, self.ends), self.offsets)

    def joined(self, word_indices: Ragged) -> Ragged:
        """Join the words selected by each list in ``word_indices`` with single spaces."""
        indices = word_indices.values
        spaced = gather_slices(
            np.pad(self.data, (0, 1)), self.starts[indices], self.ends[indices] + 1
        )
        spaced.values[spaced.offsets[1:] - 1] = ord(" ")
        texts = Ragged(spaced.values, spaced.offsets[word_indices.offsets])
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[texts.offsets[1:][texts.sizes > 0] - 1] = False
        return texts.where(keep_mask)


def split_words(texts: Ragged, word_mask: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of the bytes in ``word_mask`` (default: non-whitespace)."""
    data = texts.values
    if word_mask is None:
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, texts.offsets))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values + is_upper.view(np.uint8) * 0x20, texts.offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span in full, 8 bytes at a time."""
    lanes = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(lanes[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    extra_lanes = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_lanes)
    offsets = 8 * concat_ranges(1, extra_lanes)
    tail = (
        lanes[starts[span_idx] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    tail = mix64(tail + offsets.astype(np.uint64) * ODD_MULTIPLIER)
    hashes[long_spans] += Ragged(tail, sizes_to_offsets(extra_lanes)).sums()
    return hashes + lengths.astype(np.uint64) * ODD_MULTIPLIER


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * ODD_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive hashes."""
    for step in doubling_steps(width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions whose window of ``width`` items stays in one list."""
    is_valid = np.ones(offsets[-1], bool)
    tail_sizes = np.minimum(np.diff(offsets), width - 1)
    is_valid[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_valid
