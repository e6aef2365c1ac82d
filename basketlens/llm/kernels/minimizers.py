"""Minimizer keys: identical byte windows always share a key, and adjacent windows usually do."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from basketlens.llm.kernels.arrays import change_mask, doubling_steps, mix64
from basketlens.llm.kernels.words import ODD_MULTIPLIER, sliding_uint64

# Number of windows hashed per chunk, sized to keep the working arrays in the CPU cache.
_STRIDE = 1 << 15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with a start offset, a window count and a shared key."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray) -> WindowRuns:
        return WindowRuns(*(field[indexer] for field in self))

    def merged(self) -> WindowRuns:
        """Merge adjacent runs that have the same key."""
        is_run_start = change_mask(self.keys)
        is_run_start[1:] |= self.starts[1:] != (self.starts + self.sizes)[:-1]
        first = np.flatnonzero(is_run_start)
        return WindowRuns(
            self.starts[first], np.add.reduceat(self.sizes, first), self.keys[first]
        )


def kmer_length(width: int) -> int:
    """Return about two thirds of ``width``, so that unrelated texts rarely share a k-mer."""
    return max(width // 12 * 8, min(width, 8))


def minimizer_runs(data: np.ndarray, window_mask: np.ndarray, width: int) -> WindowRuns:
    """Group the selected ``width``-byte windows into runs keyed by their minimum k-mer hash."""
    chunks = [
        WindowRuns(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(data) - width + 1, _STRIDE):
        min_hashes = _min_kmer_hashes(
            data[offset : offset + _STRIDE + width - 1], width
        )
        chunk_mask = window_mask[offset : offset + len(min_hashes)]
        starts = np.flatnonzero(change_mask(min_hashes, chunk_mask))
        runs = WindowRuns(
            starts + offset,
            np.diff(starts, append=len(min_hashes)),
            mix64(min_hashes[starts]),
        )
        chunks.append(runs.take(chunk_mask[starts]))
    return WindowRuns(*map(np.concatenate, zip(*chunks))).merged()


def _min_kmer_hashes(data: np.ndarray, width: int) -> np.ndarray:
    k = kmer_length(width)
    lane_bytes = min(k, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - lane_bytes + 1] << 8 * (8 - lane_bytes)
    )
    for step in doubling_steps(k // lane_bytes):
        hashes = (
            hashes[: -8 * step] * pow(ODD_MULTIPLIER, step, 1 << 64)
            + hashes[8 * step :]
        )
    for step in doubling_steps(width - k + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes
