"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A hash's top bits select one of 256 buckets. Each bucket stores its minimum hash as a 16-bit float:
the leading-zero count and the 10 bits after the first set bit. An empty bucket is 0.
"""

from __future__ import annotations

import numpy as np

from basketlens.llm.kernels.arrays import Ragged, mix64
from basketlens.llm.kernels.words import combine_hashes

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_VALUE_BITS = 52
_MAX_STD_DEVS = 5
_MAX_FALSE_NEGATIVE_RATE = 1e-5


def sketch(sets: Ragged) -> np.ndarray:
    """Build one row of sketch registers for each set of hashes."""
    register_idx = sets.owners() * BUCKETS + (sets.values >> 64 - BUCKET_BITS).view(
        np.int64
    )
    min_hashes = np.ones((len(sets.offsets) - 1) * BUCKETS)
    np.minimum.at(
        min_hashes, register_idx, (sets.values % 2**_VALUE_BITS + 0.5) / 2**_VALUE_BITS
    )
    fraction, exponent = np.frexp(min_hashes)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(-1, BUCKETS)
    )


def band_width(threshold: float) -> int:
    """Return the most registers per LSH band that keep false negatives rare at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) < _MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of each non-empty sketch, storing the band index in the lowest byte."""
    n_bands = BUCKETS // width
    banded = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.ones((len(registers), n_bands), np.uint64)
    for i in range(width):
        keys = combine_hashes(keys, banded[:, :, i])
    return (keys << 8 | np.arange(n_bands, dtype=np.uint64)).view(np.int64)


# Each bucket's fixed pseudorandom probe order for densification.
_DONOR_BUCKETS = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, -1), 0
)
_DONOR_BUCKETS = _DONOR_BUCKETS.astype(np.uint8)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from donor buckets so short texts do not all collide on empty bands."""
    dense = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for donors in _DONOR_BUCKETS:
        if not len(rows):
            break
        dense[rows, buckets] = donor_values = registers[rows, donors[buckets]]
        rows = rows[donor_values == 0]
        buckets = buckets[donor_values == 0]
    return dense


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is roughly exponentially distributed. Two minima collide when they fall
    into the same one of the ``2 ** MANTISSA_BITS`` equal bins between consecutive powers of two.
    """
    left = left_sizes / BUCKETS
    right = right_sizes / BUCKETS
    rates = np.exp2(np.arange(-8, 32, 0.125))[:, None]
    powers = np.exp2(-np.arange(1.0, 48))
    factors = (
        rates * powers * (np.exp(-rates * powers) - np.exp(-2 * rates * powers))
    ).sum(axis=1)
    scaled_prob = (
        np.interp(left + right, rates[:, 0], factors)
        * left
        * right
        / (left + right) ** 2
    )
    return BUCKETS * scaled_prob / 2**MANTISSA_BITS


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of registers it uses."""
    n_used = np.count_nonzero(left | right, axis=1)
    n_equal = n_used - np.count_nonzero(left != right, axis=1)
    return (n_equal - expected_collisions(left_sizes, right_sizes)) / n_used, n_used


def may_reach_threshold(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Check whether the Jaccard estimate is at most five standard deviations below ``threshold``.

    Non-empty registers sample the union without replacement, so small sets have lower variance.
    """
    estimate, n_used = estimate_jaccard(left, right, left_sizes, right_sizes)
    unsampled_fraction = np.maximum(
        1 - n_used * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    std_dev = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / n_used)
    return estimate >= threshold - _MAX_STD_DEVS * std_dev - 2 / n_used
