"""Ragged arrays backed by flat NumPy arrays, with sorting, hashing and compression utilities."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


class Ragged(NamedTuple):
    """Flattened variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build byte lists from an Arrow string or binary array, treating nulls as empty."""
        texts = contiguous(texts.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build from a numeric Arrow list array, treating nulls as empty."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def sums(self, dtype=None) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        non_empty = self.sizes > 0
        sums = np.zeros(len(non_empty), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each list to the values where ``mask`` is true."""
        return Ragged(
            self.values[mask],
            sizes_to_offsets(Ragged(mask, self.offsets).sums(np.int64)),
        )

    def take(self, indices: np.ndarray) -> Ragged:
        """Select the lists at the given indices."""
        return gather_slices(
            self.values, self.offsets[indices], self.offsets[indices + 1]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each list as one Arrow binary value."""
        offsets = pa.py_buffer((self.offsets * self.values.itemsize).astype(np.int64))
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        binaries = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return binaries.cast(pa.binary())


def contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def gather_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Copy each ``values[start:end]`` slice into a ragged array."""
    return Ragged(
        values[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def window_coverage_mask(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Mark which of ``length`` positions are covered by a ``width``-long window at ``starts``."""
    mask = np.zeros(length, bool)
    mask[starts] = True
    for step in doubling_steps(width):
        mask[step:] |= mask[:-step].copy()
    return mask


def doubling_steps(width: int) -> list[int]:
    """Return the increments that grow a window from 1 to ``width``, at most doubling each time."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class DistinctKeys(NamedTuple):
    """Sorted distinct ``keys``, the ``first`` index of each, and inverse indices (``slots``)."""

    keys: np.ndarray
    first: np.ndarray
    slots: np.ndarray

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return the count per distinct key, or the sum of ``weights`` if given."""
        return np.bincount(self.slots, weights, len(self.keys)).astype(np.int64)


def distinct(keys: np.ndarray) -> DistinctKeys:
    """Deduplicate uint64 keys like ``np.unique``, but much faster if their high bits differ.

    Sorting values is several times faster than an argsort, so the low bits of each key are replaced
    with its index. A second sort runs only if the replaced bits affect the order.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = (keys & ~index_mask) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_group_start = change_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_group_start) - 1
    return DistinctKeys(sorted_keys[is_group_start], order[is_group_start], inverse)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress mostly small unsigned 32-bit integers with varint encoding and Zstandard.

    The first byte plane holds the lowest 7 bits of every value, each with a continuation bit. The
    second holds the next 7 bits of the values that need them, and so on.
    """
    planes = [len(numbers).to_bytes(4)]
    while len(numbers):
        has_more = numbers > 0x7F
        planes.append(numbers.astype(np.uint8) & 0x7F | has_more.view(np.uint8) << 7)
        numbers = numbers[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:4])
    planes = np.frombuffer(data, np.uint8)[4:]
    return _decode_byte_planes(planes, count)


def _decode_byte_planes(planes: np.ndarray, count: int) -> np.ndarray:
    numbers = (planes[:count] & 0x7F).astype(np.uint32)
    has_more = planes[:count] > 0x7F
    if next_count := np.count_nonzero(has_more):
        numbers[has_more] |= _decode_byte_planes(planes[count:], next_count) << 7
    return numbers


def argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``counts`` in descending order."""
    return np.argsort(-counts.astype(np.int64), kind="stable")


def pack_symbols(numbers: np.ndarray) -> bytes:
    """Dictionary-encode low-cardinality integers of any size, then apply :func:`pack_numbers`."""
    symbols, inverse, counts = np.unique(
        numbers, return_inverse=True, return_counts=True
    )
    order = argsort_by_frequency(counts)
    return pack_numbers(
        np.concatenate([[len(order)], symbols[order], np.argsort(order)[inverse]])
    )


def unpack_symbols(packed: bytes) -> np.ndarray:
    numbers = unpack_numbers(packed)
    symbols, ranks = np.split(numbers[1:], [numbers[0]])
    return symbols[ranks]
