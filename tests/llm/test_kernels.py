"""Tests for the array helpers shared by all corpus operators, compared with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm.batches import rebatch_by_size, rebatch_by_group
from basketlens.llm.kernels import arrays
from basketlens.llm.kernels.arrays import Ragged, window_coverage_mask, distinct
from basketlens.llm.kernels.sets import spanning_links
from basketlens.llm.kernels.words import split_words, window_hashes

thorough_settings = settings(max_examples=150)
texts = st.lists(st.none() | st.text("ab \n\x00é", max_size=40), max_size=6)


def hashes_match_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@thorough_settings
@given(texts)
def test_word_split_hash_and_join_match_python(texts):
    words = split_words(Ragged.of_bytes(pa.array(["cut off", *texts])[1:]))
    expected = [(text or "").encode().split() for text in texts]
    all_indices = Ragged(np.arange(len(words.starts)), words.offsets)
    assert words.joined(all_indices).to_binary().to_pylist() == [
        *map(b" ".join, expected)
    ]
    assert hashes_match_one_to_one(sum(expected, []), words.hashes().values)


@thorough_settings
@given(st.text("ab", max_size=80), st.integers(1, 11))
def test_window_hashes_are_equal_iff_windows_are_equal(letters, width):
    word_hashes = split_words(Ragged.of_bytes(pa.array([" ".join(letters)]))).hashes()
    windows = [letters[i : i + width] for i in range(len(letters) - width + 1)]
    assert hashes_match_one_to_one(windows, window_hashes(word_hashes.values, width))


@thorough_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_distinct_matches_numpy_even_when_keys_differ_only_in_low_bits(numbers):
    keys = np.array(numbers, np.uint64)
    expected = np.unique(keys, return_index=True, return_inverse=True)
    assert all(map(np.array_equal, distinct(keys), expected))


@thorough_settings
@given(st.lists(st.integers(0, 39)), st.integers(1, 50))
def test_coverage_mask_marks_positions_inside_windows(starts, width):
    expected = [
        any(start <= pos < start + width for start in starts) for pos in range(40)
    ]
    assert window_coverage_mask(40, np.array(starts, int), width).tolist() == expected


@thorough_settings
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_pack_unpack_round_trip(numbers):
    values = np.array(numbers, np.uint32)
    assert arrays.unpack_numbers(arrays.pack_numbers(values)).tolist() == numbers
    assert arrays.unpack_symbols(arrays.pack_symbols(values)).tolist() == numbers


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 300))), st.integers(1, 5))
def test_rebatching_preserves_rows_order_and_groups(rows, batch_size):
    keys = sorted(key for key, _ in rows)
    values = ["x" * size for _, size in rows]
    table = pa.table(
        {"key": pa.array(keys, pa.int64()), "text": pa.array(values, pa.string())}
    )
    sized_batches = [*rebatch_by_size(table.to_batches(batch_size), "text", 400)]
    grouped_batches = [
        *rebatch_by_group(table.to_batches(batch_size), "key", "text", 400)
    ]
    for batches in sized_batches, grouped_batches:
        assert pa.Table.from_batches(batches, table.schema) == table
    assert all(
        len("".join(batch["text"].to_pylist()[:-1])) < 400 for batch in sized_batches
    )
    assert sum(len(batch["key"].unique()) for batch in grouped_batches) == len(
        set(keys)
    )


def test_spanning_links_point_to_min_id_in_component():
    path = np.random.default_rng(0).permutation(200)
    links = spanning_links(np.append(path[:-1], 901), np.append(path[1:], 900))
    assert dict(zip(*links.to_pydict().values())) == {
        **dict.fromkeys(range(1, 200), 0),
        901: 900,
    }
