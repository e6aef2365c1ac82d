"""Byte-level deduplication tests against a brute-force map of each window to its first document."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlens.llm import queries
from basketlens.llm.kernels.arrays import concat_ranges
from basketlens.llm.kernels.bwt import (
    bounded_common_prefixes,
    suffix_array,
    encode_with_sentinel,
)
from basketlens.llm.kernels.minimizers import minimizer_runs
from basketlens.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_random_text,
    read_rows,
    sha256,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff", b"abab", b"a" * 9])
).map(b"".join)


def reference_suffix_dedup(ids, texts, width):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in zip(ids, texts)]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[pos : pos + width], doc_id)
    for doc_id, data in rows:
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + width]] < doc_id:
                removed_mask[pos : pos + width] = b"\1" * width
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduped_bytes


def assert_matches_reference(spark, texts, ids, width=50, **options):
    rows = remove_repeated_bytes(
        make_documents(spark, texts, ids), width, **options
    ).collect()
    actual = Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in rows
    )
    assert actual == Counter(reference_suffix_dedup(ids, texts, width))
    return {row.doc_id: row.n_removed for row in rows}


@settings(max_examples=200)
@given(repetitive_bytes, st.integers(1, 20))
def test_interval_expansion_computes_lcp_up_to_threshold(data, threshold):
    symbols = encode_with_sentinel(np.frombuffer(data, np.uint8))
    suffixes = suffix_array(symbols, threshold)
    prefixes = [data[pos : pos + threshold] for pos in suffixes]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert prefixes == sorted(prefixes)
    assert bounded_common_prefixes(symbols[suffixes - 1], threshold).tolist() == [
        0,
        *lcp_lengths,
    ]


@pytest.mark.parametrize("width", [1, 7, 13, 37, 50])
def test_equal_windows_have_equal_minimizers_at_any_offset(width):
    data = (make_random_text(3000, 0) + "x").encode() * 4
    is_valid_start = np.arange(len(data)) <= len(data) - width
    runs = minimizer_runs(np.frombuffer(data, np.uint8), is_valid_start, width)
    starts = concat_ranges(runs.starts, runs.sizes)
    keys = np.repeat(runs.keys, runs.sizes)
    windows = [data[pos : pos + width] for pos in starts]
    assert starts.tolist() == np.flatnonzero(is_valid_start).tolist()
    assert len(set(zip(windows, keys))) == len(set(windows))


@pytest.mark.parametrize(
    "routing", [{}, {"frequent": 2, "hot": 9}, {"hot": 1}], ids=["rare", "mixed", "hot"]
)
def test_removes_duplicates_only_from_later_documents_for_any_routing(spark, routing):
    exact_window = sha256("a")[:50]
    page = make_random_text(300, "page")
    long_text = make_random_text(20_000, "long")
    cases = {
        -7: f"<{exact_window}>",
        1: f"({exact_window})",
        2: exact_window[:49] + "!" + exact_window[1:],
        3: exact_window[:25],
        4: exact_window[25:],
        5: make_random_text(30, "twice") * 2,
        6: "é" + sha256("b")[:49],
        7: "ĩ" + sha256("b")[:49],
        8: "z" * 30_000,
        9: "z" * 50,
        10: long_text,
        2**63 - 1: replace_random_words(long_text, 700, 0),
        **{100 - n: replace_random_words(page, n, n) for n in range(20)},
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }
    ids = [*cases, 300, 300, None]
    texts = [*cases.values(), *[make_random_text(30, "row")] * 2, page]
    removed_counts = assert_matches_reference(
        spark, texts, ids, block_bytes=5000, **routing
    )
    assert [removed_counts[doc_id] for doc_id in range(1, 10)] == [
        50,
        0,
        0,
        0,
        0,
        0,
        50,
        0,
        50,
    ]
    assert removed_counts[-7] == removed_counts[300] == removed_counts[None] == 0


def test_short_windows_with_two_letter_alphabet(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)]
    assert_matches_reference(
        spark, texts, rng.sample(range(80), 80), 13, block_bytes=700, hot=40
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], [])


def test_query_matches_reference_on_sample_documents(spark, sample_dir):
    ids, texts = zip(*[(row["doc_id"], row["text"]) for row in read_rows(sample_dir)])
    rows = reference_suffix_dedup(ids, texts, 50)
    expected = [
        (*id_and_counts, len(spans), sha256(deduped_bytes))
        for *id_and_counts, spans, deduped_bytes in rows
    ]
    assert sorted(queries.suffix_dedup(spark, sample_dir).collect()) == sorted(expected)
