"""Substring deduplication tests against a brute-force count of every word window."""

import random
from collections import Counter
from itertools import groupby

import pytest

from basketlens.llm import substring_dedup
from basketlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_random_text,
    split_words,
)


def reference_substring_dedup(ids, texts, window):
    tokenized = [tuple(split_words(text)) for text in texts]
    starts_by_doc = [range(len(words) - window + 1) for words in tokenized]
    counts = Counter(
        words[pos : pos + window]
        for words, starts in zip(tokenized, starts_by_doc)
        for pos in starts
    )
    for doc_id, words, starts in zip(ids, tokenized, starts_by_doc):
        duplicate_starts = [
            pos for pos in starts if counts[words[pos : pos + window]] > 1
        ]
        removed = {pos + offset for pos in duplicate_starts for offset in range(window)}
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        ).decode()
        yield doc_id, len(words), len(removed), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), deduped_text


def assert_matches_reference(spark, texts, ids=None, window=35, **options):
    rows = remove_repeated_passages(
        make_documents(spark, texts, ids), window, **options
    ).collect()
    actual = Counter((*row[:3], tuple(map(tuple, row.spans)), row.text) for row in rows)
    assert actual == Counter(
        reference_substring_dedup(ids or range(len(texts)), texts, window)
    )
    return {row.doc_id: row.n_removed for row in rows}


def test_removes_all_copies_of_passages_at_least_one_window_long(spark):
    exact_window = make_random_text(35, "a")
    too_short = make_random_text(34, "b")
    long_text = make_random_text(60_000, "c")
    halves = make_random_text(17, "d"), make_random_text(18, "e")
    texts = [
        f"{make_random_text(5, 0)} {exact_window} {make_random_text(5, 1)}",
        exact_window.replace(" ", "\t\n "),
        exact_window.upper(),
        f"{too_short} one {too_short} two",
        f"{make_random_text(50, 'f')} again {make_random_text(50, 'f')}",
        *halves,
        " ".join(halves),
        "echo " * 35,
        "la " * 36,
        long_text,
        replace_random_words(long_text, 900, 0),
        *EDGE_CASE_TEXTS,
        *[make_random_text(40, "g")] * 2,
        *[make_random_text(40, "h")] * 2,
    ]
    ids = [*range(len(texts) - 4), 99, 99, None, None]
    removed_counts = assert_matches_reference(spark, texts, ids, block_bytes=600)
    assert [removed_counts[doc_id] for doc_id in range(10)] == [
        35,
        35,
        0,
        0,
        100,
        0,
        0,
        0,
        0,
        36,
    ]
    assert removed_counts[99] == removed_counts[None] == 40


@pytest.mark.parametrize(("window", "first_window"), [(1, 9), (11, 3)])
def test_two_word_vocabulary_with_duplicates_at_every_level(
    spark, window, first_window
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(50))) for _ in range(60)] + [
        "once"
    ]
    assert_matches_reference(
        spark, texts, window=window, first_window=first_window, block_bytes=500
    )


def test_window_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    levels = []
    original_count_level = substring_dedup._count_level

    def count_level_spy(*args):
        levels.append(args[2])
        return original_count_level(*args)

    monkeypatch.setattr(substring_dedup, "_count_level", count_level_spy)
    assert_matches_reference(spark, [make_random_text(80, seed) for seed in range(4)])
    assert levels == [[9]]


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [])
