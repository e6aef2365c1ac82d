"""Tests for spot signatures and their similarity, using sets of word tuples as the reference."""

import random
import re
from collections import Counter
from itertools import islice

import numpy as np
import pytest

from basketlens.llm import queries
from basketlens.llm.fingerprints import (
    ANCHORS,
    SpotRule,
    fingerprint,
    group_by_fingerprint,
    fingerprint_similarity,
)
from basketlens.llm.kernels.spots import length_partitions
from basketlens.llm.linking import by_tile, deduplicate_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    replace_random_words,
    make_random_text,
    read_rows,
)
from tests.support import collect_multiset


def make_anchored_text(num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(ANCHORS) if rng.random() < 0.3 else word
        for word in make_random_text(num_words, seed).split()
    )


def chains(text, length=2, distance=1):
    lowered = (text or "").lower()
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", lowered) or re.findall(
        "[!-\x7f]+", lowered
    )
    starts = [pos for pos, word in enumerate(words) if word in ANCHORS]
    uncovered = set(range(len(words))) - {
        pos + offset for pos in starts for offset in range(25)
    }
    if len(starts) < 8:
        starts = range(len(words))
    elif len(uncovered) > len(words) / 4:
        starts += uncovered
    signatures = set()
    for pos in {0, *starts} if words else ():
        content_words = (
            words[i] for i in range(pos + 1, len(words)) if words[i] not in ANCHORS
        )
        signatures.add(
            (
                words[pos],
                *islice(content_words, distance - 1, length * distance, distance),
            )
        )
    return signatures


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(("length", "distance", "floor"), [(2, 1, 0.01), (3, 2, 0.45)])
def test_similarity_matches_jaccard_of_chains(spark, length, distance, floor):
    text = make_anchored_text(300, 0)
    long_text = make_anchored_text(30_000, 1)
    pairs = [(text, replace_random_words(text, n, n)) for n in range(0, 100, 9)]
    pairs += [(text, text[:end]) for end in (5, 200, 900, 1400)]
    pairs += [(long_text, replace_random_words(long_text, 500, 0)), ("?! *", "?!")]
    pairs += [
        (make_random_text(50, 2), replace_random_words(make_random_text(50, 2), 2, 0))
    ]
    pairs += [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    docs = make_documents(spark, [a for a, _ in pairs], other=[b for _, b in pairs])
    rule = SpotRule(ANCHORS, length, distance)
    left = fingerprint("text", rule)
    right = fingerprint("other", rule)
    scored_df = docs.select("doc_id", left, fingerprint_similarity(left, right, floor))
    for doc_id, fingerprint_bytes, similarity in scored_df.collect():
        chain_sets = [chains(text, length, distance) for text in pairs[doc_id]]
        assert len(fingerprint_bytes) == 8 * len(chain_sets[0])
        assert similarity == (
            jaccard(*chain_sets) if jaccard(*chain_sets) >= floor else 0
        )


def test_fingerprint_is_robust_to_boilerplate_without_anchors(spark):
    text = make_anchored_text(300, 0)
    menu = "Home | News | Sport | Login | " * 10
    docs = make_documents(
        spark, [menu + text.upper() + "!", make_anchored_text(300, 1)], other=[text] * 2
    )
    scored_df = docs.select(
        "doc_id", fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    )
    similarities = dict(scored_df.collect())
    assert similarities[0] > 0.95 and similarities[1] == 0


def test_unanchored_text_stays_similar_when_half_is_replaced_with_anchored_text(spark):
    docs = make_documents(
        spark,
        [make_random_text(200, 0)],
        other=[f"{make_random_text(100, 0)} {make_anchored_text(100, 1)}"],
    )
    assert (
        docs.select(
            fingerprint_similarity(fingerprint("text"), fingerprint("other"))
        ).first()[0]
        > 0.3
    )


@pytest.mark.parametrize("threshold", [0.01, 0.44, 0.8, 1.0])
def test_sizes_that_can_reach_threshold_are_in_same_or_adjacent_partitions(threshold):
    sizes = np.arange(1, 600)
    partitions = length_partitions(sizes, threshold)
    can_match = (
        np.minimum.outer(sizes, sizes)
        >= threshold * np.maximum.outer(sizes, sizes) - 1e-9
    )
    assert np.abs(np.subtract.outer(partitions, partitions))[can_match].max() <= 1


@pytest.mark.usefixtures("cluster_like")
def test_groups_match_brute_force(spark):
    page = make_anchored_text(200, 0)
    texts = [replace_random_words(page, n % 14, n) for n in range(70)]
    texts += [page[:end] for end in range(20, 1300, 90)]
    texts += [*[make_anchored_text(40, 1)] * 40, *EDGE_CASE_TEXTS * 2, page, page, page]
    ids = [*random.Random(0).sample(range(500), len(texts) - 3), 700, 700, None]
    actual = group_by_fingerprint(make_documents(spark, texts, ids), tile_side=9)
    assert collect_multiset(actual) == Counter(
        brute_force_components(ids, [*map(chains, texts)])
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    ids, chain_sets = zip(
        *[(row["doc_id"], chains(row["text"])) for row in read_rows(sample_dir)]
    )
    actual = queries.fingerprint_groups(spark, sample_dir)
    assert collect_multiset(actual) == Counter(brute_force_components(ids, chain_sets))


def test_empty_input_returns_no_rows(spark):
    assert group_by_fingerprint(make_documents(spark, [])).collect() == []
    assert make_documents(spark, []).select(fingerprint("text")).collect() == []


@pytest.mark.usefixtures("cluster_like")
def test_documents_without_candidates_are_excluded_from_comparison_shuffles(
    spark, monkeypatch
):
    doc_ids_per_call = []

    def spy_by_tile(tiles, payloads):
        doc_ids_per_call.append({row.doc_id for row in payloads.collect()})
        return by_tile(tiles, payloads)

    monkeypatch.setattr("basketlens.llm.fingerprints.by_tile", spy_by_tile)
    texts = [
        replace_random_words(make_anchored_text(200, 0), 2, 0),
        *(make_anchored_text(200, seed) for seed in range(30)),
    ]
    actual = group_by_fingerprint(make_documents(spark, texts))
    assert collect_multiset(actual) == Counter(
        brute_force_components(range(31), [*map(chains, texts)])
    )
    assert doc_ids_per_call == [{0, 1}, {0, 1}]


def test_deduplicates_tiles_with_identical_members(spark):
    members = {1: [1, 2], 2: [2, 1], 3: [1, 2, 3]}
    rows = [
        (tile, doc_id, doc_id, True, True)
        for tile, doc_ids in members.items()
        for doc_id in doc_ids
    ]
    tiles = spark.createDataFrame(
        rows, ["tile", "doc_id", "component_id", "is_left", "is_right"]
    )
    assert collect_multiset(deduplicate_tiles(tiles)) == Counter(
        row for row in rows if row[0] != 2
    )
