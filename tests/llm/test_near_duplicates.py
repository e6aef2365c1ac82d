"""Tests for near-duplicate grouping, checked against a brute-force comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from basketlens.llm import linking
from basketlens.llm.components import connected_components
from basketlens.llm.kernels import hyperminhash
from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.sets import tile_pairs
from basketlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tests.support import collect_multiset, make_df


def shingles(text, width):
    words = tuple(word.lower() for word in split_words(text))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_sketch_pairs(num_pairs, num_shared, num_unique):
    """Return sketches and sizes for random set pairs with the given shared and unique counts."""
    hashes = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + 2 * num_unique), dtype="u8"
    )
    size = num_shared + num_unique
    offsets = (num_shared + num_unique) * np.arange(num_pairs + 1)
    sides = [
        Ragged(side.ravel(), offsets) for side in (hashes[:, :size], hashes[:, -size:])
    ]
    return *map(hyperminhash.sketch, sides), *np.full((2, num_pairs), size)


@pytest.mark.parametrize("own", [1, 4, 30, 200])
def test_pairs_at_threshold_share_a_band_and_pass_similarity_prefilter(own):
    left, right, *sizes = make_sketch_pairs(1000, 8 * own, own)
    width = hyperminhash.band_width(0.8)
    bands = [hyperminhash.band_keys(side, width) for side in (left, right)]
    assert (bands[0] == bands[1]).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(left, right, *sizes, 0.8).all()
    assert hyperminhash.estimate_jaccard(left, right, *sizes)[
        0
    ].mean() == pytest.approx(0.8, 0.01)


def test_disjoint_sets_share_no_band_and_collisions_match_estimate():
    left, right, *sizes = make_sketch_pairs(4000, 0, 600)
    collisions = ((left == right) & (left > 0)).sum(axis=1).mean()
    assert hyperminhash.expected_collisions(*sizes)[0] == pytest.approx(
        collisions, 0.25
    )
    assert not hyperminhash.may_reach_threshold(
        *make_sketch_pairs(200, 300, 150), 0.8
    ).any()
    singleton_bands = [
        hyperminhash.band_keys(side, 6) for side in make_sketch_pairs(200, 0, 1)[:2]
    ]
    assert not (singleton_bands[0] == singleton_bands[1]).any()


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    page = make_random_text(40 * width, "page")
    long_text = make_random_text(40_000, "long")
    chain_words = make_random_text(260, "chain").split()
    boundary_words = make_random_text(width + 4, "edge").split()
    texts = [
        *[replace_random_words(page, 1 + n % 7, n) for n in range(90)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 160, 8)],
        *[" ".join(boundary_words[:end]) for end in (width + 4, width + 3, width + 2)],
        *["Yes", "yes\n", "É", "é", "a b", "A\tB", "b a"],
        *[make_random_text(60, n) for n in range(20)],
        *[make_random_text(30, "copy")] * 60,
        long_text,
        replace_random_words(long_text, 100, 0),
        *EDGE_CASE_TEXTS * 2,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    ids, texts = [*ids, 700, 700, 701, 701, None], [
        *texts,
        page,
        page,
        page,
        make_random_text(60, 3),
        page,
    ]
    actual = find_near_duplicates(make_documents(spark, texts, ids), width, tile_side=7)
    assert collect_multiset(actual) == Counter(
        brute_force_components(ids, [shingles(t, width) for t in texts])
    )


def test_tiles_cover_each_unresolved_pair_once_with_bounded_size(spark):
    components = [0] * 300 + [300] * 9 + [*range(309, 330)]
    unresolved_df = make_df(
        spark, bucket=[1] * 330, doc_id=range(330), component_id=components
    )
    resolved_df = make_df(
        spark, bucket=[2] * 300, doc_id=range(300), component_id=[0] * 300
    )
    tiles = (
        linking._unresolved_pair_tiles(unresolved_df.union(resolved_df), 10)
        .toArrow()
        .sort_by("tile")
    )
    (batch,), ids = tiles.combine_chunks().to_batches(), tiles["doc_id"].to_numpy()
    pairs = [
        sorted(pair)
        for left, right in tile_pairs(batch)
        for pair in zip(ids[left], ids[right])
    ]
    unresolved_pairs = [
        [a, b] for a, b in combinations(range(330), 2) if components[a] != components[b]
    ]
    assert sorted(pairs) == unresolved_pairs
    assert max(Counter(tiles["tile"].to_pylist()).values()) < 45


def test_long_shuffled_path_forms_one_component(spark):
    path = random.Random(0).sample(range(150), 150)
    edges = make_df(spark, a=[*path[:-1], 500, 502, None], b=[*path[1:], 501, 502, 3])
    expected = {**dict.fromkeys(range(1, 150), 0), 501: 500}
    assert dict(connected_components(edges).collect()) == expected


def test_deduplication_keeps_one_full_row_per_group(spark):
    page = make_random_text(200, 0)
    docs = make_documents(
        spark,
        [replace_random_words(page, 1, 0), page, page, "", "", page],
        [5, 2, 2, 7, 8, None],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, page), (7, ""), (8, ""), (None, page)]
    assert collect_multiset(deduplicated.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
