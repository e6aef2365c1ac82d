"""Tests for graph-based nearest neighbour search, compared with brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import queries
from basketlens.llm.kernels.vamana import build_graph, search_graph
from basketlens.llm.neighbours import build_index, search_index
from tests.llm.corpora import read_rows
from tests.support import make_df


def table(spark, rows):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float64()))
    return make_df(
        spark, vec_id=ids, embedding=vectors, shard=ids, block=ids, dimensions=ids
    )


def brute_force_neighbours(rows, query_ids, k):
    neighbours = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        ranked = sorted(
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return sum(
        (row.query_id, row.vec_id, row.score) in ground_truth for row in actual
    ) / len(expected)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "unequal lengths"])
def test_approximate_search_has_high_recall_within_shard(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 64))
    if shape == "clusters":
        vectors += 6 * rng.normal(size=(60, 64))[rng.integers(60, size=3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    actual = search_graph(
        build_graph(vectors, 32, 64, 1.2), vectors, vectors[-100:], 64
    )
    expected = np.argsort(vectors[-100:] @ vectors.T)[:, -20:]
    assert np.mean([*map(np.isin, expected, actual)]) >= 0.95


def test_pruning_keeps_one_edge_per_direction():
    angles = np.random.default_rng(0).permutation(200) / 200
    graph = build_graph(np.column_stack([np.cos(angles), np.sin(angles)]), 4, 16, 1.0)
    angle_deltas = angles[graph[199, :-1][graph[199, :-1] < 200]] - angles[199]
    assert sorted(np.sign(angle_deltas)) == [-1, 1]


@pytest.mark.usefixtures("cluster_like")
def test_merges_shard_results_and_avoids_skew_from_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 12)).astype(float)
    vectors[::3] = 4
    rows = [*enumerate(vectors.tolist())]
    index = build_index(table(spark, rows), shard_size=150)
    shard_sizes = (
        index.selectExpr("shard", "size(vec_ids) AS n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert (
        sum(n for _, n in shard_sizes) == 900 and max(n for _, n in shard_sizes) < 200
    )
    actual = search_index(index, table(spark, rows[::25]), block_size=10)
    assert sorted(actual.collect()) == brute_force_neighbours(
        rows, range(0, 900, 25), 20
    )


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (-1, [1, 2]),
        (2, [1, 2]),
        (3, [-3e38, 0]),
        (4, [1e-40, 0]),
        (5, [1, 2, 3]),
    ]
    valid_rows.append((6, [2, 1]))
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, -math.inf],
    ]
    df = table(
        spark, [*valid_rows * 2, *enumerate(invalid_vectors, 10), (None, [5, 5])]
    )
    actual = search_index(build_index(df), df)
    assert sorted(actual.collect()) == brute_force_neighbours(
        valid_rows, range(-1, 7), 20
    )


def test_empty_index_returns_no_rows(spark):
    assert (
        search_index(
            build_index(table(spark, [])), table(spark, [(1, [1.0])])
        ).collect()
        == []
    )


def test_query_recall_on_sample_embeddings(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    expected = brute_force_neighbours(
        rows, {vec_id for vec_id, _ in rows if vec_id % 20 == 0}, 20
    )
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.99
