"""Approximate nearest neighbour search by inner product, using sharded proximity graphs.

Vectors are hash-partitioned by id into shards of bounded size, which avoids skew even if a third of
all rows share one vector. Each shard has its own graph. Blocks of queries run against every shard,
and only the top results from each shard are shuffled for the final merge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketlens.llm.kernels.arrays import (
    Ragged,
    change_mask,
    sizes_to_offsets,
    concat_ranges,
)
from basketlens.llm.kernels.vamana import build_graph, search_graph
from basketlens.operators.joins import join_lookup
from basketlens.sizing import get_shuffle_partitions
from basketlens.sources.scratch import materialize, releasing_scratch

_INDEX_SCHEMA = (
    "dimensions int, shard long, node long, "
    "vec_ids array<long>, embedding array<double>, neighbours array<long>"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@releasing_scratch
def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
) -> DataFrame:
    """Index the valid ``vec_id`` and ``embedding`` rows, returning a DataFrame that can be saved.

    The index has one row per distinct vector in each shard, with its ids and graph neighbours.
    Candidate edges come from a beam search of width ``beam`` and are pruned to ``degree`` per node;
    an ``alpha`` above 1 relaxes the pruning.

    A row is skipped if its id is null, or if its vector is null, empty, zero or has a null or
    non-finite component. Duplicate rows are dropped. Other columns are ignored.
    """
    with_shard_ids = _assign_partitions(
        _filter_valid_vectors(vectors), "shard", shard_size
    )
    shards = with_shard_ids.repartition(
        get_shuffle_partitions(vectors.sparkSession), "dimensions", "shard"
    )
    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(
            lambda shard: _index_shard(shard, degree, beam, alpha), _INDEX_SCHEMA
        )
    )


@releasing_scratch
def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    block_size: int = 4096,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours by inner product, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties are broken by ascending id. If there are fewer than ``k`` candidates, all
    are returned. An empty index or query table gives empty output.

    Queries use the same columns and validation as the indexed table. A query is only compared with
    vectors of the same dimension. An id with several vectors is ranked by its highest score.
    """
    blocks = materialize(
        _assign_partitions(_filter_valid_vectors(queries), "block", block_size)
    )
    keys = ["dimensions", "shard", "block"]
    n_partitions = get_shuffle_partitions(index.sparkSession)
    shards = _replicate_per_partition(index, blocks, "block").repartition(
        n_partitions, *keys
    )
    shard_queries = _replicate_per_partition(blocks, index, "shard").repartition(
        n_partitions, *keys
    )
    candidates = (
        shards.groupBy(keys)
        .cogroup(shard_queries.groupBy(keys))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, max(beam, k + 1)),
            from_arrow_schema(_SEARCH_RESULT_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return materialize(valid.distinct().withColumn("dimensions", F.size("embedding")))


def _assign_partitions(
    vectors: DataFrame, partition_col: str, target_size: int
) -> DataFrame:
    """Assign vectors of equal dimension to partitions of about ``target_size`` rows by id hash."""
    counts = vectors.groupBy("dimensions").count()
    counts = materialize(
        counts.withColumn("parts", F.ceil(F.col("count") / target_size))
    )
    with_counts = join_lookup(vectors, counts, "dimensions", "count")
    return with_counts.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), "parts")
    ).drop("parts")


def _replicate_per_partition(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per partition of ``other_df`` with the same vector dimension."""
    max_ids = materialize(
        other_df.groupBy("dimensions").agg(F.max(partition_col).alias(partition_col))
    )
    return df.join(max_ids, "dimensions").withColumn(
        partition_col, F.expr(f"explode(sequence(0L, {partition_col}))")
    )


def _embedding_matrix(table: pa.Table) -> np.ndarray:
    return Ragged.of_lists(table["embedding"]).values.reshape(len(table), -1)


def _index_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    # Identical vectors share one node. A fixed seed keeps the node order stable across retries.
    vectors, row_to_vector = np.unique(
        _embedding_matrix(shard), axis=0, return_inverse=True
    )
    n_nodes, dimensions = vectors.shape
    order = np.random.default_rng(0).permutation(n_nodes)
    vectors = vectors[order]
    row_to_node = np.argsort(order)[row_to_vector]
    ids = shard["vec_id"].to_numpy()
    ids = ids[np.lexsort([ids, row_to_node])]
    graph = build_graph(vectors, degree, beam, alpha)[:-1].astype(np.int64)
    list_columns = {
        "vec_ids": Ragged(ids, sizes_to_offsets(np.bincount(row_to_node))),
        "embedding": Ragged(vectors.ravel(), dimensions * np.arange(n_nodes + 1)),
        "neighbours": Ragged(
            graph[graph < n_nodes], sizes_to_offsets((graph < n_nodes).sum(axis=1))
        ),
    }
    return pa.table(
        {
            "dimensions": shard["dimensions"][:n_nodes],
            "shard": shard["shard"][:n_nodes],
            "node": np.arange(n_nodes),
            **{name: values.to_lists() for name, values in list_columns.items()},
        }
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    vectors = _embedding_matrix(shard)
    queries = _embedding_matrix(block)
    edges = Ragged.of_lists(shard["neighbours"])
    ids = Ragged.of_lists(shard["vec_ids"])
    graph = np.full((len(shard) + 1, edges.sizes.max()), len(shard), np.int32)
    graph[edges.owners(), concat_ranges(0, edges.sizes)] = edges.values
    nodes = search_graph(graph, vectors, queries, beam)

    # Sum in component order so that identical vectors get identical scores in every shard.
    scores = np.zeros(nodes.shape)
    for query_component, vector_component in zip(
        queries.T, np.ascontiguousarray(vectors.T)
    ):
        scores += query_component[:, None] * vector_component[nodes]
    cutoffs = np.sort(scores, axis=1)[:, -min(k + 1, nodes.shape[1])]
    query_idx, beam_idx = np.nonzero(~(scores < cutoffs[:, None]))
    id_counts = np.minimum(ids.sizes[nodes[query_idx, beam_idx]], k + 1)
    query_ids = np.repeat(block["vec_id"].to_numpy()[query_idx], id_counts)
    vec_ids = ids.values[
        concat_ranges(ids.offsets[nodes[query_idx, beam_idx]], id_counts)
    ]
    scores = np.repeat(scores[query_idx, beam_idx], id_counts)

    order = np.lexsort([-scores, vec_ids, query_ids])
    order = order[
        change_mask(query_ids[order], vec_ids[order])
        & (query_ids[order] != vec_ids[order])
    ]
    order = order[np.lexsort([-scores[order], query_ids[order]])]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_SEARCH_RESULT_SCHEMA
    )
