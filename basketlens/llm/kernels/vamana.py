"""Vamana proximity graph construction and beam search over the vectors of one shard.

The graph follows Subramanya et al., "DiskANN" (2019). Nodes are inserted in batches of increasing
size so that NumPy can vectorize across searches. The graph is built on the inverted points
``x / |x|^2``, whose Euclidean neighbours are the ones needed for maximum inner product search
(Zhou et al., "Möbius transformation for fast inner product search on graph", 2019).

A graph is stored as a matrix with one row of neighbour ids per node. An id equal to the node count
is the sentinel for a missing neighbour and has its own row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from basketlens.llm.kernels.arrays import concat_ranges

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_ENTRY_NODES = 32
# Gather vectors in chunks of this many components so that they fit in the CPU cache.
_CACHED_COMPONENTS = 1 << 15
_MIN_NORM = 1e-6
_EMPTY_SENTINEL = np.iinfo(np.int64).max

# Maps paired query ids and node ids to the distance between each query and node.
Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph over distinct, non-zero vectors, which must be in random order.

    Pruning limits a node to ``degree`` edges, and it may exceed that by 50% before being pruned
    again. An extra edge from each node to the next guarantees that every node is reachable.
    """
    n_nodes = len(vectors)
    capacity = degree + degree // 2
    directions, norms = _directions_and_norms(vectors)
    points = np.pad(directions / np.maximum(norms, _MIN_NORM), ((0, 1), (0, 0)))
    sq_norms = np.einsum("ij,ij->i", points, points)
    graph = np.full((n_nodes + 1, capacity), n_nodes, np.int32)
    n_inserted = 1
    while n_inserted < n_nodes:
        nodes = np.arange(
            n_inserted, min(n_nodes, n_inserted + min(n_inserted, _SEARCH_BATCH_SIZE))
        )

        def distance(query_ids, node_ids, targets=points[nodes]):
            return sq_norms[node_ids] - 2 * _dot_products(
                targets, query_ids, points, node_ids
            )

        _, expanded = _beam_search(
            graph, _entries(norms[:n_inserted]), distance, len(nodes), beam_width
        )
        neighbours = _robust_prune(points, nodes, expanded, degree, alpha)
        graph[nodes, :degree] = neighbours
        _add_reverse_edges(graph, points, nodes, neighbours, alpha)
        n_inserted += len(nodes)
    return np.column_stack(
        [graph, np.append(np.roll(np.arange(n_nodes, dtype=np.int32), -1), n_nodes)]
    )


def search_graph(
    graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's approximate top ``beam_width`` nodes by inner product (all if fewer)."""
    directions, norms = _directions_and_norms(vectors)
    points = directions * norms
    entry_nodes = _entries(norms)
    results = []
    queries, _ = _directions_and_norms(queries)
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        batch = queries[start : start + _SEARCH_BATCH_SIZE]

        def distance(query_ids, node_ids, targets=batch):
            return -_dot_products(targets, query_ids, points, node_ids)

        results.append(
            _beam_search(
                graph, entry_nodes, distance, len(batch), min(beam_width, len(vectors))
            )[0]
        )
    return np.vstack(results)


def _directions_and_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and norms relative to the largest. Safe for any finite components."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / scales
    lengths = np.linalg.norm(scaled, axis=1, keepdims=True)
    norms = lengths * (scales / scales.max())
    return (scaled / lengths).astype(np.float32), (norms / norms.max()).astype(
        np.float32
    )


def _entries(norms: np.ndarray) -> np.ndarray:
    """Select entry nodes: the first inserted, which have long edges, and the largest by norm."""
    earliest = np.arange(min(len(norms), _ENTRY_NODES))
    return np.union1d(earliest, np.argsort(-norms[:, 0], kind="stable")[:_ENTRY_NODES])


def _dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), np.float32)
    chunk_size = max(_CACHED_COMPONENTS // left.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = left.take(left_idx[chunk], axis=0), right.take(right_idx[chunk], axis=0)
        np.einsum("ij,ij->i", *pairs, out=products[chunk])
    return products


def _beam_search(
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    distance: Distance,
    n_queries: int,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded nodes until its whole beam has been expanded.

    Returns the ``beam_width`` nearest nodes and all expanded nodes. Each beam item is a packed
    int64 that sorts by distance and stores the node id, with the expanded flag in the lowest bit.
    """
    n_nodes = len(graph) - 1
    rows = np.arange(n_queries)
    visited = np.zeros((n_queries, n_nodes + 1), bool)
    visited[:, n_nodes] = True

    def visit_nodes(nodes):
        flat_idx = (nodes + rows[:, None] * (n_nodes + 1)).ravel()
        positions = np.flatnonzero(~visited.take(flat_idx))
        new_nodes = nodes.take(positions)
        visited.ravel()[flat_idx.take(positions)] = True
        bits = (
            distance(positions // nodes.shape[1], new_nodes)
            .view(np.int32)
            .astype(np.int64)
        )
        packed = np.full(nodes.size, _EMPTY_SENTINEL)
        packed[positions] = (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | new_nodes << 1
        return packed.reshape(nodes.shape)

    def unpack_node(item):
        return np.minimum(item >> 1 & 0x7FFFFFFF, n_nodes)

    beam = np.full((n_queries, beam_width), _EMPTY_SENTINEL)
    candidates = [visit_nodes(np.tile(entry_nodes, (n_queries, 1)))]
    expanded = []
    while True:
        beam = np.sort(np.hstack([beam, *candidates]), axis=1)[:, :beam_width]
        if (beam & 1).all():
            return unpack_node(beam), np.column_stack(expanded)
        candidates = []
        for _ in range(_EXPANSIONS_PER_STEP):
            next_idx = (beam & 1).argmin(axis=1)
            item = beam[rows, next_idx]
            beam[rows, next_idx] = item | 1
            expanded.append(np.where(item & 1, n_nodes, unpack_node(item)))
            candidates.append(visit_nodes(graph.take(expanded[-1], axis=0)))


def _robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each node's candidates.

    Candidates are taken nearest first, skipping any that is closer to a selected neighbour than to
    the node. Remaining slots go to candidates with no selected neighbour ``alpha`` times closer.
    """
    n_nodes = len(points) - 1
    rows = np.arange(len(nodes))
    offsets = points[candidates] - points[nodes][:, None]
    products = offsets @ offsets.transpose(0, 2, 1)
    sq_dists = np.einsum("ijj->ij", products)
    pending_dists = np.where(candidates < n_nodes, sq_dists, np.inf)
    min_neighbour_dists = np.full(pending_dists.shape, np.inf, np.float32)
    neighbours = np.full((len(nodes), degree), n_nodes, np.int32)
    counts = np.zeros(len(nodes), np.int64)
    for factor in 1, alpha**2:
        while True:
            eligible = np.where(
                factor * min_neighbour_dists > pending_dists, pending_dists, np.inf
            )
            nearest = eligible.argmin(axis=1)
            active = np.flatnonzero(
                np.isfinite(eligible[rows, nearest]) & (counts < degree)
            )
            if not len(active):
                break
            selected = nearest[active]
            neighbours[active, counts[active]] = candidates[active, selected]
            counts[active] += 1
            pending_dists[active, selected] = np.inf
            new_dists = (
                sq_dists[active]
                + sq_dists[active, selected][:, None]
                - 2 * products[active, selected]
            )
            min_neighbour_dists[active] = np.minimum(
                min_neighbour_dists[active], new_dists
            )
    return neighbours


def _add_reverse_edges(
    graph: np.ndarray,
    points: np.ndarray,
    nodes: np.ndarray,
    neighbours: np.ndarray,
    alpha: float,
) -> None:
    n_nodes = len(graph) - 1
    capacity = graph.shape[1]
    degree = neighbours.shape[1]
    order = np.argsort(neighbours, axis=None, kind="stable")[
        : np.count_nonzero(neighbours < n_nodes)
    ]
    targets, counts = np.unique(neighbours.ravel()[order], return_counts=True)
    new_edges = np.full((len(targets), counts.max()), n_nodes, np.int32)
    new_edges[np.repeat(np.arange(len(targets)), counts), concat_ranges(0, counts)] = (
        nodes[order // degree]
    )
    edges = np.sort(np.hstack([graph[targets], new_edges]), axis=1)
    graph[targets] = edges[:, :capacity]
    overflow_rows = np.flatnonzero(edges[:, capacity] < n_nodes)
    for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
        batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
        pruned = _robust_prune(points, targets[batch], edges[batch], degree, alpha)
        graph[targets[batch]] = np.pad(
            pruned, ((0, 0), (0, capacity - degree)), constant_values=n_nodes
        )
