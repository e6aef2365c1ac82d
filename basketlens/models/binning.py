"""Quantile binning of features for decision tree models.

A *cell* is the group of rows that fall in the same bin for every feature. No tree can split such
rows, so trees train on cells and their row counts. The number of cells is bounded by the number of
bin combinations, regardless of the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.geometry import double_literal
from basketlens.models.blocks import BLOCK_ROWS
from basketlens.operators.ranking import with_positions
from basketlens.sources.scratch import materialize, scratch_scope

BINS = 32

# Maps each feature to its ascending, inclusive upper bin edges. The last bin has no upper edge.
Edges = Mapping[str, Sequence[float]]


@scratch_scope()
def quantile_edges(rows: DataFrame, features: Sequence[str]) -> Edges:
    """Compute bin edges from exact quantiles. Low-cardinality features get one bin per value."""
    exploded = F.posexplode(F.array([F.col(name).cast("double") for name in features]))
    unpivoted = rows.select(exploded.alias("feature", "value"))
    counts = materialize(unpivoted.groupBy("feature", "value").count())
    low_cardinality = [
        i for i, n in counts.groupBy("feature").count().collect() if n <= BINS
    ]
    is_edge = (
        f"position * {BINS} DIV group_size < (position + count) * {BINS} DIV group_size"
    )
    edge_rows = (
        with_positions(counts, ["value"], ["feature"], weight="count")
        .where("position + count < group_size")
        .where(F.col("feature").isin(low_cardinality) | F.expr(is_edge))
        .collect()
    )
    return {
        name: sorted(row.value for row in edge_rows if row.feature == i)
        for i, name in enumerate(features)
    }


def label_by_cell(edges: Edges, classify: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Predict each row's label. ``classify`` takes bins of shape (features, distinct cells)."""
    bin_edges = [np.array(x, float) for x in edges.values()]
    grid_shape = [BINS] * len(edges)

    def to_cell_ids(columns):
        values = [column.to_numpy(zero_copy_only=False) for column in columns]
        return np.ravel_multi_index(
            [*map(np.searchsorted, bin_edges, values)], grid_shape
        )

    def classify_cells(cell_ids):
        unique_ids, inverse = np.unique(np.concatenate(cell_ids), return_inverse=True)
        bins = np.array(np.unravel_index(unique_ids, grid_shape), np.uint8)
        return pa.array(classify(bins)[inverse], pa.int32())

    def predict(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        buffer = []
        for columns in batches:
            buffer.append(to_cell_ids(columns if len(bin_edges) > 1 else [columns]))
            if sum(map(len, buffer)) >= BLOCK_ROWS:
                yield classify_cells(buffer)
                buffer = []
        if buffer:
            yield classify_cells(buffer)

    features = [F.col(name).cast("double") for name in edges]
    return F.arrow_udf(predict, "int")(*features)


def count_cells(rows: DataFrame, edges: Edges, label: str) -> DataFrame:
    """Count rows per cell and ``label`` as ``lines``, and materialize the result."""
    binned = _values_to_bins(rows.select(*edges, label), edges)
    return materialize(binned.groupBy(binned.columns).agg(F.count("*").alias("lines")))


def bins_to_values(cells: DataFrame, edges: Edges) -> DataFrame:
    """Replace each bin index with its upper edge, which trees treat like any value in the bin."""
    value_exprs = {}
    for name, bin_edges in edges.items():
        edges_sql = ", ".join([*map(double_literal, bin_edges), "double('NaN')"])
        value_exprs[name] = F.expr(f"array({edges_sql})[{name}]")
    return cells.withColumns(value_exprs)


def _values_to_bins(rows: DataFrame, edges: Edges) -> DataFrame:
    """Replace each feature with its zero-based bin index. Missing values go in the last bin.

    Uses binary search, as one comparison per edge would be too much code for the JVM to compile.
    """
    bin_cols = {name: f"_{name}_bin" for name in edges}
    binned = rows.withColumns(dict.fromkeys(bin_cols.values(), F.lit(0)))
    for bit in reversed(range(max(map(len, edges.values())).bit_length())):
        updates = {}
        for name, bin_col in bin_cols.items():
            edges_sql = ", ".join([*map(double_literal, edges[name]), "double(NULL)"])
            edge = f"get(array({edges_sql}), {bin_col} | {2**bit - 1})"
            is_above = f"coalesce(double({name}), double('NaN')) > {edge}"
            updates[bin_col] = F.expr(f"{bin_col} | if({is_above}, {2**bit}, 0)")
        binned = binned.withColumns(updates)
    return binned.select(
        [F.col(bin_cols.get(name, name)).alias(name) for name in rows.columns]
    )
