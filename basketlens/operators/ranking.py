"""Exact distributed ranking that avoids shuffling a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import group_columns
from basketlens.operators.joins import attach_aggregates
from basketlens.sizing import fits_broadcast
from basketlens.sources.scratch import materialize


def with_positions(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's zero-based sorted ``position`` within its group, and ``group_size``.

    If a ``weight`` column is given, each row counts that many times. Group columns must not be null.

    Rows are range-partitioned evenly, so a large group spans many partitions. A row's position is
    its position within its partition plus the group's row count in earlier partitions. The
    partitions are materialized because their bounds are sampled and must not be recomputed.
    """
    sort_keys = [*group_by, *order_by]
    partition_keys = [*group_by, "_slice"]
    partitioned_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = materialize(
        partitioned_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes_df = partitioned_df.groupBy(partition_keys).agg(
        F.sum(weight or F.lit(1)).alias("_size"), F.min("_serial").alias("_first")
    )
    group_window = Window.partitionBy(*group_by)
    offsets_df = sizes_df.select(
        *partition_keys,
        "_first",
        (F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    if weight is None:
        # Materializing reveals the offsets' size, so a small table is broadcast to avoid a shuffle.
        offsets_df = (
            offsets_df if fits_broadcast(offsets_df) else materialize(offsets_df)
        )
        local_position = F.expr("_serial - _first")
    else:
        local_position = F.sum(weight).over(
            Window.partitionBy(partition_keys).orderBy("_serial")
        ) - F.col(weight)
    position = (F.col("_offset") + local_position).alias("position")
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, position, "group_size"
    )


def with_tiles(
    df: DataFrame,
    output_cols: Mapping[str, str],
    tiebreaker: str,
    num_tiles: int,
    by: str | None = None,
) -> DataFrame:
    """Add an ascending ``ntile(num_tiles)`` for each key of ``output_cols``, under its mapped name.

    ``tiebreaker`` must be unique within a group, and ranked values must not be null. All columns
    share one distributed sort, used only to find the first row of each tile. Every row is then
    compared with those boundaries, so the result is a plain projection of ``df``.
    """
    boundaries_df = _compute_tile_boundaries(
        df, list(output_cols), tiebreaker, num_tiles, by
    )
    tile_exprs = []
    for column, output_col in output_cols.items():
        terms = ["1"]
        for tile in range(2, num_tiles + 1):
            value_col, tie_col = _boundary_column_names(column, tile)
            reaches_boundary = f"{column} > {value_col} OR ({column} = {value_col} AND {tiebreaker} >= {tie_col})"
            terms.append(f"if({reaches_boundary}, 1, 0)")
        tile_exprs.append(f"{' + '.join(terms)} AS {output_col}")
    return attach_aggregates(df, boundaries_df, by).selectExpr(*df.columns, *tile_exprs)


def _boundary_column_names(column: str, tile: int) -> tuple[str, str]:
    return f"_{column}_value_{tile}", f"_{column}_tie_{tile}"


def _compute_tile_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    tiebreaker: str,
    num_tiles: int,
    by: str | None,
) -> DataFrame:
    """Return the value and tiebreaker of each tile's first row per group; null for empty tiles."""
    group_cols = group_columns(by)
    ranked_df = with_positions(
        df.unpivot([*group_cols, tiebreaker], columns, "_column", "_value"),
        order_by=["_value", tiebreaker],
        group_by=[*group_cols, "_column"],
    )
    # Tile sizes differ by at most one, and the larger tiles come first.
    start_positions = {
        tile: f"{tile - 1} * (group_size DIV {num_tiles}) + least({tile - 1}, group_size % {num_tiles})"
        for tile in range(1, num_tiles + 1)
    }
    agg_exprs = ["max(group_size) AS group_size"]
    for column, tile in product(columns, range(2, num_tiles + 1)):
        is_tile_start = f"_column = '{column}' AND position = {start_positions[tile]}"
        for source_col, name in zip(
            ("_value", tiebreaker), _boundary_column_names(column, tile)
        ):
            agg_exprs.append(f"max(if({is_tile_start}, {source_col}, NULL)) AS {name}")
    tile_starts_df = ranked_df.where(
        f"position IN ({', '.join(start_positions.values())})"
    )
    return tile_starts_df.groupBy(group_cols).agg(*map(F.expr, agg_exprs))


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, by: str | None = None
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a one-based ``position``.

    In both cases each task keeps only its local top rows before the shuffle.
    """
    if by is None:
        df = df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(
        Window.partitionBy(group_columns(by)).orderBy(*order_by)
    )
    return df.withColumn("position", row_number).where(F.col("position") <= limit)
