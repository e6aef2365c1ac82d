"""Count, mean, sample standard deviation, min, max and quartiles of numeric columns.

The columns may come from several tables. If a table has a ``lines`` column, it is used as each
row's frequency weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from basketlens.functions.columns import quoted
from basketlens.operators.joins import join_lookup
from basketlens.operators.percentiles import grouped_percentiles
from basketlens.sources.scratch import materialize

QUARTILES = {"p25": 25, "p50": 50, "p75": 75}
_STATISTIC_COLUMNS = ("n", "mean", "std", "minimum", *QUARTILES, "maximum")


def summary_statistics(*tables: DataFrame) -> DataFrame:
    """Return one row of summary statistics per numeric column, with exact quartiles.

    A single pass reduces all columns to value counts, from which every statistic is computed.
    The broadcast tables have only one row per column.
    """
    names, counts = _value_counts(tables, [])
    columns = counts.sparkSession.range(1, numPartitions=1).select(
        _explode_column_names(names)
    )
    moments = _compute_moments(
        counts.join(F.broadcast(_compute_means(counts, ["place"])), "place"), ["place"]
    )
    quartiles = grouped_percentiles(counts, "place", QUARTILES)
    return _join_statistics(columns, F.broadcast(moments), F.broadcast(quartiles), [])


def grouped_statistics(groups: DataFrame, *tables: DataFrame) -> DataFrame:
    """Compute :func:`summary_statistics` for each row of ``groups``.

    The columns of ``groups`` are the grouping keys and must be present in every table.
    """
    by = groups.columns
    keys = [*groups.columns, "place"]
    names, counts = _value_counts(tables, by)
    moments = _compute_moments(
        join_lookup(counts, materialize(_compute_means(counts, keys)), keys, "size"),
        keys,
    )
    quartiles = grouped_percentiles(counts, keys, QUARTILES)
    return _join_statistics(
        groups.select(*by, _explode_column_names(names)), moments, quartiles, by
    )


def _value_counts(
    tables: Sequence[DataFrame], by: list[str]
) -> tuple[list[str], DataFrame]:
    """Return the numeric column names and their value counts by column index (``place``)."""
    names, unpivoted_tables = [], []
    for table in tables:
        value_exprs = _numeric_column_exprs(table.drop(*by))
        stack_args = ", ".join(
            f"{index}, {sql}"
            for index, sql in enumerate(value_exprs.values(), len(names))
        )
        weight = "lines" if "lines" in table.columns else "1L AS lines"
        stack_expr = f"stack({len(value_exprs)}, {stack_args}) AS (place, value)"
        unpivoted_tables.append(table.selectExpr(*by, stack_expr, weight))
        names += value_exprs
    return names, materialize(
        reduce(DataFrame.union, unpivoted_tables)
        .where("value IS NOT NULL")
        .groupBy(*by, "place", "value")
        .agg(F.sum("lines").alias("lines"))
    )


def _explode_column_names(names: list[str]) -> Column:
    return F.posexplode(F.lit(names)).alias("place", "column_name")


def _join_statistics(
    columns: DataFrame, moments: DataFrame, quartiles: DataFrame, by: list[str]
) -> DataFrame:
    return (
        columns.join(moments, [*by, "place"], "left")
        .join(quartiles, [*by, "place"], "left")
        .withColumn("n", F.coalesce("lines", F.lit(0)))
        .select(*by, "column_name", *_STATISTIC_COLUMNS)
    )


def approx_summary_statistics(
    df: DataFrame, *weighted_tables: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute :func:`summary_statistics` with approximate quartiles, without shuffling ``df``.

    Statistics for ``weighted_tables``, which already have counts in ``lines``, are exact.
    """
    probabilities = ", ".join(f"{percent / 100}D" for percent in QUARTILES.values())
    summaries = []
    for name, value in _numeric_column_exprs(df).items():
        quartiles_sql = (
            f"percentile_approx({value}, array({probabilities}), {int(1 / rank_error)})"
        )
        stat_exprs = {
            "n": f"count({value})",
            "mean": f"avg({value})",
            "std": f"stddev_samp({value})",
            "minimum": f"min({value})",
            **{
                quartile: f"{quartiles_sql}[{index}]"
                for index, quartile in enumerate(QUARTILES)
            },
            "maximum": f"max({value})",
        }
        columns = [
            F.expr(f"{sql} AS {stat_name}") for stat_name, sql in stat_exprs.items()
        ]
        summaries.append(F.struct(F.lit(name).alias("column_name"), *columns))
    approx_stats = df.agg(F.array(summaries).alias("summaries")).select(
        F.inline("summaries")
    )
    return (
        approx_stats.unionByName(summary_statistics(*weighted_tables))
        if weighted_tables
        else approx_stats
    )


def _numeric_column_exprs(df: DataFrame) -> dict[str, str]:
    """Map each numeric column to SQL that casts it to double and replaces NaN with null."""
    return {
        field.name: f"nanvl(double({quoted(field.name)}), NULL)"
        for field in df.drop("lines").schema
        if isinstance(field.dataType, NumericType)
    }


def _compute_means(counts: DataFrame, keys: list[str]) -> DataFrame:
    mean = F.expr("sum(value * lines) / sum(lines) AS mean")
    return counts.groupBy(keys).agg(mean, F.count("*").alias("size"))


def _compute_moments(counts_with_mean: DataFrame, keys: list[str]) -> DataFrame:
    sum_squared_deviations = (
        "if(min(value) = max(value), 0, sum(lines * pow(value - mean, 2)))"
    )
    return counts_with_mean.groupBy(keys).agg(
        F.max("mean").alias("mean"),
        F.expr(f"sqrt(try_divide({sum_squared_deviations}, sum(lines) - 1)) AS std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
