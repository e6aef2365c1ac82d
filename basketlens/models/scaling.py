"""Feature scaling for recency, frequency and monetary value: z-scores and uncentred scaling."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.geometry import Point, double_literal
from basketlens.operators.joins import attach_scalars
from basketlens.schema import METRICS

Z_SCORE_COLUMNS = tuple(f"z_{metric}" for metric in METRICS)
SCALED_METRIC_COLUMNS = tuple(f"scaled_{metric}" for metric in METRICS)

MEAN_COLUMNS = tuple(f"mean_{metric}" for metric in METRICS)
STDDEV_COLUMNS = tuple(f"deviation_{metric}" for metric in METRICS)


def _mean_stddev_exprs() -> list[Column]:
    """Build mean, then population stddev aggregates. Min and max detect constants exactly."""
    mean_exprs, stddev_exprs = [], []
    for metric, mean_col, stddev_col in zip(METRICS, MEAN_COLUMNS, STDDEV_COLUMNS):
        value = f"double({metric})"
        has_variance = f"min({value}) < max({value})"
        mean_exprs.append(
            F.expr(
                f"if({has_variance}, avg({value}), coalesce(min({value}), 0)) AS {mean_col}"
            )
        )
        stddev_exprs.append(
            F.expr(f"if({has_variance}, stddev_pop({value}), 1) AS {stddev_col}")
        )
    return mean_exprs + stddev_exprs


def _with_z_scores(
    df: DataFrame, means: Iterable[str], stddevs: Iterable[str]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"(double({metric}) - {mean}) / {stddev}")
            for name, metric, mean, stddev in zip(
                Z_SCORE_COLUMNS, METRICS, means, stddevs
            )
        }
    )


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler using the means and population standard deviations of customer metrics.

    A standard deviation of 0 is treated as 1, so a constant metric gives z-scores of 0.
    """

    means: Point
    deviations: Point

    @classmethod
    def fit(cls, customers: DataFrame) -> Standardizer:
        """Fit the scaler to the metrics of ``customers``, weighting each customer equally."""
        moments = customers.agg(*_mean_stddev_exprs()).first()
        return cls(tuple(moments[: len(METRICS)]), tuple(moments[len(METRICS) :]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``z_recency``, ``z_frequency`` and ``z_monetary``."""
        means = map(double_literal, self.means)
        stddevs = map(double_literal, self.deviations)
        return _with_z_scores(df, means, stddevs)

    def to_z_scores(self, point: Point) -> Point:
        """Convert a point from original units to z-scores."""
        return tuple(
            (x - mean) / std for x, mean, std in zip(point, self.means, self.deviations)
        )

    def to_units(self, point: Point) -> Point:
        """Convert a point from z-scores back to original units."""
        return tuple(
            z * std + mean for z, mean, std in zip(point, self.means, self.deviations)
        )


def compute_group_scaling_stats(customers: DataFrame, by: str) -> DataFrame:
    """Compute ``group_size`` and each metric's mean and standard deviation per group."""
    return customers.groupBy(by).agg(
        F.count("*").alias("group_size"), *_mean_stddev_exprs()
    )


def standardize_by_group(df: DataFrame) -> DataFrame:
    """Add z-scores to rows that have the columns from :func:`compute_group_scaling_stats`."""
    return _with_z_scores(df, MEAN_COLUMNS, STDDEV_COLUMNS)


def scale_by_line_stddev(customers: DataFrame) -> DataFrame:
    """Add ``scaled_<metric>``: the uncentred metric divided by its line-level sample stddev.

    All lines of a customer have the same metrics, so the standard deviation is computed over
    customers weighted by their ``lines``. A constant metric scales to 0.
    """
    mean_exprs = []
    stddev_exprs = []
    scaled_columns = {}
    for metric, mean_col, stddev_col, scaled_col in zip(
        METRICS, MEAN_COLUMNS, STDDEV_COLUMNS, SCALED_METRIC_COLUMNS
    ):
        value = f"double({metric})"
        variance = f"sum(lines * pow({value} - {mean_col}, 2)) / (sum(lines) - 1)"
        mean_exprs.append(f"sum(lines * {value}) / sum(lines) AS {mean_col}")
        stddev_exprs.append(
            f"if(min({value}) < max({value}), sqrt({variance}), NULL) AS {stddev_col}"
        )
        scaled_columns[scaled_col] = F.expr(f"coalesce({value} / {stddev_col}, 0)")
    with_means = attach_scalars(customers, customers.selectExpr(mean_exprs))
    with_stddevs = attach_scalars(customers, with_means.selectExpr(stddev_exprs))
    return with_stddevs.withColumns(scaled_columns).drop(*STDDEV_COLUMNS)
