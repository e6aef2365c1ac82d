"""Clustering and regression models over scored lines, using only customer-level metrics.

All lines of a customer have the same features. Fitting one row per customer, weighted by ``lines``,
is therefore equivalent to fitting every line, at a fraction of the cost and without skew.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.geometry import nearest_centre
from basketlens.models import kmeans
from basketlens.models.bisecting import fit_bisecting
from basketlens.models.evaluation import mean_silhouette, regression_metrics
from basketlens.models.scaling import SCALED_METRIC_COLUMNS, scale_by_line_stddev
from basketlens.operators.joins import join_lookup
from basketlens.schema import METRICS

NUM_CLUSTERS = 4
MAX_ITERATIONS = 20
SPEND_PREDICTORS = ("recency", "frequency")


def aggregate_weighted_customers(scored_lines: DataFrame) -> DataFrame:
    """Aggregate scored lines to one row per customer, with their metrics and ``lines`` count."""
    return scored_lines.groupBy("customer_id", *METRICS).agg(
        F.count("*").alias("lines")
    )


def with_line_features(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's metrics to each line, as ``features`` and ``scaled_features``."""
    lookup = scale_by_line_stddev(customers).select(
        "customer_id", "lines", *METRICS, *SCALED_METRIC_COLUMNS
    )
    return join_lookup(lines, lookup, "customer_id").select(
        *lines.columns,
        F.array([F.col(metric).cast("double") for metric in METRICS]).alias("features"),
        F.array(*SCALED_METRIC_COLUMNS).alias("scaled_features"),
    )


def _to_weighted_points(scaled: DataFrame) -> kmeans.WeightedPoints:
    return kmeans.WeightedPoints(scaled, SCALED_METRIC_COLUMNS, weight="lines")


def cluster_kmeans(
    scaled: DataFrame, k: int = NUM_CLUSTERS, seed: int = kmeans.SEED
) -> DataFrame:
    """Add the k-means ``cluster`` to customers with metrics scaled by line-level stddev."""
    clusters = kmeans.fit_kmeans(
        _to_weighted_points(scaled), [k], seed, MAX_ITERATIONS
    )[k]
    cluster_expr = nearest_centre(SCALED_METRIC_COLUMNS, kmeans.get_centres(clusters))
    return scaled.withColumn("cluster", F.expr(cluster_expr))


def cluster_bisecting(
    scaled: DataFrame, k: int = NUM_CLUSTERS, seed: int = kmeans.SEED
) -> DataFrame:
    """Add a bisecting k-means ``cluster`` to customers with metrics scaled by line-level stddev."""
    return scaled.withColumn(
        "cluster", fit_bisecting(_to_weighted_points(scaled), k, seed, MAX_ITERATIONS)
    )


def compute_line_silhouette(clustered: DataFrame) -> float | None:
    """Compute the mean silhouette of clustered customers, weighted by line count."""
    return mean_silhouette(_to_weighted_points(clustered))


def fit_spend_regression(customers: DataFrame) -> DataFrame:
    """Fit a least-squares regression of monetary on recency and frequency, weighted by ``lines``.

    Returns one row with the intercept, coefficients and training metrics.
    """
    training = customers.selectExpr(
        "lines", *SPEND_PREDICTORS, "double(monetary) AS monetary"
    )
    coefs = [None] * (1 + len(SPEND_PREDICTORS))
    if not training.isEmpty():
        assembler = VectorAssembler(
            inputCols=list(SPEND_PREDICTORS), outputCol="features"
        )
        # The tolerance matters only for collinear predictors, which are solved iteratively.
        estimator = LinearRegression(labelCol="monetary", weightCol="lines", tol=1e-12)
        model = estimator.fit(assembler.transform(training))
        coefs = [model.intercept, *model.coefficients.toArray().tolist()]
    names = ["intercept", *[f"{name}_coefficient" for name in SPEND_PREDICTORS]]
    coef_cols = {name: F.lit(coef).cast("double") for name, coef in zip(names, coefs)}
    prediction = " + ".join(
        ["intercept", *[f"{x}_coefficient * {x}" for x in SPEND_PREDICTORS]]
    )
    return (
        regression_metrics(
            training.withColumns(coef_cols), "monetary", prediction, weight="lines"
        )
        .withColumns(coef_cols)
        .select(F.col("cases").alias("training_rows"), *names, "r2", "mse")
    )
