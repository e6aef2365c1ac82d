"""Clustering, regression and classification metrics for any DataFrame of predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.geometry import double_literal, squared_distance
from basketlens.models.kmeans import Cluster, WeightedPoints
from basketlens.operators.joins import attach_scalars


def silhouette(
    columns: Sequence[str], clusters: Sequence[Cluster], cluster_expr: str
) -> str:
    """Build SQL for a row's squared Euclidean silhouette. ``cluster_expr`` gives its cluster ID.

    The mean squared distance to a cluster's members is the squared distance to their mean plus
    their variance, which avoids pairwise distances. A point in a singleton cluster scores 0. The
    result is null if there are fewer than two non-empty clusters.
    """
    within, between = [], []
    for i, cluster in enumerate(clusters):
        if cluster.weight == 0:
            continue
        variance = double_literal(cluster.scatter / cluster.weight)
        mean_distance = f"({squared_distance(columns, cluster.mean)} + {variance})"
        between.append(f"if({cluster_expr} = {i}, NULL, {mean_distance})")
        if cluster.weight > 1:
            exclude_self_factor = double_literal(cluster.weight / (cluster.weight - 1))
            within.append(
                f"if({cluster_expr} = {i}, {mean_distance} * {exclude_self_factor}, NULL)"
            )
    if len(between) < 2:
        return "double(NULL)"
    a = f"coalesce({', '.join([*within, 'double(NULL)'])})"
    b = f"least({', '.join(between)})"
    return f"coalesce(try_divide({b} - {a}, greatest({a}, {b})), 0)"


def mean_silhouette(
    points: WeightedPoints, cluster_col: str = "cluster"
) -> float | None:
    """Compute the weighted mean silhouette. IDs in ``cluster_col`` must be consecutive from 0."""
    weight = f"({points.weight})"
    squared_norm = " + ".join(f"{name} * {name}" for name in points.columns)
    moments = points.rows.groupBy(cluster_col).agg(
        F.expr(f"sum({weight})"),
        F.expr(f"sum({weight} * ({squared_norm}))"),
        *[F.expr(f"sum({weight} * {name}) / sum({weight})") for name in points.columns],
    )
    # The sum of squared norms is the cluster's cost with the origin as its centre.
    origin = (0.0,) * len(points.columns)
    clusters = [
        Cluster(origin, size, tuple(mean), cost)
        for _, size, cost, *mean in sorted(moments.collect())
    ]
    score_expr = silhouette(points.columns, clusters, cluster_col)
    return points.rows.selectExpr(
        f"sum({weight} * {score_expr}) / sum({weight})"
    ).first()[0]


def regression_metrics(
    predictions: DataFrame, label: str, prediction: str, weight: str = "1"
) -> DataFrame:
    """Return one row with the count of ``cases``, ``r2`` (null for constant labels) and ``mse``."""
    samples = predictions.selectExpr(
        f"double({label}) AS label",
        f"{prediction} AS prediction",
        f"{weight} AS weight",
    )
    ss_res = "sum(weight * pow(label - prediction, 2))"
    ss_tot = "sum(weight * pow(label - mean, 2))"
    label_mean = samples.selectExpr("sum(weight * label) / sum(weight) AS mean")
    return attach_scalars(samples, label_mean).selectExpr(
        "coalesce(sum(weight), 0) AS cases",
        f"if(min(label) < max(label), 1 - {ss_res} / {ss_tot}, NULL) AS r2",
        f"{ss_res} / sum(weight) AS mse",
    )


def classification_metrics(
    predictions: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    weight: str = "1",
) -> DataFrame:
    """Compute precision, recall and F1 per label, plus overall ``accuracy`` and ``weighted_f1``.

    All metrics derive from the confusion matrix, so the windows only process one row per class.
    """
    confusion = predictions.groupBy(
        F.col(label).alias("actual"), F.col(prediction).alias("guess")
    ).agg(F.expr(f"sum({weight}) AS cases"))
    unpivot_expr = """stack(2,
        actual, cases, 0L, if(actual = guess, cases, 0L),
        guess, 0L, cases, 0L) AS (label, support, predicted, correct)"""
    class_metrics = (
        confusion.selectExpr(unpivot_expr)
        .groupBy("label")
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "correct")])
        .where("support > 0")
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0) AS precision",
            "correct / support AS recall",
            "2 * correct / (support + predicted) AS f1",
        )
    )
    all_classes = Window.partitionBy()
    total_support = F.sum("support").over(all_classes)
    return class_metrics.withColumns(
        {
            "accuracy": F.sum("correct").over(all_classes) / total_support,
            "weighted_f1": F.sum(F.col("f1") * F.col("support")).over(all_classes)
            / total_support,
        }
    )
