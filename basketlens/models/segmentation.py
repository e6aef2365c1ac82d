"""Named customer segments, defined by centroids over the standardized reporting metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.geometry import Point, nearest_centre
from basketlens.models import kmeans
from basketlens.models.evaluation import silhouette
from basketlens.models.scaling import (
    STDDEV_COLUMNS,
    MEAN_COLUMNS,
    Z_SCORE_COLUMNS,
    Standardizer,
)
from basketlens.schema import METRICS
from basketlens.sources.tables import create_literal_table

# The four segments and their colours in charts and exports.
SEGMENT_COLORS = {
    "High Value": "red",
    "Loyal Customers": "blue",
    "Potential Loyalists": "green",
    "At Risk": "orange",
}

# Fixed (recency, frequency, monetary) centroids that keep segments comparable between runs.
STANDARD_CENTROIDS = {
    "High Value": (10, 200, 2000),
    "Loyal Customers": (30, 60, 600),
    "Potential Loyalists": (90, 15, 150),
    "At Risk": (300, 10, 100),
}

# Applied in order: each name goes to the unnamed cluster with the highest mean of the metric.
SEGMENT_NAMING_RULES = (
    ("High Value", "monetary"),
    ("At Risk", "recency"),
    ("Loyal Customers", "frequency"),
    ("Potential Loyalists", "frequency"),
)

# Inclusive upper bound for each metric in a request; the lower bound is 0.
REQUEST_LIMITS = {"recency": 365, "frequency": 8000, "monetary": 80000}

CENTROID_COLUMNS = tuple(f"centre_{metric}" for metric in METRICS)


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


@dataclass(frozen=True)
class SegmentModel:
    """A scaler fitted on the training customers, with each cluster's name and z-score centroid."""

    scaler: Standardizer
    names: tuple[str, ...]
    centres: tuple[Point, ...]

    @classmethod
    def given(
        cls, customers: DataFrame, centroids: Mapping[str, Point] = STANDARD_CENTROIDS
    ) -> SegmentModel:
        """Build a model from fixed ``centroids`` in original units, fitting only the scaler."""
        scaler = Standardizer.fit(customers)
        return cls(
            scaler, tuple(centroids), tuple(map(scaler.to_z_scores, centroids.values()))
        )

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        names: Sequence[str] | None = None,
        seed: int = kmeans.SEED,
    ) -> SegmentModel:
        """Fit four segments with k-means on all customers and name them by their mean metrics.

        If ``names`` is given, fit one segment per name instead, in descending order of spend.
        """
        scaler = Standardizer.fit(customers)
        k = len(names or SEGMENT_NAMING_RULES)
        clusters = kmeans.fit_kmeans(
            _to_standardized_points(scaler, customers), [k], seed
        )[k]
        names = names or name_clusters([cluster.mean for cluster in clusters])
        return cls(
            scaler, tuple(names[: len(clusters)]), tuple(kmeans.get_centres(clusters))
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> SegmentModel:
        """Load a model serialized by :meth:`to_table`."""
        row = model_df.first()
        scaler = Standardizer(
            itemgetter(*MEAN_COLUMNS)(row), itemgetter(*STDDEV_COLUMNS)(row)
        )
        return cls(scaler, tuple(row["names"]), tuple(map(tuple, row["centres"])))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        scaling_stats = dict(
            zip(
                MEAN_COLUMNS + STDDEV_COLUMNS,
                self.scaler.means + self.scaler.deviations,
            )
        )
        return create_literal_table(
            spark,
            [{**scaling_stats, "names": self.names, "centres": self.centres}],
            f"{_double_columns_ddl(*scaling_stats)}, names array<string>, centres array<array<double>>",
        )

    def segments(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` with its name, colour and centroid in original units."""
        records = [
            {
                "cluster": cluster_id,
                "segment": name,
                "segment_color": SEGMENT_COLORS.get(name),
                **_unscale_centroid(self.scaler, centroid),
            }
            for cluster_id, (name, centroid) in enumerate(zip(self.names, self.centres))
        ]
        schema = f"cluster int, segment string, segment_color string, {_double_columns_ddl(*CENTROID_COLUMNS)}"
        return create_literal_table(spark, records, schema)

    def assign(self, df: DataFrame, where: str = "true") -> DataFrame:
        """Add the :meth:`segments` columns of the nearest centroid; null unless ``where`` holds."""
        nearest_cluster = F.expr(
            f"if({where}, {nearest_centre(Z_SCORE_COLUMNS, self.centres)}, NULL)"
        )
        segments = self.segments(df.sparkSession)
        return (
            self.scaler.transform(df)
            .withColumn("cluster", nearest_cluster)
            .join(F.broadcast(segments), "cluster", "left")
            .select(*df.columns, *segments.columns)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``status`` (ok, incomplete, out_of_range) and assign a segment to valid requests."""
        return self.assign(
            requests.withColumn("status", request_status()), where="status = 'ok'"
        )


def request_status() -> Column:
    """Return ``incomplete`` if any metric is null or NaN, otherwise ``ok`` or ``out_of_range``."""
    has_missing_metric = " OR ".join(
        f"{metric} IS NULL OR isnan({metric})" for metric in METRICS
    )
    range_checks = [
        f"{metric} BETWEEN 0 AND {limit}" for metric, limit in REQUEST_LIMITS.items()
    ]
    return (
        F.when(F.expr(has_missing_metric), "incomplete")
        .when(F.expr(" AND ".join(range_checks)), "ok")
        .otherwise("out_of_range")
    )


def name_clusters(means: Sequence[Point]) -> list[str]:
    """Return segment names for up to four clusters, based on their mean metrics."""
    names: dict[int, str] = {}
    for name, metric in SEGMENT_NAMING_RULES[: len(means)]:
        metric_index = METRICS.index(metric)
        candidates = {
            i: mean[metric_index] for i, mean in enumerate(means) if i not in names
        }
        names[max(candidates, key=candidates.get)] = name
    return [names[cluster_id] for cluster_id in range(len(means))]


def name_group_clusters(profiles: DataFrame, by: str) -> DataFrame:
    """Name each group's clusters from ``mean_<metric>`` columns, as :func:`name_clusters` does."""
    named_df = profiles.withColumn("segment", F.lit(None).cast("string"))
    for name, metric in SEGMENT_NAMING_RULES:
        sort_keys = F.asc_nulls_first("segment"), F.desc(f"mean_{metric}"), "cluster"
        is_top_ranked = (
            F.row_number().over(Window.partitionBy(by).orderBy(*sort_keys)) == 1
        )
        named_df = named_df.withColumn(
            "segment", F.coalesce("segment", F.when(is_top_ranked, name))
        )
    return named_df


def _to_standardized_points(
    scaler: Standardizer, customers: DataFrame
) -> kmeans.WeightedPoints:
    return kmeans.WeightedPoints(scaler.transform(customers), Z_SCORE_COLUMNS)


def _unscale_centroid(scaler: Standardizer, centroid: Point) -> dict[str, float]:
    return dict(zip(CENTROID_COLUMNS, scaler.to_units(centroid)))


def _build_cluster_records(
    scaler: Standardizer, clusters: Sequence[kmeans.Cluster]
) -> list[dict]:
    return [
        {
            "cluster": cluster_id,
            "customers": cluster.weight,
            **_unscale_centroid(scaler, cluster.centre),
            "cost": cluster.cost,
        }
        for cluster_id, cluster in enumerate(clusters)
    ]


_CLUSTER_SCHEMA = (
    f"cluster int, customers bigint, {_double_columns_ddl(*CENTROID_COLUMNS, 'cost')}"
)


def refine_segment_centroids(customers: DataFrame, model: SegmentModel) -> DataFrame:
    """Refine the model's centroids on ``customers`` and return them with cluster size and cost."""
    clusters = kmeans.refine_centroids(
        _to_standardized_points(model.scaler, customers), model.centres
    )
    records = _build_cluster_records(model.scaler, clusters)
    clusters_df = create_literal_table(customers.sparkSession, records, _CLUSTER_SCHEMA)
    return clusters_df.withColumn("cost", F.round("cost", 6))


def compute_segment_silhouettes(customers: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the mean silhouette score of each non-empty segment and of ``all`` customers."""
    points = _to_standardized_points(model.scaler, customers)
    (clusters,) = kmeans.compute_cluster_stats(points, [model.centres])
    segment_totals = (
        model.assign(points.rows)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.expr(f"sum({silhouette(Z_SCORE_COLUMNS, clusters, 'cluster')}) AS total"),
        )
    )
    grand_total = segment_totals.selectExpr(
        "'all'", "coalesce(sum(customers), 0)", "sum(total)"
    )
    return segment_totals.union(grand_total).selectExpr(
        "segment", "customers", "total / customers AS silhouette"
    )


def sweep_segment_counts(
    customers: DataFrame, k_values: Sequence[int] = range(2, 9), seed: int = kmeans.SEED
) -> DataFrame:
    """Return the clusters, costs and mean silhouette for each of ``k_values`` the data supports.

    All fits share their passes over the customers, and one more pass computes all silhouettes.
    """
    scaler = Standardizer.fit(customers)
    points = _to_standardized_points(scaler, customers)
    fits = {
        k: fit
        for k, fit in kmeans.fit_kmeans(points, k_values, seed).items()
        if len(fit) == k
    }
    records = []
    if fits:
        assignments = {
            f"cluster_{k}": F.expr(
                nearest_centre(Z_SCORE_COLUMNS, kmeans.get_centres(fit))
            )
            for k, fit in fits.items()
        }
        score_exprs = [
            f"avg({silhouette(Z_SCORE_COLUMNS, fit, f'cluster_{k}')})"
            for k, fit in fits.items()
        ]
        silhouettes = (
            points.rows.withColumns(assignments).selectExpr(score_exprs).first()
        )
        records = [
            {"k": k, **record, "silhouette": score}
            for (k, fit), score in zip(fits.items(), silhouettes)
            for record in _build_cluster_records(scaler, fit)
        ]
    schema = f"k int, {_CLUSTER_SCHEMA}, silhouette double"
    return create_literal_table(customers.sparkSession, records, schema)
