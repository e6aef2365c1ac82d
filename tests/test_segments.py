"""Test fitted segments against reference k-means and pairwise silhouette implementations."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from basketlens.models import kmeans
from basketlens.models.scaling import Z_SCORE_COLUMNS, Standardizer
from basketlens.models.segmentation import (
    CENTROID_COLUMNS,
    SEGMENT_COLORS,
    STANDARD_CENTROIDS,
    SegmentModel,
    sweep_segment_counts,
    compute_segment_silhouettes,
)
from basketlens.operators.segment_reports import (
    RECOMMENDATIONS,
    build_segment_recommendations,
)
from basketlens.plans import customers_sql, feeds_sql, segments
from basketlens.schema import METRICS
from tests.support import (
    assert_matches_sql,
    cluster_quality,
    make_df,
    best_kmeans_cost,
    pairwise_silhouettes,
    reference_kmeans,
    run_sql,
    squared_distances,
    z_scores,
)

SEGMENT_CENTRES = {
    "High Value": (10, 200, 9000),
    "Loyal Customers": (30, 100, 3000),
    "Potential Loyalists": (60, 20, 500),
    "At Risk": (300, 5, 100),
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def customers(data_dir):
    return run_sql(
        f"{customers_sql.REPORTING_RFM} ORDER BY customer_id", data_dir
    ).to_pandas()


def make_customers_df(spark, points):
    return make_df(
        spark, **dict(zip(METRICS, np.array(points, float).reshape(-1, 3).T))
    )


def test_fit_labels_separated_clusters_regardless_of_partitioning(spark):
    noise = np.random.default_rng(0).uniform(0.95, 1.05, (200, 3))
    df = make_customers_df(
        spark, np.repeat(list(SEGMENT_CENTRES.values()), 50, axis=0) * noise
    )
    model = SegmentModel.fit(df)
    assert [row.segment for row in model.assign(df).collect()] == list(
        np.repeat(list(SEGMENT_CENTRES), 50)
    )
    assert np.allclose(SegmentModel.fit(df.repartition(7)).centres, model.centres)
    assert SegmentModel.from_table(model.to_table(spark)) == model


@pytest.mark.parametrize(
    ("points", "names"),
    [
        ([], set()),
        ([(3, 3, 0.1)] * 7, {"High Value"}),
        ([(3, 3, 0.1)] * 7 + [(9, 3, 0.05)] * 3, {"High Value", "At Risk"}),
        # The outlier compresses the other three customers into a single grid cell.
        ([(1, 1, 1e9), (1, 1, 1), (1, 1, 2), (1, 1, 3)], set(SEGMENT_CENTRES)),
    ],
)
def test_segment_count_is_capped_by_distinct_points(spark, points, names):
    df = make_customers_df(spark, points)
    assert {row.segment for row in SegmentModel.fit(df).assign(df).collect()} == names


def test_custom_names_are_assigned_by_descending_spend(spark):
    df = make_customers_df(spark, [(1, 1, 10), (1, 1, 900), (1, 1, 12)])
    model = SegmentModel.fit(df, names=["Large", "Small"])
    assert [row.segment for row in model.assign(df).collect()] == [
        "Small",
        "Large",
        "Small",
    ]


def test_constant_metric_has_zero_z_scores(spark):
    df = make_customers_df(spark, [(n, 5, 0.1) for n in range(49)]).repartition(5)
    scores = (
        Standardizer.fit(df).transform(df).toPandas()[list(Z_SCORE_COLUMNS)].to_numpy()
    )
    assert not scores[:, 1:].any()
    assert (scores[:, 0].mean(), scores[:, 0].std()) == pytest.approx((0, 1))


def test_single_segment_has_null_silhouette_and_only_reactivate_recommendation(spark):
    df = make_customers_df(spark, [(300, 10, 100), (302, 12, 102)])
    model = SegmentModel.given(df)
    silhouettes = compute_segment_silhouettes(df, model).collect()
    assert sorted(silhouettes) == [("At Risk", 2, None), ("all", 2, None)]
    recommendations = build_segment_recommendations(model.assign(df)).collect()
    assert [row.kind for row in recommendations] == ["reactivate"]


def test_silhouettes_match_pairwise_reference(spark, data_dir, customers):
    points = z_scores(customers)
    centroids = z_scores(customers, list(STANDARD_CENTROIDS.values()))
    labels = np.array(list(STANDARD_CENTROIDS))[
        squared_distances(points, centroids).argmin(axis=1)
    ]
    scores = pd.Series(pairwise_silhouettes(points, labels))
    actual = (
        segments.segment_silhouette(spark, data_dir).toPandas().set_index("segment")
    )
    assert dict(actual.customers) == {
        **scores.groupby(labels).size(),
        "all": len(scores),
    }
    expected = {**scores.groupby(labels).mean(), "all": scores.mean()}
    assert dict(actual.silhouette) == pytest.approx(expected)


def test_refined_centroids_match_reference_kmeans(spark, data_dir, customers):
    points = z_scores(customers)
    labels, centroids = reference_kmeans(
        points, z_scores(customers, list(STANDARD_CENTROIDS.values()))
    )
    actual = (
        segments.refined_segment_centres(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
    )
    costs = np.bincount(labels, squared_distances(points, centroids).min(axis=1), 4)
    assert list(actual.customers) == list(np.bincount(labels, minlength=4))
    assert np.allclose(
        z_scores(customers, actual[list(CENTROID_COLUMNS)]), centroids, atol=1e-9
    )
    assert list(actual.cost) == pytest.approx(costs, abs=1e-6)


def test_empty_cluster_keeps_centroid_and_ties_go_to_lowest_index(spark):
    points = kmeans.WeightedPoints(make_df(spark, x=[0.0, 1.0, 2.0]), ["x"])
    clusters = kmeans.refine_centroids(points, [(0.0,), (2.0,), (50.0,)])
    assert [(c.centre, c.weight) for c in clusters] == [
        ((0.5,), 2),
        ((2.0,), 1),
        ((50.0,), 0),
    ]


def test_sweep_converges_to_low_cost_for_every_k(spark, data_dir, customers):
    points = z_scores(customers)
    actual = (
        segments.segment_count_sweep(spark, data_dir)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert list(actual.k.unique()) == list(range(2, 9))
    for k, clusters in actual.groupby("k"):
        centroids = z_scores(customers, clusters[list(CENTROID_COLUMNS)])
        distances = squared_distances(points, centroids)
        labels = distances.argmin(axis=1)
        assert (
            list(clusters.cluster) == list(range(k))
            and clusters.centre_monetary.is_monotonic_decreasing
        )
        assert list(clusters.customers) == list(np.bincount(labels))
        assert list(clusters.cost) == pytest.approx(
            np.bincount(labels, distances.min(axis=1)), abs=1e-9
        )
        assert np.allclose(
            [points[labels == n].mean(axis=0) for n in range(k)], centroids, atol=1e-3
        )
        assert np.allclose(
            clusters.silhouette, pairwise_silhouettes(points, labels).mean()
        )
        assert clusters.cost.sum() <= 1.2 * best_kmeans_cost(points, k)


def test_sweep_stops_at_distinct_point_count(spark):
    df = make_customers_df(spark, [(1, 1, 1), (2, 1, 7), (9, 4, 2)] * 5)
    assert {row.k for row in sweep_segment_counts(df).collect()} == {2, 3}


def test_kmeans_converges_from_coarse_grid_on_many_dispersed_points(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 3)) + 4 * np.eye(3)[rng.integers(3, size=6000)]
    clusters = kmeans.fit_kmeans(
        kmeans.WeightedPoints(make_customers_df(spark, points), METRICS), [3]
    )[3]
    labels = squared_distances(points, kmeans.get_centres(clusters)).argmin(axis=1)
    nearest_centroid_ratio, cost = cluster_quality(points, labels)
    assert nearest_centroid_ratio == 1 and cost <= 1.001 * best_kmeans_cost(
        points, 3, starts=5
    )


def test_kmeans_cost_is_no_higher_than_mllib(spark, customers):
    points_df = make_customers_df(spark, z_scores(customers))
    features_df = VectorAssembler(
        inputCols=list(METRICS), outputCol="features"
    ).transform(points_df)
    mllib_cost = KMeans(k=4, seed=42, maxIter=300).fit(features_df).summary.trainingCost
    clusters = kmeans.fit_kmeans(kmeans.WeightedPoints(points_df, METRICS), [4])[4]
    assert sum(cluster.cost for cluster in clusters) <= mllib_cost + 1e-9


def test_exports_segmented_customers_to_csv(spark, data_dir, customers):
    exported_df = segments.segment_and_export_customers(spark, data_dir)
    for part_file in (Path(urlparse(uri).path) for uri in exported_df.inputFiles()):
        header = "index,CustomerID,Recency,Frequency,Monetary,Segment,SegmentColor\n"
        assert part_file.read_text().startswith(header)
    actual = exported_df.toPandas().sort_values("row_index", ignore_index=True)
    assert list(actual.row_index) == list(customers.index)
    pd.testing.assert_frame_equal(actual[list(customers)], customers)
    assert set(zip(actual.segment, actual.segment_color)) == set(SEGMENT_COLORS.items())

    nearest_centroid_ratio, cost = cluster_quality(z_scores(customers), actual.segment)
    assert nearest_centroid_ratio == 1 and cost <= 1.1 * best_kmeans_cost(
        z_scores(customers), 4
    )
    means = actual.groupby("segment")[list(METRICS)].mean()
    assert means.monetary.idxmax() == "High Value"
    assert means.drop("High Value").recency.idxmax() == "At Risk"
    assert means.frequency["Loyal Customers"] >= means.frequency["Potential Loyalists"]


def test_report_summarizes_members_of_each_segment(spark, data_dir, customers):
    report = segments.fitted_segment_report(spark, data_dir).toPandas()
    centroids = z_scores(customers, report[list(CENTROID_COLUMNS)])
    labels = squared_distances(z_scores(customers), centroids).argmin(axis=1)
    assert set(report.segment) == set(SEGMENT_COLORS)
    for row in report.itertuples():
        members = customers[labels == row.Index]
        means = [row.mean_recency, row.mean_frequency, row.mean_monetary]
        assert (row.customers, row.share) == (
            len(members),
            len(members) / len(customers),
        )
        assert np.allclose(means, members[list(METRICS)].mean(), atol=0.0051, rtol=0)
        assert f"${row.mean_monetary:,.2f} on average" in row.description
        kinds = [
            "active" if row.mean_recency < customers.recency.mean() else "reactivate"
        ]
        kinds += ["vip"] if row.mean_monetary > customers.monetary.mean() else []
        assert list(row.advice) == [RECOMMENDATIONS[kind] for kind in kinds]


def test_scatter_plot_bins_all_customers_by_nearest_centroid(
    spark, data_dir, customers
):
    actual = segments.fitted_segment_scatter(spark, data_dir).toPandas()
    centroids = actual.groupby("segment")[list(CENTROID_COLUMNS)].first()
    labels = squared_distances(
        z_scores(customers), z_scores(customers, centroids)
    ).argmin(axis=1)
    cells = [
        [int(value).bit_length() for value in customers[metric]] for metric in METRICS
    ]
    expected = customers.groupby([centroids.index[labels], *cells])[list(METRICS)]
    actual = actual.sort_values(list(actual.columns[:4]))
    expected_sizes = [(*cell, size) for cell, size in expected.size().items()]
    assert list(actual.iloc[:, :5].itertuples(index=False)) == expected_sizes
    assert np.allclose(
        actual[[f"mean_{metric}" for metric in METRICS]], expected.mean()
    )
    assert set(zip(actual.segment, actual.segment_color)) == set(SEGMENT_COLORS.items())


def test_requests_are_assigned_to_nearest_saved_centroid(spark, data_dir, customers):
    predictions_df = segments.predict_request_segments(spark, data_dir)
    status_sql = f"SELECT request_id, status FROM ({feeds_sql.STREAM_REQUEST_SEGMENTS})"
    assert_matches_sql(
        predictions_df.select("request_id", "status"), status_sql, data_dir
    )
    actual = predictions_df.toPandas()
    accepted = actual[actual.status == "ok"]
    rejected = actual[actual.status != "ok"]
    assert rejected[["segment", *CENTROID_COLUMNS]].isna().all(axis=None)
    centroids = (
        accepted[["segment", *CENTROID_COLUMNS]].drop_duplicates().set_index("segment")
    )
    points = z_scores(customers, accepted[list(METRICS)])
    distances = squared_distances(points, z_scores(customers, centroids))
    assert centroids.index.is_unique and list(
        centroids.index[distances.argmin(axis=1)]
    ) == list(accepted.segment)


def assert_converged_per_group(assignments, group_by):
    for _, group in assignments.groupby(group_by):
        k = min(4, len(group[list(METRICS)].drop_duplicates()))
        mean_spend = group.groupby("cluster").monetary.mean().round(9)
        assert set(group.k) == {k} and list(mean_spend.index) == list(range(k))
        assert mean_spend.is_monotonic_decreasing
        assert cluster_quality(z_scores(group), group.cluster)[0] == 1
