"""Test features, clustering, regression and classifiers against NumPy and MLlib on all lines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import ClusteringEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs import modelling
from basketlens.jobs.scoring import score_lines
from basketlens.models import classifiers, line_models
from basketlens.models.binning import count_cells, quantile_edges
from basketlens.models.classifiers import (
    CLASSIFIERS,
    FEATURES,
    fit_boosted_trees,
    fit_forest,
)
from basketlens.models.evaluation import classification_metrics
from basketlens.models.scaling import scale_by_line_stddev
from basketlens.operators.sampling import sample_scored_lines
from basketlens.plans import feeds_sql, inputs, lines_sql, models
from basketlens.schema import METRICS
from tests.support import (
    Line,
    assert_matches_sql,
    collect_multiset,
    cluster_quality,
    make_df,
    best_kmeans_cost,
    make_invoice_lines_df,
    run_sql,
)

CASES_SQL = (
    f"SELECT {', '.join(modelling.CASE_COLUMNS)} FROM ({lines_sql.SCORED_LINES})"
)

# Maximum error rate per model, as a fraction of the majority-class baseline's error rate.
ERROR_LIMITS = {"logistic_regression": 0.9, "random_forest": 0.6, "boosted_trees": 0.4}


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return inputs.run_job(score_lines, spark, sample_dir)


@pytest.fixture(scope="module")
def lines(sample_dir):
    return run_sql(lines_sql.SCORED_LINES, sample_dir).to_pandas()


def scale_metrics(lines):
    metrics = lines[list(METRICS)].to_numpy(float)
    return metrics / metrics.std(axis=0, ddof=1)


def fit_least_squares(lines):
    design_matrix = np.column_stack(
        [np.ones(len(lines)), lines.recency, lines.frequency]
    )
    coefficients = np.linalg.lstsq(design_matrix, lines.monetary)[0]
    mse = np.mean((design_matrix @ coefficients - lines.monetary) ** 2)
    return [*coefficients, 1 - mse / lines.monetary.var(ddof=0), mse]


def make_weighted_points_df(spark, points):
    columns = dict(zip([*METRICS, "lines"], np.array(points, int).reshape(-1, 4).T))
    return make_df(spark, **columns)


def test_features_are_scaled_by_line_level_stddev(spark, sample_dir, lines):
    actual = (
        models.scaled_line_features(spark, sample_dir)
        .toPandas()
        .sort_values("customer_id")
    )
    lines = lines.sort_values("customer_id")
    assert np.allclose(np.stack(actual.features), lines[list(METRICS)], rtol=1e-12)
    assert np.allclose(
        np.stack(actual.scaled_features), scale_metrics(lines), rtol=1e-9
    )


def test_constant_feature_scales_to_zero(spark):
    rows = scale_by_line_stddev(
        make_weighted_points_df(spark, [(0, 7, 5, 1), (2, 7, 5, 2)])
    ).collect()
    assert [row[-3:] for row in rows] == [(0, 0, 0), (pytest.approx(3**0.5), 0, 0)]
    assert scale_by_line_stddev(make_weighted_points_df(spark, [(1, 2, 3, 1)])).first()[
        -3:
    ] == (0, 0, 0)


def test_labels_match_string_indexer(spark, sample_dir, scored, lines):
    actual = models.score_label_index(spark, sample_dir).toPandas().sort_values("label")
    indexer = StringIndexer(inputCol="rfm_score").fit(scored.latest("scored_lines"))
    assert list(actual.rfm_score) == indexer.labels and list(actual.label) == list(
        range(len(actual))
    )
    assert list(actual.lines) == list(lines.rfm_score.value_counts()[actual.rfm_score])
    assert list(actual.score_numeric) == list(map(float, actual.rfm_score))


@pytest.mark.parametrize(
    ("query", "share", "factor"),
    [(models.line_clusters_kmeans, 1, 1.1), (models.line_clusters_bisecting, 0.9, 3)],
)
def test_line_clusters_meet_quality_thresholds(
    spark, sample_dir, lines, query, share, factor
):
    actual = query(spark, sample_dir).toPandas().set_index("customer_id")
    assert dict(actual.lines) == dict(lines.customer_id.value_counts())
    assert set(actual.cluster) == {0, 1, 2, 3}
    nearest_centroid_share, cost = cluster_quality(
        scale_metrics(lines), actual.cluster[lines.customer_id]
    )
    assert nearest_centroid_share >= share and cost <= factor * best_kmeans_cost(
        scale_metrics(lines), 4
    )


@pytest.mark.parametrize(
    ("weights", "together"), [((9, 9, 1, 1, 1), [2, 3, 4]), ((1, 1, 9, 9, 9), [0, 1])]
)
def test_bisecting_splits_cluster_with_more_lines_first(spark, weights, together):
    points = [
        (recency, 1, 1, weight)
        for recency, weight in zip((0, 9, 100, 101, 109), weights)
    ]
    clustered_df = line_models.cluster_bisecting(
        scale_by_line_stddev(make_weighted_points_df(spark, points)), k=3
    )
    clusters = np.array([row.cluster for row in clustered_df.collect()])
    assert set(clusters) == {0, 1, 2} and len(set(clusters[together])) == 1


@pytest.mark.parametrize(
    "cluster", [line_models.cluster_kmeans, line_models.cluster_bisecting]
)
def test_identical_points_are_assigned_to_same_cluster(spark, cluster):
    customers_df = scale_by_line_stddev(
        make_weighted_points_df(spark, [(1, 2, 3, 5), (1, 2, 3, 7), (4, 2, 9, 1)])
    )
    first, second, third = (row.cluster for row in cluster(customers_df).collect())
    assert first == second and {first, third} == {0, 1}


def test_weighted_silhouette_matches_mllib_on_all_lines(scored):
    lines_df = scored.latest("scored_lines")
    customers_df = scale_by_line_stddev(
        line_models.aggregate_weighted_customers(lines_df)
    )
    vectors_df = VectorAssembler(inputCols=list(METRICS), outputCol="plain").transform(
        lines_df
    )
    vectors_df = (
        StandardScaler(inputCol="plain", outputCol="features")
        .fit(vectors_df)
        .transform(vectors_df)
    )
    cluster_expr = "int(recency > 20) + int(recency > 90)"
    expected = ClusteringEvaluator().evaluate(
        vectors_df.selectExpr("*", f"{cluster_expr} AS prediction")
    )
    actual = line_models.compute_line_silhouette(
        customers_df.selectExpr("*", f"{cluster_expr} AS cluster")
    )
    assert actual == pytest.approx(expected)


def test_regression_matches_least_squares_on_all_lines(spark, sample_dir, lines):
    actual = models.spend_regression(spark, sample_dir).first()
    assert list(actual) == pytest.approx(
        [len(lines), *fit_least_squares(lines)], rel=1e-8
    )


@pytest.mark.parametrize(
    ("points", "r2", "mse"),
    [
        ([], None, None),
        ([(1, 2, 7, 3)], None, 0),
        ([(1, 2, 7, 3), (5, 1, 7, 1)], None, 0),
        ([(1, 1, 2, 1), (1, 1, 6, 3)], 0, 3),
        ([(1, 2, 10, 2), (2, 4, 20, 1), (3, 6, 30, 4)], 1, 0),
    ],
    ids=["empty", "one customer", "constant spend", "constant predictors", "collinear"],
)
def test_regression_on_degenerate_input(spark, points, r2, mse):
    actual = line_models.fit_spend_regression(
        make_weighted_points_df(spark, points)
    ).first()
    assert actual.training_rows == sum(point[-1] for point in points)
    assert (actual.r2, actual.mse) == pytest.approx((r2, mse), abs=1e-9)


def test_classification_metrics_match_mllib(spark):
    # Class 2 is never predicted, and class 3 is predicted but never appears as a label.
    predictions_df = make_df(
        spark, label=[0.0, 0, 0, 1, 1, 2, 2], prediction=[0.0, 0, 1, 1, 3, 0, 1]
    )
    actual = classification_metrics(predictions_df).orderBy("label").collect()
    assert [row[:4] for row in actual] == [(0, 3, 3, 2), (1, 2, 3, 1), (2, 2, 0, 0)]
    metric_names = [
        "precisionByLabel",
        "recallByLabel",
        "fMeasureByLabel",
        "accuracy",
        "f1",
    ]
    for row in actual:
        evaluator = MulticlassClassificationEvaluator(metricLabel=row.label)
        expected = [
            evaluator.setMetricName(name).evaluate(predictions_df)
            for name in metric_names
        ]
        assert list(row[4:]) == pytest.approx(expected)


def test_sampling_small_input_returns_all_rows(spark, awkward_dir):
    assert_matches_sql(
        models.training_sample(spark, awkward_dir), CASES_SQL, awkward_dir
    )


def test_sample_is_representative_and_independent_of_partitioning(
    spark, larger_sample_dir
):
    sample_df = models.training_sample(spark, larger_sample_dir)
    repartitioned_sample_df = sample_scored_lines(
        inputs.load_raw_lines(spark, larger_sample_dir).repartition(3)
    )
    assert collect_multiset(sample_df) == collect_multiset(
        cast_decimals_to_double(repartitioned_sample_df.select(sample_df.columns))
    )
    sample_pdf = sample_df.toPandas().round(6)
    source_pdf = run_sql(CASES_SQL, larger_sample_dir).to_pandas().round(6)
    distributions = [
        pdf.rfm_score.value_counts(normalize=True) for pdf in (sample_pdf, source_pdf)
    ]
    assert 9500 <= len(sample_pdf) <= 10500
    assert (
        source_pdf.value_counts().sub(sample_pdf.value_counts(), fill_value=0).min()
        >= 0
    )
    assert distributions[0].sub(distributions[1], fill_value=0).abs().max() < 0.03


def test_lines_identical_after_cleaning_are_sampled_independently(spark):
    raw_df = make_invoice_lines_df(
        spark, [Line(description="MUG" + "!" * n) for n in range(400)]
    )
    assert 60 < sample_scored_lines(raw_df, size=100).count() < 140


def test_model_comparison_reports_metrics_for_all_models(spark, sample_dir, lines):
    metrics = (
        models.model_comparison(spark, sample_dir)
        .toPandas()
        .set_index(["model", "metric"])
    )
    assert len(metrics) == 10 and set(metrics.training_rows) == {len(lines)}
    assert metrics.value[:, "silhouette"].between(0.3, 1).all()
    regression = metrics.value["linear_regression"]
    assert [regression.r2, regression.mse] == pytest.approx(
        fit_least_squares(lines)[-2:]
    )
    baseline_error = 1 - lines.rfm_score.value_counts(normalize=True).max()
    for model, limit in ERROR_LIMITS.items():
        assert 1 - metrics.value[model, "accuracy"] <= limit * baseline_error
        assert 0 < metrics.value[model, "weighted_f1"] <= 1


def test_model_comparison_samples_only_classifier_training_data(
    spark, scored, lines, tmp_path, monkeypatch
):
    def fit_constant_classifier(training_df):
        assert 880 < training_df.count() < 1120
        return lambda df: df.selectExpr("*", "'144' AS predicted_score")

    monkeypatch.setattr(modelling, "CLASSIFIERS", {"constant": fit_constant_classifier})
    store = modelling.compare_models(
        spark, scored.folder, str(tmp_path), sample_size=1000
    )
    metrics = store.latest("metrics").toPandas().set_index(["model", "metric"])
    assert metrics.training_rows["constant"].between(880, 1120).all()
    assert set(metrics.training_rows.drop("constant", level="model")) == {len(lines)}
    assert metrics.value["constant", "accuracy"] == pytest.approx(
        (lines.rfm_score == "144").mean()
    )


def test_model_comparison_bins_lines_once_for_both_tree_models(
    spark, scored, tmp_path, monkeypatch
):
    captured_results = []

    def count_cells_spy(*args):
        captured_results.append(count_cells(*args))
        return captured_results[-1]

    monkeypatch.setattr(classifiers, "count_cells", count_cells_spy)
    store = modelling.compare_models(spark, scored.folder, str(tmp_path))
    assert len(captured_results) == 1 and store.latest("metrics").count() == 10


def assert_valid_predictions(predictions_pdf, training_pdf):
    """Assert that predicted scores occur in the training data and depend only on the features."""
    assert set(predictions_pdf.predicted_score) <= set(training_pdf.rfm_score)
    assert predictions_pdf.groupby(list(FEATURES)).predicted_score.nunique().max() == 1


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (models.score_logistic, ERROR_LIMITS["logistic_regression"]),
        (models.score_forest, ERROR_LIMITS["random_forest"]),
        (models.score_boosted_trees, ERROR_LIMITS["boosted_trees"]),
    ],
)
def test_predictions_stay_within_error_limit(spark, sample_dir, lines, query, limit):
    predictions_df = query(spark, sample_dir)
    assert_matches_sql(predictions_df.drop("predicted_score"), CASES_SQL, sample_dir)
    predictions_pdf = predictions_df.toPandas()
    assert_valid_predictions(predictions_pdf, lines)
    baseline_errors = len(lines) - lines.rfm_score.value_counts().max()
    assert (
        predictions_pdf.predicted_score != predictions_pdf.rfm_score
    ).sum() <= limit * baseline_errors


def test_saved_forest_predicts_scores_for_new_feed_lines(spark, awkward_dir):
    predictions_df = models.predict_feed_scores(spark, awkward_dir)
    new_lines_sql = f"""SELECT {", ".join(modelling.CASE_COLUMNS)}
        FROM ({feeds_sql.MERGE_FEED_LINES}) JOIN ({feeds_sql.UPSERT_CUSTOMER_SCORES})
        USING (customer_id) WHERE first_batch > 0"""
    assert_matches_sql(
        predictions_df.drop("predicted_score"), new_lines_sql, awkward_dir
    )
    assert_valid_predictions(
        predictions_df.toPandas(), run_sql(CASES_SQL, awkward_dir).to_pandas()
    )


def make_lines_scored_by_quantity(spark):
    """Build lines whose score changes at a quantity threshold that is not a quartile."""
    constant_features = dict.fromkeys(FEATURES, [1.0] * 300)
    scores = ["111"] * 30 + ["444"] * 270
    return make_df(
        spark,
        **constant_features | {"quantity": np.arange(300) // 10},
        rfm_score=scores,
    )


def test_forest_learns_non_quartile_split_and_round_trips_through_storage(
    spark, tmp_path
):
    lines_df = make_lines_scored_by_quantity(spark)
    loaded_forest = modelling.load_score_forest(
        modelling.write_score_forest(lines_df, str(tmp_path))
    )
    assert collect_multiset(loaded_forest(lines_df)) == collect_multiset(
        fit_forest(lines_df)(lines_df)
    )
    assert loaded_forest(lines_df).where("predicted_score <> rfm_score").isEmpty()


@pytest.mark.parametrize(("min_gain", "trees"), [(0.01, 1), (None, 4)])
def test_boosting_stops_early_only_when_min_gain_is_set(spark, min_gain, trees):
    classifier = fit_boosted_trees(
        make_lines_scored_by_quantity(spark), max_iterations=4, min_gain=min_gain
    )
    assert [model.getNumTrees for model in classifier.models] == [trees] * 3


def test_holdout_metrics_on_sample_data(spark, sample_dir, lines):
    metrics = models.holdout_classifier_metrics(spark, sample_dir).toPandas()
    assert len(metrics) == 6 and metrics.value.between(0.3, 1).all()
    assert set(metrics.training_rows + metrics.test_rows) == {len(lines)}


def test_predictions_cover_every_line_and_match_reported_accuracy(
    spark, scored, sample_dir, tmp_path
):
    store = modelling.predict_scores(
        spark, scored.folder, str(tmp_path), "random_forest"
    )
    assert_matches_sql(
        store.latest("predictions").drop("predicted_score"), CASES_SQL, sample_dir
    )
    predictions_pdf = store.latest("predictions").toPandas()
    assert set(predictions_pdf.predicted_score) <= set(predictions_pdf.rfm_score)
    assert predictions_pdf.groupby(list(FEATURES)).predicted_score.nunique().max() == 1
    accuracy = store.latest("metrics").where("metric = 'accuracy'").first().value
    assert accuracy == pytest.approx(
        (predictions_pdf.predicted_score == predictions_pdf.rfm_score).mean()
    )


def test_classifiers_generalize_to_held_out_customers(spark):
    rng = np.random.default_rng(0)
    centroids = {
        "144": (10, 200, 9000, 5, 2),
        "322": (60, 20, 500, 5, 2),
        "411": (300, 5, 100, 5, 2),
    }
    points = np.repeat(list(centroids.values()), 150, axis=0) * rng.uniform(
        0.9, 1.1, (450, 5)
    )
    lines_pdf = pd.DataFrame(points, columns=FEATURES).assign(
        rfm_score=np.repeat(list(centroids), 150), customer_id=range(450)
    )
    metrics = modelling.holdout_metrics(make_df(spark, **lines_pdf)).toPandas()
    assert set(metrics.model) == set(CLASSIFIERS) and (metrics.value >= 0.95).all()
    assert (
        set(metrics.training_rows + metrics.test_rows) == {450}
        and 60 < metrics.test_rows[0] < 120
    )


@pytest.mark.parametrize("fit", CLASSIFIERS.values())
def test_classifiers_handle_single_class_and_empty_input(spark, fit):
    df = make_df(
        spark, **{name: [1.0, 2.0] for name in FEATURES}, rfm_score=["111", "111"]
    )
    assert [row.predicted_score for row in fit(df)(df).collect()] == ["111", "111"]
    assert fit(df.limit(0))(df.limit(0)).isEmpty()


def make_lines_scored_by_price(spark, num_rows=6400):
    """Build lines with distinct prices, where the price determines the score."""
    constant_features = dict.fromkeys(FEATURES, [1.0] * num_rows)
    scores = np.where(np.arange(num_rows) < num_rows // 4, "111", "444")
    return make_df(
        spark,
        **constant_features | {"total_price": np.arange(num_rows) + 1.0},
        rfm_score=scores,
    )


@pytest.mark.usefixtures("cluster_like")
def test_binning_uses_exact_quantiles_and_counts_every_line(spark):
    edges = quantile_edges(make_lines_scored_by_price(spark), FEATURES)
    assert edges == dict.fromkeys(FEATURES, []) | {
        "total_price": list(range(200, 6400, 200))
    }
    cells_df = count_cells(make_lines_scored_by_price(spark), edges, "rfm_score")
    assert sorted(cells_df.select("total_price", "lines").collect()) == [
        (n, 200) for n in range(32)
    ]


def test_forest_bootstraps_individual_lines_not_whole_cells(spark):
    lines_df = (
        make_lines_scored_by_price(spark)
        .drop("total_price")
        .selectExpr("*", "1D AS total_price")
    )
    class_shares = fit_forest(lines_df).model.shares[:, 0, 0]
    assert class_shares.mean() == pytest.approx(0.75, abs=0.002)
    assert class_shares.std() == pytest.approx((0.75 * 0.25 / 6400) ** 0.5, rel=0.25)


def test_blockwise_logistic_regression_matches_mllib(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 5))
    labels = (points @ rng.normal(size=(5, 3)) + rng.gumbel(size=(3000, 3))).argmax(
        axis=1
    )
    features = dict(
        zip(FEATURES, (points * [1, 10, 1e4, 0.1, 1] + [0, 5, 1e5, 30, 0]).T)
    )
    training_df = make_df(spark, **features, rfm_score=labels.astype(str), label=labels)
    classifier = CLASSIFIERS["logistic_regression"](training_df)
    vectors_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training_df)
    mllib_model = LogisticRegression(family="multinomial").fit(vectors_df)
    coefficients = mllib_model.coefficientMatrix.toArray()[
        [*map(int, classifier.scores)]
    ]
    assert np.allclose(
        (classifier.model.weights[:, :-1] - coefficients) / abs(coefficients).max(0),
        0,
        atol=0.005,
    )
    assert (
        mllib_model.transform(classifier(vectors_df))
        .where("prediction <> predicted_score")
        .count()
        <= 3
    )


def test_boosting_trains_on_cells_weighted_by_line_count(spark, monkeypatch):
    original_fit = GBTRegressor.fit
    captured_counts = []

    def fit_spy(estimator, df):
        captured_counts.append(
            df.where("NOT measures_error").selectExpr("count(*)", "sum(lines)").first()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    lines_df = make_lines_scored_by_price(spark)
    assert (
        fit_boosted_trees(lines_df)(lines_df)
        .where("predicted_score <> rfm_score")
        .isEmpty()
    )
    assert captured_counts == [(32, 6400)] * 3
