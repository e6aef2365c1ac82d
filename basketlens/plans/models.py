"""Queries that prepare features from scored lines and fit models on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs import incremental, modelling
from basketlens.jobs.scoring import score_lines
from basketlens.models import line_models
from basketlens.models.classifiers import label_index
from basketlens.models.scaling import scale_by_line_stddev
from basketlens.operators.customers import (
    attach_scores,
    score_customers,
    compute_scoring_rfm,
)
from basketlens.operators.sampling import sample_scored_lines
from basketlens.parallel import run_concurrently
from basketlens.plans import inputs
from basketlens.sources.scratch import materialize, releasing_scratch, scratch_path


def _load_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_scoring_rfm(inputs.load_scoring_lines(spark, data_dir))


@releasing_scratch
def _load_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = inputs.materialize_scoring_lines(spark, data_dir, "stock_code", "quantity")
    scored_lines = attach_scores(lines, score_customers(lines))
    return materialize(
        cast_decimals_to_double(scored_lines.select(*modelling.CASE_COLUMNS))
    )


def _compute_predictions(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    lines = _load_training_lines(spark, data_dir)
    return modelling.write_predictions(lines, scratch_path(spark), model).latest(
        "predictions"
    )


@releasing_scratch
def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of about 10,000 scored lines for quick experiments."""
    sample = sample_scored_lines(inputs.load_raw_lines(spark, data_dir))
    return cast_decimals_to_double(sample.select(*modelling.CASE_COLUMNS))


@releasing_scratch
def scaled_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with its customer's RFM metrics as unscaled and scaled feature arrays."""
    lines = inputs.materialize_scoring_lines(spark, data_dir, "stock_code")
    line_ids = lines.select("invoice_no", "stock_code", "customer_id")
    return line_models.with_line_features(line_ids, compute_scoring_rfm(lines))


@releasing_scratch
def score_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map RFM scores to consecutive class labels, most frequent first."""
    return label_index(score_customers(inputs.load_scoring_lines(spark, data_dir)))


@releasing_scratch
def line_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all scored lines with k-means (k=4), returning one row per customer."""
    clustered = line_models.cluster_kmeans(
        scale_by_line_stddev(_load_customer_metrics(spark, data_dir))
    )
    return clustered.select("customer_id", "lines", "cluster")


@releasing_scratch
def line_clusters_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all scored lines with bisecting k-means (k=4), returning one row per customer."""
    clustered = line_models.cluster_bisecting(
        scale_by_line_stddev(_load_customer_metrics(spark, data_dir))
    )
    return clustered.select("customer_id", "lines", "cluster")


@releasing_scratch
def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of spend on recency and frequency over all scored lines."""
    return line_models.fit_spend_regression(_load_customer_metrics(spark, data_dir))


@releasing_scratch
def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RFM score of each scored line using logistic regression."""
    return _compute_predictions(spark, data_dir, "logistic_regression")


@releasing_scratch
def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RFM score of each scored line using a random forest."""
    return _compute_predictions(spark, data_dir, "random_forest")


@releasing_scratch
def score_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the RFM score of each scored line using gradient-boosted trees."""
    return _compute_predictions(spark, data_dir, "boosted_trees")


@releasing_scratch
def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring and modelling jobs and return the training metrics of all six models."""
    scored_store = inputs.run_job(score_lines, spark, data_dir)
    return modelling.compare_models(
        spark, scored_store.folder, scratch_path(spark)
    ).latest("metrics")


@releasing_scratch
def holdout_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1 for the three classifiers on held-out customers."""
    return modelling.holdout_metrics(_load_training_lines(spark, data_dir))


@releasing_scratch
def predict_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the ledger, save it, and predict RFM scores for new feed lines."""

    def train_model() -> str:
        lines = _load_training_lines(spark, data_dir)
        return modelling.write_score_forest(lines, scratch_path(spark)).folder

    def merge_and_rescore() -> tuple[str, str]:
        ledger_dir = inputs.build_merged_ledger(spark, data_dir).folder
        scores_store = incremental.refresh_customer_scores(
            spark, ledger_dir, scratch_path(spark)
        )
        return ledger_dir, scores_store.folder

    model_dir, (ledger_dir, scores_dir) = run_concurrently(
        spark, train_model, merge_and_rescore
    )
    store = modelling.predict_new_lines(
        spark, model_dir, ledger_dir, scores_dir, scratch_path(spark)
    )
    return store.latest("predictions")
