"""Jobs that train models on the output of the scoring job."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs.incremental import read_ledger_lines
from basketlens.models import line_models
from basketlens.models.classifiers import (
    CLASSIFIERS,
    TREE_MODELS,
    BinnedDataset,
    ScoreClassifier,
    fit_forest,
)
from basketlens.models.evaluation import classification_metrics
from basketlens.models.forest import Forest
from basketlens.models.scaling import scale_by_line_stddev
from basketlens.operators.joins import join_lookup, prune_lookup_for_batch
from basketlens.operators.sampling import is_sampled, sample_rows
from basketlens.parallel import run_concurrently
from basketlens.schema import METRICS
from basketlens.session import default_setting
from basketlens.sources.scratch import materialize, scratch_scope
from basketlens.sources.store import Store
from basketlens.sources.tables import create_literal_table

# Scored-line columns included in the prediction output.
CASE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "quantity",
    "total_price",
    *METRICS,
    "rfm_score",
)

_FOREST_TABLES = ("bins", "trees")

# With five numeric values per row, the row limit already bounds the Arrow batch size. A lower
# byte limit would make Spark recompute the batch size after every row.
_UNMEASURED_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))

Figures = dict[str, float | None]

_log = logging.getLogger(__name__)


@scratch_scope()
def compare_models(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    sample_size: int | None = None,
) -> Store:
    """Fit two clustering models, a regression and three classifiers, and evaluate on the input.

    ``input_path`` is the scoring job's output directory. If ``sample_size`` is set, classifiers
    are trained on roughly that many lines; the other models and all metrics still use every line.
    Table: ``metrics``.
    """
    scored_df = Store(spark, input_path).latest("scored_lines")
    lines_df = scored_df.select(
        [name for name in CASE_COLUMNS if name in scored_df.columns]
    )
    train_df = lines_df
    if sample_size is not None:
        train_df = materialize(
            sample_rows(lines_df, sample_size / max(lines_df.count(), 1))
        )
    customers = materialize(line_models.aggregate_weighted_customers(lines_df))
    scaled = scale_by_line_stddev(customers)
    trials: dict[str, Callable[[], Figures]] = {
        "bisecting_kmeans": partial(
            _clustering_trial, line_models.cluster_bisecting, scaled
        ),
        "kmeans": partial(_clustering_trial, line_models.cluster_kmeans, scaled),
        "linear_regression": partial(_regression_trial, customers),
        **_classifier_trials(train_df, lines_df),
    }
    is_classifier = F.col("model").isin(list(CLASSIFIERS))
    training_rows = F.when(is_classifier, _row_count(train_df)).otherwise(
        _row_count(lines_df)
    )
    metrics_df = _run_trials(spark, trials).withColumn("training_rows", training_rows)
    store = Store(spark, output_path)
    with store.commit() as commit:
        commit.write("metrics", metrics_df)
    return store


def predict_scores(
    spark: SparkSession, input_path: str, output_path: str, model: str = "boosted_trees"
) -> Store:
    """Fit one classifier and write its per-line predictions and training metrics.

    ``input_path`` is the scoring job's output directory. ``model`` is ``logistic_regression``,
    ``random_forest`` or ``boosted_trees``. Tables: ``predictions`` and ``metrics``.
    """
    return write_predictions(
        Store(spark, input_path).latest("scored_lines"), output_path, model
    )


@scratch_scope()
def write_predictions(lines: DataFrame, output_path: str, model: str) -> Store:
    """Like :func:`predict_scores`, but take the scored lines as a DataFrame."""
    if model not in CLASSIFIERS:
        raise ValueError(f"model must be one of {', '.join(CLASSIFIERS)}")
    spark = lines.sparkSession
    train_df = lines.select([name for name in CASE_COLUMNS if name in lines.columns])
    store = Store(spark, output_path)
    with default_setting(spark, *_UNMEASURED_BATCHES), store.commit() as commit:
        predictions_df = commit.write(
            "predictions", CLASSIFIERS[model](train_df)(train_df)
        )
        commit.write(
            "metrics", _metrics_table(spark, {model: _overall_metrics(predictions_df)})
        )
    return store


@scratch_scope()
def save_score_forest(spark: SparkSession, input_path: str, output_path: str) -> Store:
    """Train the random forest on all scored lines and save it for :func:`predict_new_lines`.

    ``input_path`` is the scoring job's output directory. Tables: ``labels``, which maps class
    labels to RFM scores, and the model's ``bins`` and ``trees``.
    """
    return write_score_forest(
        Store(spark, input_path).latest("scored_lines"), output_path
    )


@scratch_scope()
def write_score_forest(lines: DataFrame, output_path: str) -> Store:
    """Like :func:`save_score_forest`, but take the scored lines as a DataFrame."""
    spark = lines.sparkSession
    forest = fit_forest(lines)
    labels = [
        {"label": label, "rfm_score": score}
        for label, score in enumerate(forest.scores)
    ]
    store = Store(spark, output_path)
    with store.commit() as commit:
        commit.write(
            "labels", create_literal_table(spark, labels, "label int, rfm_score string")
        )
        if forest.model:
            for table, table_df in zip(_FOREST_TABLES, forest.model.to_tables(spark)):
                commit.write(table, table_df)
    return store


def load_score_forest(store: Store) -> ScoreClassifier:
    """Load the most recently saved random forest."""
    latest_commit = store.require("labels")
    scores = [
        row.rfm_score for row in sorted(store.read("labels", [latest_commit]).collect())
    ]
    if len(scores) < 2:
        return ScoreClassifier(scores)
    return ScoreClassifier(
        scores, Forest.from_tables(*map(store.latest, _FOREST_TABLES))
    )


@scratch_scope()
def predict_new_lines(
    spark: SparkSession,
    model_path: str,
    ledger_path: str,
    scores_path: str,
    output_path: str,
) -> Store:
    """Apply a saved random forest to the ledger lines appended from the feed.

    ``scores_path`` is the output directory of :func:`refresh_customer_scores`. Table:
    ``predictions``, with each line's predicted score and its customer's current score.
    """
    predict = load_score_forest(Store(spark, model_path))
    scores_df = Store(spark, scores_path).latest("customers")
    scores_df = scores_df.selectExpr(
        "customer_id", *METRICS, "rfm_score", "frequency AS lines"
    )
    new_df = read_ledger_lines(Store(spark, ledger_path)).where("first_batch > 0")
    new_df = new_df.select([name for name in CASE_COLUMNS if name in new_df.columns])
    features_df = join_lookup(
        new_df, prune_lookup_for_batch(new_df, scores_df, "customer_id"), "customer_id"
    )
    store = Store(spark, output_path)
    with store.commit() as commit:
        commit.write("predictions", predict(cast_decimals_to_double(features_df)))
    return store


@scratch_scope()
def holdout_metrics(lines: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Compute each classifier's accuracy and weighted F1 on a holdout set of customers.

    The split is by customer to avoid label leakage, since a customer's lines share one score.
    """
    is_holdout = is_sampled(["customer_id"], test_share)
    train_df = lines.where(~is_holdout)
    test_df = lines.where(is_holdout)
    trials = _classifier_trials(train_df, test_df)
    row_counts = {
        "training_rows": _row_count(train_df),
        "test_rows": _row_count(test_df),
    }
    return _run_trials(lines.sparkSession, trials).withColumns(row_counts)


def _clustering_trial(
    cluster: Callable[[DataFrame], DataFrame], scaled: DataFrame
) -> Figures:
    return {"silhouette": line_models.compute_line_silhouette(cluster(scaled))}


def _regression_trial(customers: DataFrame) -> Figures:
    return (
        line_models.fit_spend_regression(customers).select("r2", "mse").first().asDict()
    )


def _classifier_trials(
    train_df: DataFrame, test_df: DataFrame
) -> dict[str, Callable[[], Figures]]:
    binned = BinnedDataset.of(train_df)

    def fit_and_evaluate(model: str) -> Figures:
        predict = CLASSIFIERS[model](binned if model in TREE_MODELS else train_df)
        if model in TREE_MODELS and test_df is train_df:
            return _overall_metrics(predict(binned.weighted_lines()), weight="lines")
        return _overall_metrics(predict(test_df))

    return {model: partial(fit_and_evaluate, model) for model in CLASSIFIERS}


def _overall_metrics(predictions_df: DataFrame, weight: str = "1") -> Figures:
    per_class_df = classification_metrics(
        predictions_df, "rfm_score", "predicted_score", weight
    )
    overall_df = per_class_df.agg(
        *[F.max(name).alias(name) for name in ("accuracy", "weighted_f1")]
    )
    return overall_df.first().asDict()


def _run_trials(
    spark: SparkSession, trials: dict[str, Callable[[], Figures]]
) -> DataFrame:
    with default_setting(spark, *_UNMEASURED_BATCHES):
        return _metrics_table(
            spark, dict(zip(trials, run_concurrently(spark, *trials.values())))
        )


def _metrics_table(spark: SparkSession, results: dict[str, Figures]) -> DataFrame:
    _log.info("Model metrics: %s", results)
    records = [
        {"model": model, "metric": metric, "value": value}
        for model, metrics in results.items()
        for metric, value in metrics.items()
    ]
    return create_literal_table(
        spark, records, "model string, metric string, value double"
    )


def _row_count(rows: DataFrame) -> Column:
    return F.lit(rows.count()).cast("bigint")
