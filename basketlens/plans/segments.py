"""Customer segmentation queries, using the standard centroids or centroids fitted to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import cast_decimals_to_double
from basketlens.jobs import segmentation as jobs
from basketlens.models import segmentation
from basketlens.models.scaling import Z_SCORE_COLUMNS, Standardizer
from basketlens.models.segmentation import CENTROID_COLUMNS, SegmentModel
from basketlens.operators import segment_reports
from basketlens.operators.customers import compute_reporting_rfm
from basketlens.operators.reporting import compute_reporting_customer_metrics
from basketlens.plans import inputs
from basketlens.sources.scratch import releasing_scratch, scratch_path
from basketlens.sources.tables import table_path


def _load_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_reporting_customer_metrics(inputs.load_valid_lines(spark, data_dir))


def _assign_standard_segments(customers: DataFrame) -> DataFrame:
    return SegmentModel.given(customers).assign(customers).drop(*CENTROID_COLUMNS)


@releasing_scratch
def standardized_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's reporting RFM metrics as z-scores."""
    customers = _load_customer_metrics(spark, data_dir)
    return (
        Standardizer.fit(customers)
        .transform(customers)
        .select("customer_id", *Z_SCORE_COLUMNS)
    )


@releasing_scratch
def assigned_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest of the four standard centroids."""
    return cast_decimals_to_double(
        _assign_standard_segments(_load_customer_metrics(spark, data_dir))
    )


@releasing_scratch
def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of each standard segment, largest first."""
    return segment_reports.compute_segment_distribution(
        _assign_standard_segments(_load_customer_metrics(spark, data_dir))
    )


@releasing_scratch
def segment_scatter_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per standard segment and RFM bin for the scatter plot."""
    return segment_reports.aggregate_scatter_cells(
        _assign_standard_segments(_load_customer_metrics(spark, data_dir))
    )


@releasing_scratch
def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share, mean metrics and one-sentence description of each standard segment."""
    return cast_decimals_to_double(
        segment_reports.summarize_segments(
            _assign_standard_segments(_load_customer_metrics(spark, data_dir))
        )
    )


@releasing_scratch
def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build marketing recommendations by comparing each standard segment with overall averages."""
    customers = _assign_standard_segments(_load_customer_metrics(spark, data_dir))
    return segment_reports.build_segment_recommendations(customers)


@releasing_scratch
def segment_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer count, revenue and growth for each standard segment."""
    lines = inputs.load_reporting_lines(
        spark, data_dir, ["customer_id", "invoice_date"]
    )
    customers = _assign_standard_segments(compute_reporting_rfm(lines))
    return cast_decimals_to_double(
        segment_reports.compute_segment_monthly_growth(lines, customers)
    )


@releasing_scratch
def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each standard segment."""
    lines = inputs.load_reporting_lines(
        spark, data_dir, ["customer_id", "invoice_date", "description"]
    )
    customers = _assign_standard_segments(compute_reporting_rfm(lines))
    return cast_decimals_to_double(
        segment_reports.get_segment_top_products(lines, customers)
    )


@releasing_scratch
def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score for each standard segment and overall."""
    customers = _load_customer_metrics(spark, data_dir)
    return segmentation.compute_segment_silhouettes(
        customers, SegmentModel.given(customers)
    )


@releasing_scratch
def refined_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the standard centroids with k-means and return them in original units."""
    customers = _load_customer_metrics(spark, data_dir)
    return segmentation.refine_segment_centroids(
        customers, SegmentModel.given(customers)
    )


@releasing_scratch
def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clustering cost and silhouette score for k=2 to 8, to evaluate the choice of k=4."""
    return segmentation.sweep_segment_counts(_load_customer_metrics(spark, data_dir))


@releasing_scratch
def segment_and_export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job and read back its CSV of customers and their fitted segments."""
    export_df = inputs.run_job(jobs.export_segments, spark, data_dir).latest(
        "customer_segments"
    )
    return export_df.withColumnsRenamed(jobs.EXPORT_COLUMNS)


@releasing_scratch
def fitted_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return each fitted segment's size, means, centroid, description and advice."""
    return inputs.run_job(jobs.report_segments, spark, data_dir).latest(
        "segment_report"
    )


@releasing_scratch
def fitted_segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for the fitted segments: one point per bin, with segment centroids."""
    customers = _load_customer_metrics(spark, data_dir)
    model = SegmentModel.fit(customers)
    points = segment_reports.aggregate_scatter_points(model.assign(customers))
    return points.join(F.broadcast(model.segments(spark).drop("cluster")), "segment")


@releasing_scratch
def predict_request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the segment model, then use the saved model to predict each request's segment."""
    model_store = inputs.run_job(jobs.fit_segments, spark, data_dir)
    requests_path = table_path(data_dir, "segment_requests")
    store = jobs.answer_requests(
        spark, model_store.folder, requests_path, scratch_path(spark)
    )
    return store.latest("answers")
