"""Test helpers for building small tables and comparing results."""

from collections import Counter, namedtuple
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from basketlens.schema import METRICS, TABLE_SCHEMAS, TRANSACTION_COLUMNS

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Line = namedtuple(
    "Line",
    TRANSACTION_COLUMNS,
    defaults=("1001", "K-1", "MUG", 1, "2024-03-07 09:05:41", 2.5, 1, "Estmark"),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name, rows):
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_invoice_lines_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("invoice_lines", rows))


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def evaluate(spark, expression, **columns):
    """Evaluate a column expression on the given columns and return its values in input order."""
    return make_df(spark, **columns).select(expression).toArrow().column(0).to_pylist()


def collect_multiset(df):
    """Collect the rows of a DataFrame as a multiset."""
    return Counter(map(tuple, df.collect()))


@contextmanager
def session_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the shuffle bytes written by its jobs."""
    sc = spark.sparkContext._jsc.sc()

    def get_total_shuffle_write():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that schema and rows match the DuckDB result, in any row order and within tolerance."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(run_sql(sql, data_dir))
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-9, atol=1e-9)


def _normalize_for_comparison(table):
    pdf = table.to_pandas(integer_object_nulls=True)
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = [repr(value) for value in table[field.name].to_pylist()]
    float_columns = list(pdf.select_dtypes("float"))
    sorted_pdf = pdf.round(7).sort_values(
        [name for name in pdf if name not in float_columns] + float_columns
    )
    return pdf.loc[sorted_pdf.index].reset_index(drop=True)


def z_scores(customers, points=None):
    """Standardize ``points`` (default: the customer metrics) with the customers' mean and std."""
    metrics = customers[list(METRICS)].to_numpy(float)
    stddevs = np.where(np.ptp(metrics, axis=0) > 0, metrics.std(axis=0), 1)
    return (
        np.asarray(metrics if points is None else points, float) - metrics.mean(0)
    ) / stddevs


def squared_distances(points, centroids):
    return ((points[:, None] - np.asarray(centroids)[None]) ** 2).sum(axis=2)


def cluster_quality(points, labels, weights=None):
    """Return the weighted fraction of points nearest their own centroid, and the k-means cost."""
    weights = np.ones(len(points)) if weights is None else np.asarray(weights)
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    centroids = [
        np.average(points[assignments == i], 0, weights[assignments == i])
        for i in range(len(unique_labels))
    ]
    distances = squared_distances(points, centroids)
    point_costs = distances[np.arange(len(points)), assignments]
    return (
        np.average(point_costs <= distances.min(axis=1) + 1e-12, weights=weights),
        weights @ point_costs,
    )


def reference_kmeans(points, centroids, weights=None):
    """Run Lloyd's algorithm from the given centroids and return the final labels and centroids."""
    weights = np.ones(len(points)) if weights is None else np.asarray(weights)
    centroids = np.array(centroids, float)
    labels = None
    while not np.array_equal(
        labels, nearest := squared_distances(points, centroids).argmin(axis=1)
    ):
        labels = nearest
        for label in np.unique(labels):
            centroids[label] = np.average(
                points[labels == label], 0, weights[labels == label]
            )
    return labels, centroids


def best_kmeans_cost(points, k, weights=None, starts=30):
    """Return the lowest k-means cost over random initializations that include the max-norm point."""
    rng = np.random.default_rng(0)
    farthest_idx = (points**2).sum(axis=1).argmax()
    initializations = [
        [farthest_idx, *rng.choice(len(points), k - 1, replace=False)]
        for _ in range(starts)
    ]
    labelings = [
        reference_kmeans(points, points[indices], weights)[0]
        for indices in initializations
    ]
    return min(cluster_quality(points, labels, weights)[1] for labels in labelings)


def pairwise_silhouettes(points, labels):
    """Compute each point's silhouette coefficient from pairwise squared distances."""
    labels, distances = np.asarray(labels), squared_distances(points, points)
    silhouettes = []
    for row, label in zip(distances, labels):
        same_cluster = labels == label
        a = row[same_cluster].sum() / max(same_cluster.sum() - 1, 1)
        b = min(row[labels == other].mean() for other in set(labels) - {label})
        silhouettes.append(
            0.0 if same_cluster.sum() == 1 or a == b else (b - a) / max(a, b)
        )
    return np.array(silhouettes)
