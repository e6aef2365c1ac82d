"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.schema import TABLE_SCHEMAS
from basketlens.sizing import read_in_small_splits
from basketlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``; the table may be a file or directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of table ``name``."""
    schema = TABLE_SCHEMAS[name]
    return read_in_small_splits(
        spark, lambda session: session.read.schema(schema).parquet(path)
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def stream_table(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Stream existing and new Parquet files at ``path`` using the schema of table ``name``."""
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options).parquet(path)


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as model parameters, without a Python worker."""
    parsed_records = F.from_json(
        F.lit(json.dumps(list(records))), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_records))
