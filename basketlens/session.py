"""Spark session helpers for the CLI and local development.

The library runs in any classic session. Spark Connect is not supported, because table size
estimates and the Hadoop FileSystem API require direct JVM access.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_job_session(
    name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session, leaving master, memory and partition counts to ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with partitioning tuned for megabytes of input."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    return create_job_session("basketlens", {**local_settings, **(settings or {})})


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
