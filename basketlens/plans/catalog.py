"""Catalog of all queries, for lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import customers, feeds, lines, models, sales, segments, uploads


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (lines, customers, sales, segments, models, uploads, feeds)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
