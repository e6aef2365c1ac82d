"""Helpers for DataFrames whose schema is only known at runtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def group_columns(by: str | Sequence[str] | None) -> list[str]:
    """Normalize ``by`` to a list of grouping columns; ``None`` means no grouping."""
    return [by] if isinstance(by, str) else [*(by or ())]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Apply this as the last step before output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("double") for name in decimal_cols}
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a column's expression into every filter on that column. A generator
    blocks this, so a single-element ``explode`` prevents work such as parsing from running twice.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
