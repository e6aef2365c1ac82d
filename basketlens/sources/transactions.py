"""Read transaction files with column mapping and validation, and write them as CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import quoted
from basketlens.functions.dates import normalize_to_iso
from basketlens.schema import (
    DERIVED_COLUMNS,
    PARSE_ERROR_COLUMNS,
    HEADER_COLUMNS,
    REPORTING_HEADERS,
)
from basketlens.sizing import read_in_small_splits
from basketlens.sources.csv_records import CSV_DIALECT, CsvFiles
from basketlens.sources.store import Commit

INPUT_FORMATS = ("csv", "csv-lines", "parquet")

# Each extra CSV column is inferred as the first of these types that all its values can be cast to.
_INFERRED_TYPES = ("bigint", "double", "timestamp_ntz")

# Target type and SQL cast expression for each known column. Exports often write integers as
# 17850.0, so those are parsed as a wider type first and then narrowed.
_CONVERSIONS = {
    "invoice_no": ("string", "string(invoice_no)"),
    "stock_code": ("string", "string(stock_code)"),
    "quantity": (
        "int",
        "if(try_cast(quantity AS double) % 1 = 0,"
        " try_cast(try_cast(quantity AS double) AS int), NULL)",
    ),
    "unit_price": ("double", "try_cast(unit_price AS double)"),
    "customer_id": (
        "bigint",
        "try_cast(try_cast(customer_id AS decimal(38,18)) AS bigint)",
    ),
}


class MissingColumnsError(ValueError):
    """Raised when the input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Input lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


@dataclass(frozen=True)
class TransactionSource:
    """Location and read options for a job's transaction data.

    Attributes:
        path: A file, directory or glob pattern.
        file_format: ``csv``, ``csv-lines`` or ``parquet``. ``csv`` allows line breaks in quoted
            values; ``csv-lines`` treats every line as a record.
        mapping: Standard header name to source column name, e.g. ``{"CustomerID": "Account"}``.
        date_formats: Spark datetime patterns to accept in addition to the two default formats.
        infer_types: Infer the types of extra CSV columns, at the cost of another pass. Otherwise
            they are read as strings and have punctuation stripped like any other text column.
    """

    path: str
    file_format: str = "csv"
    mapping: Mapping[str, str] = field(default_factory=dict)
    date_formats: Sequence[str] = ()
    infer_types: bool = False

    def __post_init__(self):
        if self.file_format not in INPUT_FORMATS:
            raise ValueError(f"file_format must be one of {', '.join(INPUT_FORMATS)}")
        if unknown := [
            header for header in self.mapping if header not in HEADER_COLUMNS
        ]:
            raise ValueError(
                f"Cannot map {', '.join(unknown)}, only {', '.join(HEADER_COLUMNS)}"
            )

    @property
    def needs_parsing(self) -> bool:
        """Whether reading requires CSV or date parsing, which costs more than a Parquet scan."""
        return self.file_format != "parquet" or bool(self.date_formats)

    def read(
        self, spark: SparkSession, required: Sequence[str] = REPORTING_HEADERS
    ) -> DataFrame:
        """Read raw rows with the standard column names and types; extra columns pass through.

        Empty fields and unparseable numbers become null, while ``NA`` is kept as a string.
        Fractional customer IDs are truncated. Raises :class:`MissingColumnsError` if a ``required``
        column is missing. A malformed record fails any action that reads it.
        """
        error = "raise_error(concat('Malformed record in ', record_file, ': ', record_text))"
        check = f"if(record_fault <=> 'malformed', {error}, true)"
        return (
            self.read_with_faults(spark, required)
            .where(check)
            .drop(*PARSE_ERROR_COLUMNS)
        )

    def read_with_faults(
        self, spark: SparkSession, required: Sequence[str] = REPORTING_HEADERS
    ) -> DataFrame:
        """Like :meth:`read`, but keep corrupt records and report their parse errors.

        ``record_fault`` is ``malformed`` for invalid quoting or a wrong field count (all values are
        then null), or ``bad_number`` for an unparseable number. Corrupt rows also include
        ``record_file`` and the raw ``record_text``. All three columns are null for other rows.
        """
        if self.file_format == "parquet":
            df = read_in_small_splits(
                spark, partial(self._parquet_rows, required=required)
            )
        else:
            df = self._csv_rows(spark, required)
        return with_iso_dates(_with_standard_types(df), self.date_formats)

    def _parquet_rows(self, spark: SparkSession, required: Sequence[str]) -> DataFrame:
        df = spark.read.parquet(self.path)
        columns = map_columns(df.columns, self.mapping)
        require_columns(columns, required)
        parse_error_exprs = "string(NULL)", "_metadata.file_path", "to_json(struct(*))"
        return df.selectExpr("*", *parse_error_exprs).toDF(
            *columns, *PARSE_ERROR_COLUMNS
        )

    def _csv_rows(self, spark: SparkSession, required: Sequence[str]) -> DataFrame:
        files = CsvFiles(spark, self.path, multi_line=self.file_format == "csv")
        columns = map_columns(files.header, self.mapping)
        require_columns(columns, required)
        fault_expr = "if(fields IS NULL, 'malformed', NULL)"
        df = files.records().selectExpr("fields.*", fault_expr, "file", "text")
        df = df.toDF(*columns, *PARSE_ERROR_COLUMNS)
        extra = [name for name in columns if name not in HEADER_COLUMNS.values()]
        return (
            df.withColumns(_infer_column_casts(df, extra))
            if self.infer_types and extra
            else df
        )


def _infer_column_casts(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return cast expressions for the string ``columns`` whose values all fit a narrower type."""
    candidates = [
        (name, dtype) for name in columns for dtype in reversed(_INFERRED_TYPES)
    ]
    checks = [
        f"every(try_cast({quoted(name)} AS {dtype}) IS NOT NULL)"
        f" FILTER (WHERE {quoted(name)} IS NOT NULL)"
        for name, dtype in candidates
    ]
    valid_casts = [
        cast for cast, valid in zip(candidates, df.selectExpr(checks).first()) if valid
    ]
    return {name: F.col(quoted(name)).try_cast(dtype) for name, dtype in valid_casts}


def _with_standard_types(df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    casts = {
        name: F.expr(conversion)
        for name, (target_type, conversion) in _CONVERSIONS.items()
        if dtypes.get(name, target_type) != target_type
    }
    cast_errors = [
        F.when(F.isnotnull(name) & value.isNull(), "bad_number")
        for name, value in casts.items()
    ]
    typed_df = df.withColumns(
        {**casts, "record_fault": F.coalesce("record_fault", *cast_errors)}
    )
    is_corrupt = F.isnotnull("record_fault")
    return typed_df.withColumns(
        {name: F.when(is_corrupt, F.col(name)) for name in PARSE_ERROR_COLUMNS[1:]}
    )


def with_iso_dates(df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Normalize ``invoice_date`` values that match one of ``date_formats`` to ISO format."""
    if not date_formats:
        return df
    return df.withColumn(
        "invoice_date", normalize_to_iso(F.col("invoice_date"), date_formats)
    )


def quarantine_corrupt_records(df: DataFrame, commit: Commit) -> DataFrame:
    """Write corrupt records to the ``unreadable`` table and return the remaining rows."""
    commit.write(
        "unreadable", df.where("record_fault IS NOT NULL").select(*PARSE_ERROR_COLUMNS)
    )
    return df.where("record_fault IS NULL").drop(*PARSE_ERROR_COLUMNS)


def map_columns(source_columns: Sequence[str], mapping: Mapping[str, str]) -> list[str]:
    """Return the standard column name for each of ``source_columns``.

    A mapped column matches only its mapped name; any other matches its standard header or column
    name. If a name is duplicated, the first occurrence is used. An extra column whose name is
    reserved or already in use, such as ``Year``, is prefixed with ``source_``.
    """
    aliases = {}
    for header, column in HEADER_COLUMNS.items():
        if header not in mapping:
            aliases[header] = aliases[column] = column
    aliases.update(
        {source: HEADER_COLUMNS[header] for header, source in mapping.items()}
    )

    columns: list[str] = []
    reserved_names = {"", *HEADER_COLUMNS.values(), *DERIVED_COLUMNS}
    for name in source_columns:
        column = aliases.get(name)
        if column is None or column in columns:
            column = name
            while column.lower() in reserved_names:
                column = f"source_{column}"
            reserved_names.add(column.lower())
        columns.append(column)
    return columns


def require_columns(columns: Sequence[str], required: Sequence[str]) -> None:
    """Raise :class:`MissingColumnsError` if a ``required`` header has no match in ``columns``."""
    if missing := [
        header for header in required if HEADER_COLUMNS[header] not in columns
    ]:
        raise MissingColumnsError(missing)


def write_transactions(
    df: DataFrame, path: str, compression: str | None = None
) -> None:
    """Write raw transactions as CSV files with the standard header. ``path`` must not exist."""
    headers = {column: header for header, column in HEADER_COLUMNS.items()}
    writer = df.withColumnsRenamed(headers).write
    writer.csv(path, header=True, compression=compression, **CSV_DIALECT)
