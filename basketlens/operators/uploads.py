"""Process many uploaded CSV files, each with its own header, as one table of lines.

Files are never collected whole: each line is joined to its file's layout and parsed independently,
so even a very large upload is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions import csv_fields
from basketlens.functions.columns import with_column_evaluated_once
from basketlens.functions.dates import parse_invoice_date
from basketlens.operators.cleaning import valid_lines
from basketlens.operators.joins import join_lookup
from basketlens.operators.reporting import compute_reporting_customer_metrics
from basketlens.schema import HEADER_COLUMNS, REPORTING_HEADERS
from basketlens.sizing import repartition_if_small
from basketlens.sources.scratch import materialize

# Header names that an uploader can override through the <name>_column column.
MAPPED_HEADERS = ("CustomerID", "InvoiceDate", "Quantity", "UnitPrice", "Description")

VALUE_COLUMNS = (
    *[
        column
        for header, column in HEADER_COLUMNS.items()
        if header in REPORTING_HEADERS
    ],
    "other_fields",
)

_NUMERIC_PATTERNS = {
    "quantity": csv_fields.QUANTITY_PATTERN,
    "unit_price": csv_fields.DECIMAL_PATTERN,
    "customer_id": csv_fields.DECIMAL_PATTERN,
}


def parse_file_headers(upload_lines: DataFrame) -> DataFrame:
    """Return each non-empty upload's ``header`` (null if unparseable) and ``data_lines`` count."""
    line_counts = upload_lines.groupBy("upload_id").agg(
        F.expr("count_if(line_no > 1) AS data_lines")
    )
    headers = upload_lines.where("line_no = 1").select(
        "upload_id", csv_fields.parse_header_fields(F.col("line_text")).alias("header")
    )
    return line_counts.join(headers, "upload_id", "left")


def resolve_file_layouts(uploads: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Apply each upload's column mapping to its header.

    A layout holds the validation result, the column count (``width``) and the 1-based positions
    of the required columns (``places``) and remaining columns (``other_places``). Names must
    match exactly, and duplicate names resolve to their first occurrence.
    """
    positions = []
    for header in REPORTING_HEADERS:
        source_name = F.lit(header)
        if header in MAPPED_HEADERS:
            source_name = F.coalesce(f"{HEADER_COLUMNS[header]}_column", source_name)
        positions.append(F.coalesce(F.array_position("header", source_name), F.lit(0)))
    missing_headers = [
        F.expr(f"if(places[{index}] = 0, '{header}', NULL)")
        for index, header in enumerate(REPORTING_HEADERS)
    ]
    return (
        uploads.join(parse_file_headers(upload_lines), "upload_id", "left")
        .withColumn("places", F.array(positions).cast("array<int>"))
        .select(
            "upload_id",
            (F.array_min("places") > 0).alias("accepted"),
            F.concat_ws(", ", *missing_headers).alias("missing_columns"),
            F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
            F.array_size("header").alias("width"),
            "places",
            F.expr(
                "array_except(sequence(1, array_size(header)), places) AS other_places"
            ),
        )
    )


def get_header_validation_results(layouts: DataFrame) -> DataFrame:
    """Return each upload's ``accepted`` flag, ``missing_columns`` and ``data_lines`` count."""
    return layouts.select("upload_id", "accepted", "missing_columns", "data_lines")


def parse_lines(upload_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse the data lines of accepted uploads into typed columns, given materialized layouts.

    ``status`` is ``ok``, ``malformed`` (invalid quoting or a wrong field count) or
    ``bad_number``. Lines that fail to parse have null values. All keep their ``line_text``.
    """
    accepted_layouts = layouts.where("accepted").drop("accepted", "missing_columns")
    field_exprs = {
        HEADER_COLUMNS[header]: F.expr(f"get(fields, places[{index}] - 1)")
        for index, header in enumerate(REPORTING_HEADERS)
    }
    field_exprs["other_fields"] = F.expr(
        "transform(other_places, place -> get(fields, place - 1))"
    )
    status = F.when(F.expr("NOT array_size(fields) <=> width"), "malformed")
    for name, pattern in _NUMERIC_PATTERNS.items():
        status = status.when(~F.col(name).rlike(pattern), "bad_number")
    extracted = _split_lines(upload_lines, accepted_layouts).withColumns(field_exprs)
    lines_with_status = with_column_evaluated_once(
        extracted, "status", status.otherwise("ok")
    )
    values = {name: F.col(name) for name in VALUE_COLUMNS} | {
        "quantity": F.col("quantity").try_cast("int"),
        "unit_price": F.col("unit_price").try_cast("double"),
        "customer_id": F.substring_index("customer_id", ".", 1).try_cast("bigint"),
    }
    is_ok = F.col("status") == "ok"
    typed_struct = F.when(
        is_ok, F.struct([value.alias(name) for name, value in values.items()])
    )
    return with_column_evaluated_once(lines_with_status, "typed", typed_struct).select(
        "upload_id", "line_no", "status", "typed.*", "line_text"
    )


def _split_lines(upload_lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Join data lines to their file's metadata and split each into ``fields``."""
    data_lines = repartition_if_small(
        upload_lines.where("line_no > 1"), "upload_id", "line_no"
    )
    lines = join_lookup(data_lines, file_metadata, "upload_id", "data_lines")
    return with_column_evaluated_once(
        lines, "fields", csv_fields.parse_data_fields(F.col("line_text"))
    )


def get_valid_upload_lines(
    parsed: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the valid lines of all uploads, deduplicated on all fields within each upload."""
    rows = parsed.where("status = 'ok'").select("upload_id", *VALUE_COLUMNS)
    return valid_lines(rows, date_formats=date_formats)


def compute_upload_customer_metrics(
    parsed: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Compute customer reporting metrics from each upload's own outlier fences and latest sale."""
    return compute_reporting_customer_metrics(
        get_valid_upload_lines(parsed, date_formats), by="upload_id"
    )


def infer_column_types(upload_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values in each column of each file."""
    headers = materialize(parse_file_headers(upload_lines).where("header IS NOT NULL"))
    widths = headers.select(
        "upload_id", "data_lines", F.array_size("header").alias("width")
    )
    type_counts = (
        _split_lines(upload_lines, widths)
        .where("array_size(fields) = width")
        .select("upload_id", F.posexplode("fields").alias("place", "value"))
        .withColumn("kind", _infer_value_type(F.col("value")))
        .groupBy("upload_id", "place")
        .agg(
            F.count("value").alias("present"),
            F.expr("count_if(value IS NULL) AS missing"),
            F.expr("count_if(kind = 'bigint') AS integers"),
            F.expr("count_if(kind = 'double') AS fractions"),
            F.expr("count_if(kind = 'timestamp') AS times"),
        )
    )
    inferred_type = """CASE present
        WHEN 0 THEN 'string'
        WHEN integers THEN 'bigint'
        WHEN integers + fractions THEN 'double'
        WHEN times THEN 'timestamp'
        ELSE 'string' END"""
    return (
        headers.select(
            "upload_id", F.posexplode("header").alias("place", "column_name")
        )
        .join(type_counts, ["upload_id", "place"], "left")
        .selectExpr(
            "upload_id",
            "place + 1 AS position",
            "column_name",
            f"{inferred_type} AS inferred_type",
            "coalesce(present, 0) AS present",
            "coalesce(missing, 0) AS missing",
        )
    )


def _infer_value_type(value: Column) -> Column:
    return (
        F.when(value.rlike(csv_fields.INTEGER_PATTERN), "bigint")
        .when(value.rlike(csv_fields.DECIMAL_PATTERN), "double")
        .when(parse_invoice_date(value).isNotNull(), "timestamp")
    )
