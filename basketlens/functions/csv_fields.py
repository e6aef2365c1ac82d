"""Strict parsing of CSV lines stored as table rows.

``from_csv`` requires a single schema for all rows and silently repairs stray quotes. Each uploaded
file has its own header and malformed lines must be reported, so lines are split by regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.functions.text import MISSING_MARKERS

# A field either contains no double quotes or is quoted, with inner quotes escaped by doubling.
# Possessive quantifiers keep matching linear and avoid recursion on very long lines.
_FIELD = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
CSV_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Accepted numeric formats.
QUANTITY_PATTERN = r"\A-?[0-9]{1,9}\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
DECIMAL_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(CSV_LINE_PATTERN), F.transform(raw_fields, _unquote)
    )


def parse_header_fields(line: Column) -> Column:
    """Parse a header line into column names, ignoring a leading byte-order mark (BOM)."""
    return split_fields(F.regexp_replace(line, r"\A\uFEFF", ""))


def parse_data_fields(line: Column) -> Column:
    """Parse a data line into values, mapping empty fields and missing-value markers to null."""
    return F.transform(
        split_fields(line),
        lambda field: F.when(~field.isin("", *MISSING_MARKERS), field),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
