"""A splittable CSV reader that assigns every line to exactly one record, regardless of splits.

Spark's CSV source cannot both split files and allow line breaks in values. In ``multiLine`` mode
it also rewrites line endings, and one stray quote can consume the rest of a file. This module
reads lines with the text source, merges lines that end inside quotes with the following ones, and
parses the records with ``from_csv``. All files stay splittable, regardless of content.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import with_column_evaluated_once
from basketlens.sizing import read_in_fixed_splits, split_size
from basketlens.sources.scratch import materialize

# Embedded quotes are escaped by doubling; leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A quote left open for more than this many lines is treated as a stray quote.
MAX_RECORD_LINES = 10_000

# Maximum number of multi-line record line IDs to broadcast; above this, use a regular join.
_BROADCAST_LINES = 1_000_000

# A quote only opens a quoted value at the start of a field, so 12" PLATE needs no quoting.
_INSIDE_QUOTES = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?>{_INSIDE_QUOTES}"|(?!")[^,\n]*+)'
_ENDS_INSIDE_QUOTES = rf"\A(?:{_FIELD},)*+{_INSIDE_QUOTES}\z"


class CsvFiles:
    """Reader for the CSV files at a path, which must all have the same ``header``.

    A record ends at LF or CRLF outside quotes. If ``multi_line`` is false, every line break ends
    a record.
    """

    def __init__(self, spark: SparkSession, path: str, multi_line: bool = True):
        def read_lines(session: SparkSession) -> DataFrame:
            metadata_exprs = (
                "_metadata.file_path AS file",
                "_metadata.file_block_start AS split",
            )
            return session.read.text(path, lineSep="\n").selectExpr(
                *metadata_exprs, "value AS line"
            )

        self._lines = read_in_fixed_splits(spark, read_lines, split_size(spark))
        file_summaries = _describe_files(self._lines, multi_line)
        self._header_lines = sorted({summary.header for summary in file_summaries})
        self._multi_line_files = [
            summary.file for summary in file_summaries if summary.has_open_line
        ]
        self.header = _get_common_header(self._header_lines)

    def records(self) -> DataFrame:
        """Return ``file``, ``text`` and ``fields`` per record, skipping blank lines and headers.

        ``fields`` is a struct with one string per header column, with empty values as null. The
        whole struct is null if the record has malformed quoting or the wrong number of fields.
        """
        width = len(self.header)
        is_multi_line = F.col("file").isin(self._multi_line_files)
        records_df = self._lines.where(~is_multi_line).select("file", "line")
        if self._multi_line_files:
            records_df = records_df.union(
                _merge_multiline_records(self._lines.where(is_multi_line), width)
            )
        text = F.col("text")
        records_df = with_column_evaluated_once(
            records_df, "text", _strip_trailing_cr(F.col("line"))
        ).drop("line")
        schema = ", ".join(f"field_{index} string" for index in range(width))
        fields = F.when(
            _has_field_count(text, width), F.from_csv(text, schema, CSV_DIALECT)
        )
        data_df = records_df.where(~text.isin("", *self._header_lines))
        return with_column_evaluated_once(data_df, "fields", fields)


def _describe_files(lines: DataFrame, multi_line: bool) -> list:
    """Collect each file's first non-blank line and whether any of its lines ends inside quotes."""
    ends_inside_quotes = F.lit(multi_line) & _has_unclosed_quote(F.col("line"))
    return (
        lines.where(~F.col("line").isin("", "\r"))
        .withColumn("n", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(
            _strip_trailing_cr(F.min_by("line", F.struct("split", "n"))).alias(
                "header"
            ),
            # Using bool_or instead of collect_set would force a sort-based aggregation.
            F.array_max(F.collect_set(ends_inside_quotes)).alias("has_open_line"),
        )
        .collect()
    )


def _get_common_header(header_lines: list[str]) -> list[str]:
    try:
        headers = {tuple(next(csv.reader([line]))) for line in header_lines}
    except csv.Error as error:
        raise ValueError(
            "Unreadable CSV header; lines must end in LF or CRLF"
        ) from error
    if len(headers) > 1:
        raise ValueError(
            f"A CSV header does not conform to the others: {header_lines[:3]}"
        )
    return list(headers.pop()) if headers else []


def _count_char(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _has_odd_quotes(line: Column) -> Column:
    return _count_char(line, '"') % 2 == 1


def _has_unclosed_quote(line: Column) -> Column:
    return _has_odd_quotes(line) & line.rlike(_ENDS_INSIDE_QUOTES)


def _has_field_count(text: Column, width: int) -> Column:
    is_well_formed = text.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{width - 1}}}\z")
    return F.when(text.contains('"'), is_well_formed).otherwise(
        _count_char(text, ",") == width - 1
    )


def _merge_multiline_records(lines: DataFrame, width: int) -> DataFrame:
    """Merge the lines of each multi-line record into a single row.

    Lines that would not form a record of ``width`` fields are left unmerged, so a stray quote only
    corrupts its own line. Only lines with an odd number of quotes are sorted per file.
    """
    # Splits are stable across scans, so each line always gets the same ID.
    lines = lines.withColumn("serial", F.monotonically_increasing_id())
    record_lines_df = materialize(_find_multiline_record_lines(lines))
    if record_lines_df.count() <= _BROADCAST_LINES:
        record_lines_df = F.broadcast(record_lines_df)
    grouped_df = (
        lines.join(record_lines_df, "serial")
        .groupBy("file", "first")
        .agg(F.sort_array(F.collect_list(F.struct("n", "line")))["line"].alias("lines"))
    )
    merged_text = F.array_join("lines", "\n")
    is_valid_record = _has_field_count(_strip_trailing_cr(merged_text), width)
    records = F.when(is_valid_record, F.array(merged_text)).otherwise(F.col("lines"))
    single_line_df = lines.join(record_lines_df, "serial", "left_anti").select(
        "file", "line"
    )
    return single_line_df.union(grouped_df.select("file", F.explode(records)))


def _find_multiline_record_lines(lines: DataFrame) -> DataFrame:
    """Return ``serial``, line number ``n`` and span start ``first`` for lines in quoted spans."""
    line = F.col("line")
    split_keys = ["file", "split"]
    odd_quote_line_id = F.when(_has_odd_quotes(line), F.col("serial")).alias("odd")
    line_counts_df = materialize(
        lines.groupBy(
            *split_keys, odd_quote_line_id, _has_unclosed_quote(line).alias("can_open")
        ).agg(F.count("*").alias("size"), F.max("serial").alias("end"))
    )
    cumulative_lines = F.sum("size").over(Window.partitionBy("file").orderBy("split"))
    splits_df = materialize(
        line_counts_df.groupBy(split_keys)
        .agg(F.sum("size").alias("size"), F.max("end").alias("end"))
        .withColumn("shift", cumulative_lines - F.col("end"))
    )
    odd_quote_df = line_counts_df.where("odd IS NOT NULL").join(
        splits_df.select(*split_keys, "shift"), split_keys
    )
    spans_df = _find_quoted_spans(
        odd_quote_df.selectExpr("file", "odd + shift AS n", "can_open")
    )
    span_lines_df = spans_df.selectExpr(
        "file", "first", "explode(sequence(first, last)) AS n"
    )
    split_starts_df = splits_df.selectExpr(
        "file", "end + shift - size + 1 AS n", "shift"
    )
    split_offset = F.last("shift", True).over(
        Window.partitionBy("file").orderBy("n", "first")
    )
    return (
        span_lines_df.unionByName(split_starts_df, allowMissingColumns=True)
        .select((F.col("n") - split_offset).alias("serial"), "n", "first")
        .where("first IS NOT NULL")
    )


def _find_quoted_spans(odd_quote_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multi-line quoted span.

    A line with an odd number of quotes closes the open span, or otherwise starts one if
    ``can_open`` is true. Consecutive ``can_open`` lines therefore alternately open and close spans.
    """
    file_window = Window.partitionBy("file").orderBy("n")
    position = F.row_number().over(file_window)
    last_non_opening_position = F.max(
        F.when(~F.col("can_open"), F.col("place")).otherwise(0)
    ).over(file_window)
    return (
        odd_quote_df.withColumns(
            {"place": position, "last": F.lead("n").over(file_window)}
        )
        .withColumn("opens", (F.col("place") - last_non_opening_position) % 2 == 1)
        .where(f"opens AND last - n < {MAX_RECORD_LINES}")
        .selectExpr("file", "n AS first", "last")
    )
