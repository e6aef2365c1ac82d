"""Date and calendar helpers. Timestamps are ``timestamp_ntz``, so the session zone is ignored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyy-MM-dd HH:mm:ss and M/d/yyyy H:mm. Year 0 is not a valid calendar year.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
MONTH_FIRST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"

# Month numbers by season; unlisted months default to Autumn.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}


def parse_invoice_date(text: Column) -> Column:
    """Parse an ISO or month-first timestamp. Return null for other formats and invalid dates."""
    year_first = F.regexp_replace(text, MONTH_FIRST_DATE_PATTERN, "$3-$1-$2 $4")
    normalized = F.when(text.rlike(ISO_DATE_PATTERN), text).when(
        text.rlike(MONTH_FIRST_DATE_PATTERN), year_first
    )
    return normalized.try_cast("timestamp_ntz")


def normalize_to_iso(text: Column, patterns: Sequence[str]) -> Column:
    """Convert strings matching any of the datetime ``patterns`` to ISO format.

    Other strings are left unchanged. Time fields missing from a pattern default to 0.
    """
    return F.coalesce(
        *[_parse_timestamp(text, pattern).cast("string") for pattern in patterns], text
    )


def _parse_timestamp(text: Column, pattern: str) -> Column:
    # Parse as UTC because the local time may fall in a DST gap in the session time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    ts = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.unix_seconds(instant)
    )
    # Spark matches quoted literals such as 'T' case-insensitively, so enforce the exact case.
    for literal in pattern.split("'")[1::2]:
        ts = F.when(text.contains(literal), ts)
    return ts


def season(month: Column) -> Column:
    """Map a month number (1-12) to Winter, Spring, Summer or Autumn."""
    matches = [
        F.when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()
    ]
    return F.coalesce(*matches, F.lit("Autumn"))


def year_month(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``, which sorts chronologically."""
    return F.substring(F.to_date(ts).cast("string"), 1, 7)


def calendar_days(start: Column, end: Column) -> Column:
    """Count calendar days between two timestamps: 23:00 to 01:00 the next day is 1."""
    return F.datediff(end, start).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps: 23:00 to 01:00 the next day is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")
