"""Column expression tests covering edge cases and parity with plain Python."""

import csv
import io
import sys
import unicodedata
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.functions import csv_fields, dates, formatting, money, products, text
from tests.awkward_data import BAD_DATES, DESCRIPTIONS, STOCK_CODES
from tests.support import evaluate

ALPHABET = "aZ9_ -!\t\n\x1f\x85\xa0\u200b\u3000\u0301éß½茶𝐀🌿"


def remove_punctuation(value):
    allowed_chars = [
        c
        for c in value
        if unicodedata.category(c)[0] in "LN" or c == "_" or c.isspace()
    ]
    return "".join(allowed_chars)


def test_whitespace_matches_str_isspace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_scoring_and_reporting_text_differ_in_trailing_whitespace(spark):
    values = ["MUG !", "MUG -", "\tCAFÉ - MUG_2 !", "???", None]
    scoring = evaluate(spark, text.scoring_text("x"), x=values)
    reporting = evaluate(spark, text.reporting_text("x"), x=values)
    assert scoring == ["MUG", "MUG", "CAFÉ  MUG_2", "", None]
    assert reporting == ["MUG ", "MUG ", "CAFÉ  MUG_2 ", "", None]


@given(st.lists(st.text(ALPHABET, max_size=6), min_size=80))
def test_text_cleaning_matches_python(spark, generated):
    values = [*generated, *DESCRIPTIONS, *STOCK_CODES, *map(chr, range(0x250))]
    actual = evaluate(
        spark, F.array(text.scoring_text("x"), text.reporting_text("x")), x=values
    )
    assert actual == [
        [remove_punctuation(value).strip(), remove_punctuation(value.strip())]
        for value in values
    ]


def test_parses_only_the_two_supported_date_formats(spark):
    valid_dates = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        "03/10/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    invalid_dates = [
        *BAD_DATES,
        "4/31/2024 9:05",
        "3/7/2024 9:5",
        "2024-03-07",
        "",
        None,
    ]
    parsed = evaluate(
        spark, dates.parse_invoice_date(F.col("x")), x=[*valid_dates, *invalid_dates]
    )
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]


def test_day_counts_ignore_dst_transitions(spark):
    intervals = {
        "start": ["2024-01-01 23:00", "2024-03-09 12:00", "2024-03-10 02:30"],
        "end": ["2024-01-02 01:00", "2024-03-10 12:00", "2024-03-11 02:45"],
    }
    start, end = (F.col(name).cast("timestamp_ntz") for name in intervals)
    assert evaluate(spark, dates.calendar_days(start, end), **intervals) == [1, 1, 1]
    assert evaluate(spark, dates.elapsed_days(start, end), **intervals) == [0, 1, 1]


def test_seasons(spark):
    seasons = evaluate(
        spark, dates.season(F.col("month")), month=[12, 2, 3, 8, 9, None]
    )
    assert seasons == ["Winter", "Winter", "Spring", "Summer", "Autumn", "Autumn"]


def test_line_totals_are_exact(spark):
    prices = [0.1 + 0.2, 1.0000005, 4e-7]
    totals = evaluate(spark, money.line_total(), quantity=[3, 2, 9], unit_price=prices)
    assert totals == [Decimal("0.9"), Decimal("2.000002"), 0]


def test_spend_tier_lower_bounds_are_inclusive(spark):
    spend = [Decimal(value) for value in ("99.999999", "100", "999.99", "1000")]
    tiers = evaluate(spark, money.spend_tier(F.col("spend")), spend=spend)
    assert tiers == ["Low", "Medium", "Medium", "High"]


@given(st.lists(st.tuples(st.integers(0, 10**24), st.integers(1, 10**12)), min_size=20))
def test_mean_to_cents_rounds_exact_value_half_to_even(spark, generated):
    # Two exact ties, and a mean that only appears to be a tie when rounded to six decimals.
    cases = [(125_000, 1), (135_000, 1), (125_000_001, 1000), *generated]
    totals = [Decimal(total).scaleb(-6) for total, _ in cases]
    counts = [n for _, n in cases]
    means = evaluate(
        spark, money.mean_to_cents(F.col("t"), F.col("n")), t=totals, n=counts
    )
    assert means == [round(Fraction(total, 10**6 * count), 2) for total, count in cases]


def test_formats_dollars_and_counts(spark):
    amounts = [
        Decimal(value) for value in ("0", "0.005", "0.015", "1234.5", "1234567.125001")
    ]
    formatted = evaluate(spark, formatting.format_dollars("x"), x=amounts)
    assert formatted == ["$0.00", "$0.00", "$0.02", "$1,234.50", "$1,234,567.13"]
    assert evaluate(spark, formatting.format_count("x"), x=[0, 12345]) == [
        "0",
        "12,345",
    ]


def test_format_decimal_matches_python_float_formatting(spark):
    numbers = [cents / 100 for cents in (*range(3000), 120_025)]
    expression = F.array(
        formatting.format_decimal(F.col("x"), 1),
        formatting.format_decimal(F.col("x"), 0),
    )
    assert evaluate(spark, expression, x=numbers) == [
        [f"{x:.1f}", f"{x:.0f}"] for x in numbers
    ]


def test_keywords_match_substrings_in_precedence_order(spark):
    descriptions = [
        "CHECKED SCARF",
        "found damaged",
        "POST CARD",
        "set of gifts",
        "ROSETTE",
    ]
    keywords = evaluate(spark, products.non_product_keyword("x"), x=descriptions)
    categories = evaluate(spark, products.product_category("x"), x=descriptions)
    assert keywords == ["check", "damaged", None, None, None]
    assert categories == ["Regular", "Regular", "Regular", "Gift", "Set"]


@given(
    st.lists(
        st.lists(st.text('a ,"é\\', max_size=5), min_size=1, max_size=5), min_size=40
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, csv_fields.split_fields(F.col("x")), x=lines) == records * 2


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"a', 'a"', '"a"b', ' "a"', 'a,"b""', '"a"",b', '"""']
    assert evaluate(spark, csv_fields.split_fields(F.col("x")), x=lines) == [
        None
    ] * len(lines)
