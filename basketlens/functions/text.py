"""Unicode-aware text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in spreadsheets and exports.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Whitespace: separator control characters and Unicode category Z.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Punctuation: anything except letters, numbers, underscores and whitespace. Java's \w and \s are
# ASCII-only, so using them would also remove accented letters.
PUNCTUATION = r"[^\p{L}\p{N}_\t-\r\x1C-\x1F\x85\p{Z}]"

# Most text has only ASCII letters, digits, spaces and hyphens; a fast path halves its cleaning cost.
_PLAIN_TEXT_PATTERN = r"\A[\w -]*+\z"

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving internal whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_punctuation(text: Column | str) -> Column:
    """Remove punctuation, symbols and combining marks. Empty results are not converted to null."""
    return F.regexp_replace(text, PUNCTUATION, "")


def scoring_text(text: Column | str) -> Column:
    """Clean text for scoring: remove punctuation, then trim (``"MUG !"`` -> ``"MUG"``)."""
    fast_path = F.trim(F.replace(text, F.lit("-")))
    return F.when(F.rlike(text, F.lit(_PLAIN_TEXT_PATTERN)), fast_path).otherwise(
        strip_text(remove_punctuation(text))
    )


def reporting_text(text: Column | str) -> Column:
    """Clean text for reporting: trim, then remove punctuation (``"MUG !"`` -> ``"MUG "``)."""
    fast_path = F.replace(F.trim(text), F.lit("-"))
    return F.when(F.rlike(text, F.lit(_PLAIN_TEXT_PATTERN)), fast_path).otherwise(
        remove_punctuation(strip_text(text))
    )


def is_missing_marker_sql(expression: str) -> str:
    """Build a SQL predicate testing whether ``expression`` equals a missing-value marker."""
    return f"{expression} IN ({_MARKER_LIST})"
