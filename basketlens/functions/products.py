"""Product classification by description. Keywords match as substrings, even inside a word."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase keywords that identify ledger entries that are not product sales.
NON_PRODUCT_KEYWORDS = (
    "damaged",
    "sample",
    "postage",
    "lost",
    "found",
    "check",
    "adjustment",
)

# Maps uppercase keywords to categories, in order of precedence. The default is Regular.
CATEGORY_KEYWORDS = {"GIFT": "Gift", "SET": "Set"}


def non_product_keyword(
    description: Column | str, keywords: Sequence[str] = NON_PRODUCT_KEYWORDS
) -> Column:
    """Return the first of ``keywords`` found in the description, or null if none match."""
    lowercased = F.lower(description)
    return F.coalesce(*[F.when(lowercased.contains(word), word) for word in keywords])


def product_category(description: Column | str) -> Column:
    """Classify a product as Gift, Set or Regular based on its description."""
    uppercased = F.upper(description)
    matches = [
        F.when(uppercased.contains(word), name)
        for word, name in CATEGORY_KEYWORDS.items()
    ]
    return F.coalesce(*matches, F.lit("Regular"))
