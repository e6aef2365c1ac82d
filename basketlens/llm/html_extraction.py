"""Extract the main text of web pages as the maximum-scoring contiguous span of tokens.

Words score positive and tags negative, so the best span is where text is dense and markup is sparse
(Pasternack and Roth, "Extracting article text from the web with maximum subsequence segmentation",
2009). Token weights are learned: the more often tokens of a given kind and region occur in the main
text of labelled pages, the higher a word's reward and the lower a tag's penalty.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import map_texts, rebatch_by_size
from basketlens.llm.kernels.page_tokens import (
    FURNITURE_TAG,
    FURNITURE_TEXT,
    LINK_TEXT,
    TITLE_TEXT,
    Page,
    read_page,
)

# Maps (token kind, region) to (count within main text, total count).
TokenCounts = Mapping[tuple[str, str], tuple[int, int]]

# Regions inside and outside the article element, or the densest element if there is no article.
_MARKUP_REGIONS = ("in article", "beside article")
_DENSITY_REGIONS = ("in densest", "beside densest")

# Prior probability that a token in each region is main text, used to smooth the labelled counts.
_PRIOR_PROBS = dict(zip(_MARKUP_REGIONS + _DENSITY_REGIONS, (0.98, 0.02, 0.95, 0.25)))
_PRIOR_PROBS_OUTSIDE_DENSEST = {
    TITLE_TEXT: 0.95,
    LINK_TEXT: 0.1,
    FURNITURE_TEXT: 0.01,
    FURNITURE_TAG: 0.5,
}
_PRIOR_TOKENS = 20
# Number of words that offset one tag's penalty when both have a main-text probability of 0.5.
_WORDS_PER_TAG = 3.25


def learn_token_counts(pages_df: DataFrame, max_pages: int = 5000) -> TokenCounts:
    """Count main-text and total tokens in a hash-based sample of about ``max_pages`` pages.

    A page is labelled if its markup identifies the article with ``<article>``, ``<main>`` or, for
    manual labels, the ``data-main-text`` attribute. Unlabelled pages are skipped. Each page is
    counted again with the article markup ignored, to learn weights for pages that have none.
    The result has at most a few hundred (kind, region) keys.
    """

    def count_tokens(batches):
        main_counts, total_counts = Counter(), Counter()
        for batch in rebatch_by_size(batches, "html"):
            for page in map(read_page, batch["html"].to_pylist()):
                text_idx = [
                    i for i in page.article or () if page.texts[i] and page.sizes[i]
                ]
                if not text_idx:
                    continue
                for features in _features(page), _features(page._replace(article=None)):
                    for i, (feature, size) in enumerate(zip(features, page.sizes)):
                        total_counts[feature] += size
                        main_counts[feature] += size * (
                            text_idx[0] <= i <= text_idx[-1]
                        )
        if total_counts:
            columns = [
                *zip(*total_counts),
                [main_counts[feature] for feature in total_counts],
                [*total_counts.values()],
            ]
            yield pa.record_batch(
                [*map(list, columns)], ["kind", "place", "within", "seen"]
            )

    is_sampled = F.pmod(F.xxhash64("html"), F.lit(max(pages_df.count(), 1))) < max_pages
    counts_df = (
        pages_df.where(F.col("html").isNotNull() & is_sampled)
        .select(F.make_valid_utf8("html").alias("html"))
        .mapInArrow(count_tokens, "kind string, place string, within long, seen long")
        .groupBy("kind", "place")
        .agg(F.sum("within"), F.sum("seen"))
    )
    return {
        (kind, region): (n_main, n_total)
        for kind, region, n_main, n_total in counts_df.collect()
    }


def extract_main_text(pages_df: DataFrame, counts: TokenCounts) -> DataFrame:
    """Add ``text``, the main text of the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed
    and joined with newlines. Ads, forms and other boilerplate inside the best span are dropped, as
    are nested articles and sections with headings such as "Comments". Ties go to the first span.

    Null, empty and boilerplate-only pages produce an empty string. Pages of any length are
    processed row by row without a shuffle, so duplicates are preserved and empty input gives empty
    output. Existing ``text`` and ``n_chars`` columns are overwritten; other columns are kept.
    """

    def extract_batch(html_batch):
        weights = _TokenWeightCache(counts)
        texts = [
            _main_text(read_page(source), weights) for source in html_batch.to_pylist()
        ]
        return pa.array(texts, pa.string())

    extracted_df = pages_df.withColumn(
        "text", map_texts(extract_batch, "html", "string")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def token_weight(kind: str, region: str, counts: TokenCounts) -> float:
    """Return the score of one word (always positive) or one tag (always negative)."""
    prior = _PRIOR_PROBS[region]
    if region == _DENSITY_REGIONS[1]:
        prior = _PRIOR_PROBS_OUTSIDE_DENSEST.get(kind, prior)
    n_main, n_total = counts.get((kind, region), (0, 0))
    prob = (n_main + prior * _PRIOR_TOKENS) / (n_total + _PRIOR_TOKENS)
    return (
        _WORDS_PER_TAG * math.log(prob) if kind.startswith("<") else -math.log1p(-prob)
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the maximum-sum index range (Kadane's algorithm); empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = range(start, end)
            best_sum = running_sum
    return best_span


class _TokenWeightCache(dict):
    """Lazily computed token weights, keyed by (kind, region)."""

    def __init__(self, counts: TokenCounts):
        self.counts = counts

    def __missing__(self, feature: tuple[str, str]) -> float:
        return self.setdefault(feature, token_weight(*feature, self.counts))


def _features(page: Page) -> list[tuple[str, str]]:
    span, (inside, outside) = page.article, _MARKUP_REGIONS
    if span is None:
        span, (inside, outside) = page.densest, _DENSITY_REGIONS
    return [
        (kind, inside if i in span else outside) for i, kind in enumerate(page.kinds)
    ]


def _main_text(page: Page, weights: _TokenWeightCache) -> str:
    span = find_max_subarray(
        weights[feature] * size for feature, size in zip(_features(page), page.sizes)
    )
    groups = groupby(
        page.texts[span.start : span.stop], key=lambda text: text is not None
    )
    blocks = (" ".join("".join(texts).split()) for is_text, texts in groups if is_text)
    return "\n".join(filter(None, blocks))
