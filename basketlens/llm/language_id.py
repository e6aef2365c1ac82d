"""Compression-based language identification: predict the language with the shortest code length.

Spark counts byte n-grams per language. The counts are built into size-bounded context trees, which
are broadcast and never updated during scoring, so each text is scored independently.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.batches import map_texts, rebatch_by_size
from basketlens.llm.kernels.arrays import Ragged
from basketlens.llm.kernels.ppm import (
    Level,
    byte_grams,
    code_lengths,
    build_context_tree,
    gram_mask,
    normalize_letters,
)
from basketlens.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_COUNTED_BYTES = 4 << 20
_PREDICTION = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "bits_per_byte": pa.float64(),
}


class LanguageModels(NamedTuple):
    order: int
    trees: dict[str, list[Level]]


@scratch_scope()
def fit_languages(
    docs: DataFrame,
    order: int = 4,
    max_documents: int = 20_000,
    max_grams: int = 1_000_000,
) -> LanguageModels:
    """Fit one model per ``lang`` on ``text``. Rows with a null in either add no training data.

    About ``max_documents`` rows per language are sampled by text hash; duplicate rows count each
    time. Contexts are up to ``order`` bytes long. The trees hold at most ``max_grams`` n-grams in
    total, which bounds the broadcast size: a language that exceeds its quota has its rarest n-grams
    pruned and backs off to shorter contexts for them.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled_df = docs.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().collect())
    if not doc_counts:
        return LanguageModels(order, {})
    is_sampled = (
        F.pmod(F.xxhash64("text"), _lookup_by_language(doc_counts)) < max_documents
    )
    counts_df = materialize(_count_grams(labelled_df.where(is_sampled), order))
    min_counts = _pruning_thresholds(counts_df, max_grams // len(doc_counts))
    frequent_grams = (
        counts_df.where(F.col("count") >= _lookup_by_language(min_counts))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for lang in sorted(min_counts):
        grams = frequent_grams.filter(pc.field("lang") == lang)
        levels = [
            grams.filter(grams["order"].to_numpy() == depth)
            for depth in range(order + 1)
        ]
        trees[lang] = build_context_tree(
            [(level["gram"].to_numpy(), level["count"].to_numpy()) for level in levels]
        )
    return LanguageModels(order, trees)


def _lookup_by_language(values: dict[str, int]) -> Column:
    entries = map(F.lit, chain.from_iterable(values.items()))
    return F.create_map(*entries).cast("map<string, long>")[F.col("lang")]


def _count_grams(labelled_df: DataFrame, order: int) -> DataFrame:
    def count_partition(batches):
        for batch in rebatch_by_size(batches, "text", _COUNTED_BYTES):
            for lang in batch["lang"].unique():
                texts = normalize_letters(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                grams, counts = (
                    pa.array(byte_grams(texts, order).values).value_counts().flatten()
                )
                columns = [pa.repeat(lang, len(grams)), grams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    max_order_df = (
        labelled_df.withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    suffixes = F.array(
        *[F.col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1)]
    )
    return (
        max_order_df.select(
            "lang", F.posexplode(suffixes).alias("order", "gram"), "count"
        )
        .groupBy("lang", "order", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _pruning_thresholds(counts_df: DataFrame, quota: int) -> dict[str, int]:
    """Return each language's lowest power-of-two count cutoff that keeps at most ``quota`` n-grams.

    A suffix is at least as frequent as its n-gram, so pruning by count leaves a valid tree.
    """
    histogram = counts_df.groupBy("lang", F.length(F.bin("count"))).count().collect()
    min_counts, running_totals = {}, Counter()
    for lang, bit_length, gram_count in sorted(histogram, key=lambda row: -row[1]):
        running_totals[lang] += gram_count
        min_counts.setdefault(lang, 1 << bit_length)
        if running_totals[lang] <= quota:
            min_counts[lang] = 1 << bit_length - 1
    return min_counts


def predict_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full ``text``.

    The score is the predicted language's posterior probability under a uniform prior; ties go to
    the language that sorts first. Null texts and texts without letters get ``und``, a score of 0
    and null ``bits_per_byte``, as do all texts if ``models`` has no languages.

    Rows are scored independently without a shuffle, so duplicates are preserved and empty input
    gives empty output. Existing columns with the output names are overwritten; others are kept.
    """
    prediction = _prediction(docs, models)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION})


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the fitted languages, with columns unchanged.

    A row is dropped if its text is null or has no letters, if no language reaches ``min_score``, or
    if the best model needs more than ``max_bits_per_byte`` (e.g. for an unknown script). If
    ``models`` has no languages, nothing can be scored and only texts without letters are dropped.
    """
    if not models.trees:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction(docs, models)
    is_confident = prediction["score"] >= min_score
    return docs.where(is_confident & (prediction["bits_per_byte"] <= max_bits_per_byte))


def _prediction(docs: DataFrame, models: LanguageModels) -> Column:
    trees_bc = docs.sparkSession.sparkContext.broadcast(models.trees)
    order = models.order
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _PREDICTION.items())
    return map_texts(
        lambda texts: _predict(texts, trees_bc.value, order),
        "text",
        f"struct<{fields}>",
    )


def _predict(texts: pa.Array, trees: dict[str, list[Level]], order: int) -> pa.Array:
    undetermined = pa.scalar((UNDETERMINED, 0.0, None), pa.struct(_PREDICTION))
    if not trees:
        return pa.repeat(undetermined, len(texts))
    grams = byte_grams(normalize_letters(texts), order)
    encoded = pa.array(grams.values).dictionary_encode()
    unique_grams, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    inverse = inverse[encoded.indices.to_numpy()]
    costs = (code_lengths(tree, unique_grams)[inverse] for tree in trees.values())
    bits = np.array([Ragged(cost, grams.offsets).sums() for cost in costs])
    min_bits = bits.min(axis=0)
    columns = [
        pa.array(list(trees)).take(bits.argmin(axis=0)),
        1 / np.exp2(min_bits - bits).sum(axis=0),
        min_bits / np.maximum(grams.sizes, 1),
    ]
    predictions = pa.StructArray.from_arrays(columns, list(_PREDICTION))
    return pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), predictions, undetermined
    )
