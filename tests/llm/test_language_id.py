"""Tests for language identification, using a reference PPM coder and held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlens.llm import queries
from basketlens.llm.kernels.ppm import code_lengths
from basketlens.llm.language_id import (
    fit_languages,
    filter_known_languages,
    predict_languages,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, read_rows

# Synthetic sentences written for these tests.
TRAINING_SAMPLES = [
    ("en", "The other weather was rather with them, then and there."),
    ("en", "That is the thing they thought through."),
    ("de", "Die schönen Schlüssel schließen sich nicht, sagt der Schüler."),
    ("de", "Und ich suche noch ein Buch über Bäche."),
    (None, "Une phrase sans étiquette."),
    ("en", None),
]


@pytest.fixture(scope="module")
def training(spark):
    return make_documents(
        spark,
        [text for _, text in TRAINING_SAMPLES],
        lang=[lang for lang, _ in TRAINING_SAMPLES],
    )


@pytest.fixture(scope="module")
def models(training):
    return fit_languages(training, order=3)


def contexts_and_symbols(text, order=3):
    data = b" " * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    return [
        ([data[pos - length : pos] for length in range(order, -1, -1)], data[pos])
        for pos in range(order, len(data))
    ]


def reference_code_length(text, lang):
    counts_by_context, bits = defaultdict(Counter), 0
    for sample in (
        sample for label, sample in TRAINING_SAMPLES if label == lang and sample
    ):
        for contexts, symbol in contexts_and_symbols(sample):
            for context in contexts:
                counts_by_context[context][symbol] += 1
    for contexts, symbol in contexts_and_symbols(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            )
            bits += math.log2((total + len(counts)) / counts.get(symbol, len(counts)))
            excluded |= set(counts)
            if symbol in counts:
                break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(spark, models):
    texts = ["then they were there", "ICH SCHLIESSE die Tür!", "e", "?茶碗"]
    texts.append("the other thing " * 3000)
    for row in predict_languages(make_documents(spark, texts * 2), models).collect():
        bits_by_lang = {
            lang: reference_code_length(row.text, lang) for lang in ("de", "en")
        }
        min_bits = min(bits_by_lang.values())
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.bits_per_byte == pytest.approx(
            min_bits / len(contexts_and_symbols(row.text))
        )
        assert row.score == pytest.approx(
            1 / sum(2 ** (min_bits - bits) for bits in bits_by_lang.values())
        )


def test_pruned_model_respects_max_grams_and_probabilities_sum_to_one(training):
    trees = fit_languages(training, order=3, max_grams=80).trees
    assert (
        20 < sum(len(level["grams"]) for tree in trees.values() for level in tree) <= 80
    )
    for context in b" th", b"sch", b"zzz":
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-code_lengths(trees["en"], ngrams)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, models):
    for row in predict_languages(
        make_documents(spark, EDGE_CASE_TEXTS), models
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter


def test_ties_are_broken_alphabetically(spark):
    docs = make_documents(spark, ["same words"] * 2, lang=["b", "a"])
    predictions = predict_languages(docs, fit_languages(docs)).select(
        "lang_pred", "score"
    )
    assert predictions.collect() == [("a", 0.5)] * 2


def test_filter_drops_unknown_scripts_and_preserves_other_rows(spark, models):
    docs = make_documents(spark, ["the other thing", "茶碗と湯呑み", "123", None])
    assert (
        filter_known_languages(docs, models).collect()
        == docs.where("doc_id = 0").collect()
    )


def test_handles_empty_training_data(spark):
    empty_df = make_documents(spark, [], lang=[])
    docs = make_documents(spark, ["words", "1"])
    empty_models = fit_languages(empty_df)
    assert predict_languages(empty_df, empty_models).collect() == []
    assert {
        row.lang_pred for row in predict_languages(docs, empty_models).collect()
    } == {"und"}
    assert [
        row.text for row in filter_known_languages(docs, empty_models).collect()
    ] == ["words"]
    assert (
        fit_languages(make_documents(spark, [None, ""], lang=["en", "de"])).trees == {}
    )


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(larger_sample_dir)}
    predictions = queries.language_id(spark, larger_sample_dir).collect()
    held_out = {row.doc_id: row.lang_pred for row in predictions if row.held_out}
    assert len(predictions) == len(labels)
    assert set(held_out) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) >= 0.98
    )
