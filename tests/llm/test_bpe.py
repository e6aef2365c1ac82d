"""Tests for BPE encoding and decoding, compared with the tokenizer library on full texts."""

import os
import random
import struct

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketlens.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_rows,
    sha256,
)
from tests.support import make_df, session_settings

# Fragments that get special handling during normalisation or pre-tokenisation.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u2003\u200b\x00",
    *["e", "́", "İ", "ΟΣ", "ß", "ﬁ", "ᄀ", "ᅡ", "茶", "🌿"],
    *["12", "½", "'s", "'LL", "?!"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "word"],
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.read_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer)


def expected_row(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    return (
        ids,
        struct.pack(f"<{len(ids)}I", *ids),
        library.decode(ids, skip_special_tokens=False),
    )


@pytest.mark.usefixtures("cluster_like")
def test_encode_and_decode_match_tokenizer_library(spark, tokenizer, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, make_random_text(20_000, 0), "x" * 5000]
    docs = make_documents(
        spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None]
    )
    encoded = bpe.encode(docs, tokenizer, block_words=300).selectExpr("*", "ids AS id")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        actual = bpe.decode(encoded, tokenizer).collect()
    assert len(actual) == len(texts) + 2
    for row in actual:
        text = texts[row.doc_id or 0]
        assert (row.id, row.packed_ids, row.decoded) == expected_row(library, text)


@pytest.mark.parametrize(
    "texts", [[], [None, "", "\u00a0"]], ids=["no rows", "no tokens"]
)
def test_round_trip_handles_empty_input(spark, tokenizer, texts):
    actual = bpe.decode(bpe.encode(make_documents(spark, texts), tokenizer), tokenizer)
    assert sorted(actual.collect()) == [(n, b"", "") for n in range(len(texts))]


def test_bucket_encodes_each_word_once_across_blocks(library, monkeypatch):
    encoded_words = []
    encode_words = bpe._encode_words

    def spy_encode_words(words, tokenizer):
        encoded_words.extend(words.to_pylist())
        return encode_words(words, tokenizer)

    monkeypatch.setattr(bpe, "_encode_words", spy_encode_words)
    monkeypatch.setattr(bpe, "_ASKED_BYTES", 200)
    words = [f"the word{n % 7} ".encode() for n in range(40)]
    batch = pa.record_batch({"bucket": [0] * 40, "block": range(40), "words": words})
    token_ids = pa.concat_batches([*bpe._encode_bucket([batch], library)])[
        "ids"
    ].to_pylist()
    assert sorted(encoded_words) == ["the", *[f"word{n}" for n in range(7)]]
    assert (
        token_ids == [token_ids[n % 7] for n in range(40)] and len(set(token_ids)) == 7
    )


def test_decoding_skips_unknown_ids(spark, tokenizer, library):
    ids = pa.array([[70_000, 320, None, 49407], None], pa.list_(pa.int32()))
    actual = bpe.decode(make_df(spark, ids=ids, decoded=[1, 2]), tokenizer)
    assert actual.collect() == [
        (library.decode([320, 49407], skip_special_tokens=False),),
        ("",),
    ]


def test_rejects_tokenizer_that_encodes_spaces():
    with pytest.raises(ValueError, match="independently"):
        bpe.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_query_matches_tokenizer_library_on_sample_documents(
    spark, sample_dir, library
):
    expected = []
    for row in read_rows(sample_dir):
        ids, packed, decoded = expected_row(library, row["text"])
        expected.append((row["doc_id"], len(ids), sha256(packed), sha256(decoded)))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
