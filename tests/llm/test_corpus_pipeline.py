"""Pipeline tests on sample documents plus synthetic edge cases. The credential is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketlens.llm import bpe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    read_rows,
    split_words,
)

CREDENTIAL = "not-a-real-password"
SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_chars": pa.int64()}
    | dict.fromkeys(
        ["text", "lang", "source", "document", *CONFLICTING_COLUMNS], pa.string()
    )
)


def run(spark, input_dir, rows):
    """Run the pipeline and return each stage's input rows, followed by the final output."""
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), input_dir / "documents.parquet")
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, data_dir)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        result = corpus_pipeline.run(spark, str(input_dir)).toArrow()
    assert [table.schema for table in stage_inputs] == [SCHEMA] * 5
    return [table.to_pylist() for table in (*stage_inputs, result)]


def test_each_stage_applies_its_transformation(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir)
    longest = max(rows, key=lambda row: len(row["text"]))
    synthetic_texts = {
        9000: None,
        9001: "404 !!! 500",
        9002: "茶碗と湯呑み" * 20,
        9003: longest["text"],
        9004: replace_random_words(longest["text"], 3, 0),
        9005: f"{longest['text'][:300]} password={CREDENTIAL}",
        None: longest["text"][300:600],
    }
    rows += [
        {"doc_id": doc_id, "text": text, "weight": "extra"}
        for doc_id, text in synthetic_texts.items()
    ]
    rows.append(rows[0])
    tables = run(spark, tmp_path, rows)
    raw, filtered, deduplicated, redacted, mixed, encoded = (
        {row["doc_id"]: row for row in table} for table in tables
    )

    assert set(raw) - set(filtered) == {9000, 9001, 9002}
    assert {9003, 9004} <= set(filtered) - set(deduplicated) and {9005, None} <= set(
        deduplicated
    )
    assert (
        len({row["text"] for row in tables[2]}) == len(tables[2]) > 0.8 * len(filtered)
    )
    assert all(row == raw[doc_id] for doc_id, row in deduplicated.items())

    assert (
        set(redacted) == set(deduplicated) and CREDENTIAL not in redacted[9005]["text"]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in table) for table in tables[3:5]
    )
    assert words_after / words_before == pytest.approx(0.8, abs=0.05) and len(
        mixed
    ) == len(tables[4])
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())

    tokenizer = Tokenizer.from_str(bpe.read_tokenizer())
    assert set(encoded) == set(mixed)
    for doc_id, row in encoded.items():
        assert row["token_ids"] == tokenizer.encode(mixed[doc_id]["text"]).ids
        assert row["decoded"] == tokenizer.decode(row["token_ids"])


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert run(spark, tmp_path, []) == [[]] * 6
