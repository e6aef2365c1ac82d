"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, including extra ones, and all accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe
from basketlens.llm.language_id import fit_languages, filter_known_languages
from basketlens.llm.mixing import mix_sources
from basketlens.llm.near_duplicates import drop_near_duplicates
from basketlens.llm.queries import load
from basketlens.llm.secret_scan import redact_secrets
from basketlens.sources.scratch import (
    materialize,
    drop_scratch_tables,
    releasing_scratch,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages in the labelled documents.

    Null texts and texts without letters are dropped. A null ``lang`` does not cause a row to be
    dropped and is left null.
    """
    return filter_known_languages(docs, fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (five-word shingles, threshold 0.8).

    Duplicate rows are reduced to one. Rows with a null ID or no words are not clustered.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens without replacement, as evenly across sources as possible.

    The corpus was just deduplicated, so large sources are downsampled instead of upsampling small
    ones. Null sources are treated as a single source, and texts without words are never sampled.
    """
    nested_docs = docs.select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    return mix_sources(nested_docs, max_epochs=1.0, budget_share=0.8).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``token_ids`` and ``decoded`` text.

    ``decoded`` is the text as the model sees it. Null text produces no tokens.
    """
    tokenizer = bpe.read_tokenizer()
    encoded = bpe.encode(docs, tokenizer).selectExpr(
        "doc_id", "CAST(size(ids) AS long) AS n_tokens", "ids AS token_ids", "ids"
    )
    return bpe.decode(encoded, tokenizer)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe", tokenize),
]


@releasing_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next
    stage's output is written.
    """
    docs, scratch_tables = load(spark, sf_dir), []
    for _, stage in STAGES:
        docs = _run_stage(stage, spark, docs, sf_dir)
        drop_scratch_tables(*scratch_tables)
        scratch_tables = [docs]
    return docs


@releasing_scratch
def _run_stage(stage, spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return materialize(stage(spark, docs, sf_dir))
