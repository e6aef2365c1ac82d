"""Named queries that run the corpus operators on the tables in a data directory.

Texts and token ids are reported as SHA-256 digests, which makes runs easy to compare. The operators
themselves return the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import bpe
from basketlens.llm.fingerprints import group_by_fingerprint
from basketlens.llm.html_extraction import extract_main_text, learn_token_counts
from basketlens.llm.language_id import fit_languages, predict_languages
from basketlens.llm.mixing import mix_sources
from basketlens.llm.near_duplicates import find_near_duplicates
from basketlens.llm.neighbours import build_index, search_index
from basketlens.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from basketlens.llm.substring_dedup import remove_repeated_passages
from basketlens.llm.suffix_dedup import remove_repeated_bytes
from basketlens.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = load(spark, data_dir, "pages")
    extracted = extract_main_text(pages, learn_token_counts(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a Jaccard threshold of 0.8."""
    return find_near_duplicates(load(spark, data_dir), shingle_words=2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` from training as a test set."""
    is_held_out = F.expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 4 <=> 2")
    docs = load(spark, data_dir).withColumn("held_out", is_held_out)
    predictions = predict_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 inner-product neighbours of every twentieth id."""
    vectors = load(spark, data_dir, "embeddings")
    return search_index(build_index(vectors), vectors.where("vec_id % 20 = 0"), k=20)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match counts and digest, and the spans of all its secrets.

    Base-rule spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(load(spark, data_dir), rules).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to a same-size corpus with roughly balanced sources, capped at two epochs each."""
    return mix_sources(load(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.read_tokenizer()
    encoded = bpe.encode(load(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(encoded, tokenizer)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with nearly identical spot signatures."""
    return group_by_fingerprint(load(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and digest."""
    return remove_repeated_passages(load(spark, data_dir), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return counts and digests."""
    return remove_repeated_bytes(load(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
