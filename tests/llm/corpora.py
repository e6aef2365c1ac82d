"""Small test corpora. All texts are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "É\xa0é \x00 茶碗 🌿\x1c\x85",
    "\nend\n",
]

# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket component_id count digest epoch id ids kept n_tokens position row score secrets "
    "size stream unit weight words"
).split()


def make_random_text(num_words, seed):
    """Generate random text that shares no multi-word sequences with text from other seeds."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_random_words(text, num_changes, seed):
    """Return ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def make_documents(spark, texts, ids=None, partitions=3, **columns):
    """Build a documents DataFrame with extra columns that conflict with internal column names."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def split_words(text):
    """Split ``text`` on ASCII whitespace and return the words as bytes."""
    return (text or "").encode().split()


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def brute_force_components(ids, sets, threshold_pct=80):
    """Find connected components by comparing the Jaccard similarity of every pair of sets.

    Return each row's ID, set size, lowest ID in its component, and whether the two IDs match.
    """
    labels = {doc_id: doc_id for doc_id in ids}
    rows = [
        (doc_id, items)
        for doc_id, items in zip(ids, sets)
        if items and doc_id is not None
    ]
    edges = [
        (src, dst)
        for src, left in rows
        for dst, right in rows
        if 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[dst] < labels[src]
    ]:
        for src, dst in pending_edges:
            labels[src] = min(labels[src], labels[dst])
    return [(n, len(items), labels[n], labels[n] == n) for n, items in zip(ids, sets)]
