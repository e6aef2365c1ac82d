"""Tests that corpus queries expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pytest

from basketlens.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
    ],
    ids=["near_duplicates", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, larger_sample_dir, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = query(spark, larger_sample_dir).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()
