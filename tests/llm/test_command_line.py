"""Tests for running named corpus queries from the command line."""

from basketlens.llm import queries
from basketlens.llm.__main__ import main
from tests.support import collect_multiset


def test_writes_query_result_as_parquet(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["secret_scan", "--data-dir", sample_dir, "--output-path", output])
    assert collect_multiset(spark.read.parquet(output)) == collect_multiset(
        queries.secret_scan(spark, sample_dir)
    )
