"""Command-line interface for running corpus queries by name."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketlens.llm import queries
from basketlens.session import create_job_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    queries_by_name = {
        name: func
        for name, func in inspect.getmembers(queries, inspect.isfunction)
        if func.__module__ == queries.__name__ and func is not queries.load
    }
    parser = argparse.ArgumentParser(prog="basketlens.llm", description=queries.__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output-path", required=True, help="a new folder for the Parquet result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_job_session(
        f"basketlens {args.name}"
    )
    queries_by_name[args.name](spark, args.data_dir).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
