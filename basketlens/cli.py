"""Command-line interface with one subcommand per job, plus ``query`` for named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from basketlens.jobs import (
    incremental,
    modelling,
    reporting,
    scoring,
    segmentation,
    upload_segments,
    uploads,
)
from basketlens.models.classifiers import CLASSIFIERS
from basketlens.plans.catalog import discover_queries
from basketlens.session import create_job_session
from basketlens.sources.transactions import (
    INPUT_FORMATS,
    MissingColumnsError,
    TransactionSource,
)
from basketlens.streaming import lookups, sales
from basketlens.streaming.runner import StreamJob

BATCH_JOBS = (
    scoring.score_lines,
    scoring.quarantine_rows,
    scoring.backfill_snapshots,
    reporting.prepare_lines,
    reporting.write_dashboard,
    segmentation.fit_segments,
    segmentation.export_segments,
    segmentation.report_segments,
    segmentation.answer_requests,
    modelling.compare_models,
    modelling.predict_scores,
    modelling.save_score_forest,
    modelling.predict_new_lines,
    uploads.ingest_uploads,
    uploads.analyse_uploads,
    uploads.write_upload_dashboards,
    upload_segments.fit_upload_segments,
    upload_segments.export_upload_segments,
    upload_segments.answer_upload_requests,
    incremental.start_ledger,
    incremental.merge_batches,
    incremental.refresh_customer_scores,
    incremental.refresh_monthly_sales,
    incremental.compact_tables,
)

STREAMS = (
    sales.clean_lines,
    sales.track_customers,
    sales.track_daily_sales,
    sales.track_top_products,
    lookups.tag_sales,
    lookups.alert_prices,
    lookups.segment_requests,
)


class _MappingAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in pair for pair in values):
            parser.error(f"{option_string} takes pairs such as CustomerID=Account")
        setattr(namespace, self.dest, dict(pair.split("=", 1) for pair in values))


# Each job parameter becomes a CLI option of the same name. These need extra argparse settings.
_OPTIONS = {
    "months": {"nargs": "+", "metavar": "YYYY-MM"},
    "batches": {"nargs": "+", "type": int},
    "tables": {"nargs": "+"},
    "upload_ids": {"nargs": "+", "type": int},
    "model": {"choices": list(CLASSIFIERS)},
    "sample_size": {"type": int},
    "date_formats": {
        "nargs": "+",
        "help": "further date patterns, such as 'dd.MM.yyyy HH:mm'",
    },
}

# CLI options used to build a job's ``source`` argument.
_SOURCE_OPTIONS = {
    "--input-path": {"dest": "path", "required": True},
    "--input-format": {
        "dest": "file_format",
        "choices": INPUT_FORMATS,
        "default": "csv",
    },
    "--mapping": {
        "nargs": "+",
        "metavar": "USUAL=OWN",
        "action": _MappingAction,
        "default": {},
    },
    "--date-formats": {**_OPTIONS["date_formats"], "default": ()},
    "--infer-types": {
        "action": "store_true",
        "help": "infer the types of extra CSV columns",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="basketlens", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in BATCH_JOBS:
        _add_command(subparsers, job)
    for stream in STREAMS:
        subparser = _add_command(subparsers, stream)
        subparser.add_argument("--output-path", required=True)
        subparser.add_argument(
            "--interval", help="such as '1 minute'; else end when caught up"
        )
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument("--date-formats", **_SOURCE_OPTIONS["--date-formats"])
    query_parser = subparsers.add_parser("query", help=_summary(run_query))
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output-path", help="a new folder for the result as Parquet"
    )
    query_parser.set_defaults(command=run_query)
    return parser


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a named query and write the result as Parquet or show its first rows."""
    result_df = discover_queries()[name](spark, data_dir)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basketlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_job_session(
        f"basketlens {command.__name__}"
    )
    if "path" in options:
        source_kwargs = {
            field.name: options.pop(field.name) for field in fields(TransactionSource)
        }
        options["source"] = TransactionSource(**source_kwargs)
    if command in STREAMS:
        stream_option_names = (
            "output_path",
            "interval",
            "files_per_batch",
            "date_formats",
        )
        job = StreamJob(
            spark, **{name: options.pop(name) for name in stream_option_names}
        )
        command(job, **options).wait()
        return
    try:
        command(spark, **options)
    except MissingColumnsError as error:
        raise SystemExit(
            f"{error}. If they have other names, give those with --mapping."
        ) from None


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=_summary(function),
        description=function.__doc__,
    )
    subparser.set_defaults(command=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.name == "source":
            for flag, settings in _SOURCE_OPTIONS.items():
                subparser.add_argument(flag, **settings)
            continue
        required = parameter.default is inspect.Parameter.empty
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=required,
            default=None if required else parameter.default,
            **_OPTIONS.get(parameter.name, {}),
        )
    return subparser


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
