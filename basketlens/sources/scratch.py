"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized here as Parquet. Unlike a cache, a scratch
table survives executor loss, allows column pruning in later scans, and gives the optimizer an
accurate size when it chooses a join strategy.
"""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import default_setting
from basketlens.sizing import read_in_small_splits, size_shuffles_for
from basketlens.sources.files import TemporaryFolder

# Parquet write options for tables that hold all invoice lines.
ZSTD_OPTIONS = {"compression": "zstd"}

_REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scope_folders")
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    _scope_folders.get([]).append(folder)
    return folder


def scratch_path(spark: SparkSession) -> str:
    """Return a new path, deleted when the current :func:`scratch_scope` or application exits."""
    return f"{_create_scratch_folder(spark).path}/data"


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Delete the scratch tables created in a block or decorated function when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield folders
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def releasing_scratch(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``function`` to delete the scratch tables it creates, except those its result reads."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_folders = _scope_folders.get([])
        with scratch_scope() as folders:
            result_df = function(*args, **kwargs)
            input_paths = result_df.inputFiles() if folders else []
            referenced_names = {
                name for path in input_paths for name in path.split("/")
            }
            outer_folders.extend(
                folder for folder in folders if folder.name in referenced_names
            )
            folders[:] = [
                folder for folder in folders if folder.name not in referenced_names
            ]
        return result_df

    return wrapper


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table with Parquet ``options`` and return that table.

    Upstream shuffle files are not needed after the write, so Spark may delete them immediately.
    """
    return _read_scratch_table(
        rows, _write_scratch_table(rows, options, partition_by=[])
    )


def materialize_partitions(
    rows: DataFrame,
    column: str,
    values: Sequence[str],
    options: Mapping[str, str] | None = None,
) -> list[DataFrame]:
    """Like :func:`materialize`, but partition by ``column`` and return a table per given value."""
    folder = _write_scratch_table(rows, options, partition_by=[column])
    return [
        _read_scratch_table(rows.drop(column), folder.subfolder(f"{column}={value}"))
        for value in values
    ]


def _write_scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None, partition_by: list[str]
) -> TemporaryFolder:
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark)
    with default_setting(spark, _REMOVE_SHUFFLE_FILES, "true"), size_shuffles_for(rows):
        rows.write.options(**options or {}).parquet(folder.path, "append", partition_by)
    return folder


def _read_scratch_table(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    scratch_df = read_in_small_splits(
        rows.sparkSession,
        lambda session: session.read.schema(rows.schema).parquet(folder.path),
    )
    _table_folders[scratch_df] = folder
    return scratch_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Pass the exact DataFrames returned here."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` on the executors, preserving lineage, and unpersist on exit."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
