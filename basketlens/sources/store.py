"""Job output storage with atomic multi-table commits.

Each run reserves a commit number, writes plain Parquet or CSV under
``<folder>/<table>/commit=<number>`` and finally appends an entry to the commit log. Readers see
only logged commits, so a failed run leaves the previous output intact and a retry creates no
duplicates. Files are never overwritten or deleted. Only one application may write to an output
directory at a time.

Reservation markers and log entries are numbered consecutively, and the last entry points to the
latest entry for every table. A commit therefore needs no directory listing and reads only a few
small files, however long the log is.

An append-only table gains one directory per run. Compaction copies the commits made since the last
compaction into one directory under ``<table>.compacted``, and readers then skip the originals.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.sizing import size_shuffles_for
from basketlens.sources import files

_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": {"header": True}}

# Initial log state. ``heads`` maps each table to its latest log entry. All commits up to
# ``highest`` are complete, except those listed in ``unfinished``.
_EMPTY_COMMIT_LOG = {"heads": {}, "highest": -1, "unfinished": []}

_log = logging.getLogger(__name__)


@dataclass
class Commit:
    """The tables written by one run, with job metadata about what it processed in ``notes``."""

    folder: str
    number: int
    notes: dict[str, Any]
    tables: dict[str, dict] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return this commit's data directory for ``table``."""
        return f"{self.folder}/{table}/commit={self.number}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write ``rows`` to this commit's partition of ``table`` and read them back."""
        self.save(table, rows, partition_by, file_format)
        return _read_table_paths(
            rows.sparkSession, table, self, [self.path(table)]
        ).drop("commit")

    def save(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Like :meth:`write`, but skip reading the rows back, which avoids a directory listing."""
        writer = rows.write.format(file_format).partitionBy(*partition_by)
        with size_shuffles_for(rows):
            writer.save(self.path(table), **_FORMAT_OPTIONS[file_format])
        self.tables[table] = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
        }


class _NumberedFiles:
    """A sequence of files numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str):
        self._spark = spark
        self._folder = folder
        self._suffix = suffix
        self._known = 0

    def path(self, number: int) -> str:
        return f"{self._folder}/{number}.{self._suffix}"

    def count(self) -> int:
        """Count the files using an exponential search from the last known count."""
        known_count, step = self._known, 1
        while step:
            if files.exists(self._spark, self.path(known_count + step - 1)):
                known_count, step = known_count + step, 2 * step
            else:
                step //= 2
        self._known = known_count
        return known_count


class Store:
    """Writes and reads the commits in one output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._claims = _NumberedFiles(spark, f"{self.folder}/_commits", "started")
        self._entries = _NumberedFiles(spark, f"{self.folder}/_log", "done")
        self._numbering = threading.Lock()

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Start a commit, which is published only if the block exits without an error."""
        with self._numbering:
            commit = Commit(self.folder, self._claims.count(), notes)
            files.create_text(self.spark, self._claims.path(commit.number), "")
        yield commit
        with self._numbering:
            self._publish(commit)
        _log.info(
            "Commit %d in %s wrote %s",
            commit.number,
            self.folder,
            ", ".join(commit.tables),
        )

    def commits(self, table: str) -> Iterator[Commit]:
        """Lazily yield the completed commits that wrote ``table``, newest first."""
        log_index = self._last_entry()["heads"].get(table)
        while log_index is not None:
            entry = self._entry(log_index)
            yield Commit(self.folder, entry["number"], entry["notes"], entry["tables"])
            log_index = entry["previous"].get(table)

    def newest(self, table: str) -> Commit | None:
        """Return the latest completed commit that wrote ``table``, or ``None``."""
        return next(self.commits(table), None)

    def require(self, table: str) -> Commit:
        """Like :meth:`newest`, but raise ``FileNotFoundError`` if there is no such commit."""
        if commit := self.newest(table):
            return commit
        raise FileNotFoundError(f"No finished run has written {table} in {self.folder}")

    def read(self, table: str, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows ``commits`` wrote to ``table``, with the commit number in ``commit``."""
        latest_commit = (
            max(commits, key=lambda commit: commit.number)
            if commits
            else self.require(table)
        )
        return _read_table_paths(
            self.spark, table, latest_commit, [commit.path(table) for commit in commits]
        )

    def latest(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that every run writes in full."""
        return self.read(table, [self.require(table)]).drop("commit")

    def appended(self, table: str) -> DataFrame:
        """Read all committed rows of an append-only table."""
        last_compaction = self.newest(_compacted_table_name(table))
        if last_compaction is None:
            return self._finished_rows(table).drop("commit")
        compacted_df = self._finished_rows(_compacted_table_name(table)).where(
            F.col("commit") <= last_compaction.number
        )
        uncompacted_df = self.read(table, self._commits_after(table, last_compaction))
        return uncompacted_df.unionByName(compacted_df, allowMissingColumns=True).drop(
            "commit"
        )

    def compact(self, table: str) -> None:
        """Copy rows appended to ``table`` since its last compaction into a few evenly sized files.

        :meth:`appended` returns the same rows before, during and after. A row is copied only once.
        """
        uncompacted_commits = self._commits_after(
            table, self.newest(_compacted_table_name(table))
        )
        if not uncompacted_commits:
            self.require(table)
            return
        partition_by = uncompacted_commits[0].tables[table].get("partition_by", [])
        rebalanced_df = (
            self.read(table, uncompacted_commits)
            .drop("commit")
            .hint("rebalance", *partition_by)
        )
        with self.commit(through=uncompacted_commits[0].number) as commit:
            commit.write(_compacted_table_name(table), rebalanced_df, partition_by)

    def _commits_after(self, table: str, compaction: Commit | None) -> list[Commit]:
        # Commits can complete out of order, so use log order rather than commit numbers.
        compacted_through = compaction.notes["through"] if compaction else None
        return list(
            takewhile(
                lambda commit: commit.number != compacted_through, self.commits(table)
            )
        )

    def _finished_rows(self, table: str) -> DataFrame:
        latest_commit = self.require(table)
        last_entry = self._last_entry()
        is_committed = (F.col("commit") <= last_entry["highest"]) & ~F.col(
            "commit"
        ).isin(last_entry["unfinished"])
        return _read_table_paths(
            self.spark, table, latest_commit, [f"{self.folder}/{table}"]
        ).where(is_committed)

    def _publish(self, commit: Commit) -> None:
        log_index = self._entries.count()
        last_entry = self._entry(log_index - 1)
        unfinished_numbers = [
            *last_entry["unfinished"],
            *range(last_entry["highest"] + 1, commit.number),
        ]
        entry = {
            "number": commit.number,
            "notes": commit.notes,
            "tables": commit.tables,
            "previous": last_entry["heads"],
            "heads": last_entry["heads"] | dict.fromkeys(commit.tables, log_index),
            "highest": max(last_entry["highest"], commit.number),
            "unfinished": [
                number for number in unfinished_numbers if number != commit.number
            ],
        }
        # Write to a temporary file and rename it, so readers never see a partial entry.
        temp_path = f"{self.folder}/_log/{commit.number}.json"
        files.create_text(self.spark, temp_path, json.dumps(entry))
        files.rename(self.spark, temp_path, self._entries.path(log_index))

    def _last_entry(self) -> dict:
        return self._entry(self._entries.count() - 1)

    def _entry(self, log_index: int) -> dict:
        if log_index < 0:
            return _EMPTY_COMMIT_LOG
        return json.loads(files.read_text(self.spark, self._entries.path(log_index)))


def _compacted_table_name(table: str) -> str:
    return f"{table}.compacted"


def _read_table_paths(
    spark: SparkSession, table: str, latest_commit: Commit, paths: list[str]
) -> DataFrame:
    """Read ``paths`` of ``table`` using the format and schema recorded in ``latest_commit``."""
    metadata = latest_commit.tables[table]
    base_path = f"{latest_commit.folder}/{table}"
    schema = StructType.fromJson(metadata["schema"]).toNullable().add("commit", "long")
    reader = spark.read.schema(schema).options(
        basePath=base_path, **_FORMAT_OPTIONS[metadata["format"]]
    )
    return reader.load(paths, metadata["format"]).to(schema)
