"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file atomically; fail if ``target`` already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise FileExistsError(f"Cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file; fail if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"basketlens-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def subfolder(self, name: str) -> TemporaryFolder:
        """Create a subdirectory that can be deleted before its parent."""
        child = copy.copy(self)
        child.name, child.path = name, f"{self.path}/{name}"
        child._location = self._location.suffix(f"/{name}")
        self._file_system.mkdirs(child._location)
        return child

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
