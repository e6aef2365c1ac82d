"""Start, resume and await a job's streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.session import default_setting
from basketlens.sizing import get_shuffle_partitions
from basketlens.sources.scratch import cached, scratch_scope
from basketlens.sources.store import Commit, Store
from basketlens.sources.tables import stream_table
from basketlens.sources.transactions import with_iso_dates

# Duplicates can arrive arbitrarily late, so state cannot be expired with a watermark. RocksDB keeps
# state on disk, and changelog checkpointing keeps checkpoint size proportional to batch size.
# Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BYTES_PER_PARTITION = 32 * 2**20


class StreamJob:
    """Manage the streaming queries, checkpoints and tables under one output directory.

    Without a trigger ``interval`` such as ``"1 minute"``, the queries process all available files
    and stop. Each micro-batch reads up to ``files_per_batch`` files, or by default up to 32 MB per
    shuffle partition, so a large backlog is committed incrementally. ``date_formats`` lists
    datetime patterns to accept in addition to the two default formats.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
        date_formats: Sequence[str] = (),
    ):
        self.spark = spark
        self.store = Store(spark, output_path)
        self.queries: list[StreamingQuery] = []
        self._date_formats = date_formats
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._batch_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {
                "maxBytesPerTrigger": _BYTES_PER_PARTITION
                * get_shuffle_partitions(spark)
            }
        )

    def source(self, path: str, table: str) -> DataFrame:
        """Read the files at ``path`` as a stream using the declared schema of ``table``."""
        df = stream_table(self.spark, path, table, **self._batch_limit)
        return (
            with_iso_dates(df, self._date_formats)
            if "invoice_date" in df.columns
            else df
        )

    def fixed(self, table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a static table, computing it on the first run and reusing it after restarts."""
        if self.store.newest(table) is None:
            with scratch_scope(), self.store.commit() as commit:
                commit.write(table, compute())
        return self.store.latest(table)

    def start(
        self,
        table: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, Commit], object],
    ) -> None:
        """Start a query that passes each micro-batch of ``df`` to ``write_batch`` exactly once.

        ``write_batch`` must write ``table`` in the given commit. If Spark replays a committed
        micro-batch, only its state is rebuilt.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_commit = self.store.newest(table)
            last_batch_id = latest_commit.notes["batch_id"] if latest_commit else -1
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {table} is older than the table itself"
                )
            # State is saved only for computed partitions, and `write_batch` may skip some.
            with cached(batch_df):
                if batch_id > last_batch_id:
                    with scratch_scope(), self.store.commit(
                        batch_id=batch_id
                    ) as commit:
                        write_batch(batch_df, commit)

        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.store.folder}/_checkpoints/{table}")
            .trigger(**self._trigger)
        )
        with ExitStack() as stack:
            for name, value in _STATE_SETTINGS.items():
                stack.enter_context(default_setting(self.spark, name, value))
            self.queries.append(writer.start())

    def append(self, table: str, df: DataFrame) -> None:
        """Start a query that appends ``df`` to ``table``."""
        self.start(table, df, lambda batch_df, commit: commit.write(table, batch_df))

    def wait(self) -> Store:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.store

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial
    aggregation combines them before the shuffle. In a stream, ``current_timestamp`` is fixed per
    micro-batch, even on replay, so a row is new if all its occurrences have the same timestamp.
    """
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(df.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )
