"""Persisted per-key aggregates, updated incrementally by each micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.sources.scratch import materialize
from basketlens.sources.store import Commit, Store


@dataclass(frozen=True)
class RunningTotals:
    """A table of running ``sums`` and ``maxima`` grouped by ``keys``.

    Each micro-batch writes a partial aggregate, and the parts are merged on read. Once there are
    ``max_parts`` they are compacted into one, so reads and writes do not slow down over time.
    """

    table: str
    keys: Sequence[str]
    sums: Sequence[str]
    maxima: Sequence[str] = ()
    max_parts: int = 16

    def add(self, store: Store, commit: Commit, df: DataFrame) -> None:
        """Add ``df`` to the totals within ``commit``. It must have the key, sum and max columns."""
        parts = self._parts(store)
        if len(parts) >= self.max_parts:
            df = df.unionByName(store.read(self.table, parts).select(df.columns))
            parts = []
        commit.notes["whole"] = not parts
        commit.write(self.table, self._total(df))

    def read(self, store: Store) -> DataFrame:
        """Return the totals as of the last committed micro-batch."""
        return self._total(store.read(self.table, self._parts(store)))

    def changed_by(self, store: Store, df: DataFrame) -> DataFrame:
        """Return the totals for the keys in ``df``, including the pending updates in ``df``."""
        updates = materialize(self._total(df))
        if parts := self._parts(store):
            stored = store.read(self.table, parts).join(
                updates, list(self.keys), "left_semi"
            )
            return self._total(updates.unionByName(stored.drop("commit")))
        return updates

    def _parts(self, store: Store) -> list[Commit]:
        parts = []
        for commit in store.commits(self.table):
            parts.append(commit)
            if commit.notes["whole"]:
                break
        return parts

    def _total(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *[F.max(name).alias(name) for name in self.maxima],
            *[F.sum(name).alias(name) for name in self.sums],
        )
