"""Crash-safe Parquet tables that are updated incrementally in batches.

Each batch is written to its own folder and becomes visible only once its commit file exists.
Committed files are immutable, so write cost scales with batch size rather than table size.
Each table has a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import filter_by_keys, union_by_name
from tillhouse.operators.ordering import keep_first
from tillhouse.runtime.filesystem import FileSystem, join_path

BATCH_NO = "batch_no"
_IS_REMOVED = "is_removed"

# Number of batches between full snapshots of a keyed table or compactions of an append table,
# which limits how many folders a read opens.
# This is part of the storage layout: a table must be read with the value it was written with.
SNAPSHOT_EVERY = 32


class AppendTable:
    """An append-only table.

    Rows within each file are sorted by ``order``. If ``commits_with`` is set, this table shares
    that table's commit log: its writer only stages batches, and the other's commit publishes both.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str] = (),
        commits_with: AppendTable | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._order = order
        self._commits = (
            commits_with._commits if commits_with else join_path(path, "_commits")
        )
        self._merged = join_path(path, "_merged")
        self._files = FileSystem(spark)

    def _folder(self, batch_no: int) -> str:
        return join_path(self.path, f"{BATCH_NO}={batch_no}")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        batch_numbers = sorted(
            int(entry.name) for entry in self._files.entries(self._commits)
        )
        return [n for n in batch_numbers if before is None or n < before]

    def note(self, batch_no: int) -> dict:
        """Return the commit metadata for a batch."""
        return self._files.read_json(join_path(self._commits, str(batch_no)))

    def latest_note(self, before: int | None = None) -> dict:
        """Return the commit metadata of the latest batch (below ``before``, if set), or an empty dict."""
        batch_numbers = self.batches(before)
        return self.note(batch_numbers[-1]) if batch_numbers else {}

    def stage(self, batch_no: int, rows: DataFrame) -> None:
        """Write a batch without publishing it, overwriting any output from an interrupted attempt."""
        latest_batch_no = max(self.batches(), default=-1)
        if batch_no < latest_batch_no:
            raise ValueError(
                f"{self.path} is already at batch {latest_batch_no}; is it another job's?"
            )
        if batch_no > latest_batch_no:
            rows = rows.to(self.schema)
            sorted_df = rows.sortWithinPartitions(*self._order) if self._order else rows
            sorted_df.write.parquet(self._folder(batch_no), mode="overwrite")

    def commit(self, batch_no: int, note: dict | None = None) -> None:
        """Atomically publish a staged batch, with ``note`` as its commit metadata."""
        if batch_no not in self.batches():
            temp_path = join_path(self._commits, f"_{batch_no}")
            self._files.write_json(temp_path, note or {})
            self._files.rename(temp_path, join_path(self._commits, str(batch_no)))

    def append(self, batch_no: int, rows: DataFrame) -> None:
        """Stage and commit a batch, then compact. Replaying the latest batch is idempotent."""
        self.stage(batch_no, rows)
        self.commit(batch_no)
        self.compact()

    def _merged_groups(self) -> set[int]:
        return {int(entry.name) for entry in self._files.entries(self._merged)}

    def compact(self) -> None:
        """Compact each completed batch group into one sorted folder, which later reads use instead."""
        batch_numbers = self.batches()
        completed_groups = sorted({n // SNAPSHOT_EVERY for n in batch_numbers})[:-1]
        for group in set(completed_groups) - self._merged_groups():
            df = self.read_batches(
                [n for n in batch_numbers if n // SNAPSHOT_EVERY == group]
            )
            compacted_df = (
                df.orderBy(*self._order) if self._order else df.hint("rebalance")
            )
            temp_path = join_path(self._merged, f"_{group}-{uuid.uuid4().hex}")
            compacted_df.write.parquet(temp_path)
            self._files.rename(temp_path, join_path(self._merged, str(group)))

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        schema = StructType(list(self.schema)).add(BATCH_NO, "integer")
        compacted_groups = self._merged_groups() & {
            n // SNAPSHOT_EVERY for n in batch_numbers
        }
        uncompacted_paths = [
            self._folder(n)
            for n in batch_numbers
            if n // SNAPSHOT_EVERY not in compacted_groups
        ]
        reader = self.spark.read.schema(schema)
        df = (
            reader.option("basePath", self.path) if uncompacted_paths else reader
        ).parquet(*uncompacted_paths)
        if not compacted_groups:
            return df
        compacted_paths = (
            join_path(self._merged, str(group)) for group in compacted_groups
        )
        compacted_df = self.spark.read.schema(schema).parquet(*compacted_paths)
        return union_by_name(
            [
                compacted_df.filter(
                    f"{BATCH_NO} IN ({', '.join(map(str, batch_numbers))})"
                ),
                df,
            ]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those numbered below ``before``."""
        return self.read_batches(self.batches(before)).drop(BATCH_NO)


class KeyedTable:
    """A table with one row per key that supports upserts and deletes. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        commits_with: AppendTable | None = None,
    ):
        self.keys = list(keys)
        self.log = AppendTable(
            spark, path, f"{schema}, {_IS_REMOVED} boolean", keys, commits_with
        )

    def stage(
        self, batch_no: int, changes_df: DataFrame, removed: Column | None = None
    ) -> None:
        """Stage a batch with at most one row per key. Rows matching ``removed`` are treated as deletes."""
        changes_df = changes_df.withColumn(
            _IS_REMOVED, lit(False) if removed is None else removed
        )
        if batch_no % SNAPSHOT_EVERY == 0 and self.log.batches(before=batch_no):
            existing_df = self.read(before=batch_no).withColumn(_IS_REMOVED, lit(False))
            unchanged_df = existing_df.join(changes_df, self.keys, "left_anti")
            changes_df = unchanged_df.unionByName(
                changes_df.select(existing_df.columns).filter(~col(_IS_REMOVED))
            )
        self.log.stage(batch_no, changes_df)

    def upsert(
        self, batch_no: int, changes_df: DataFrame, removed: Column | None = None
    ) -> None:
        """Stage and commit a batch. Replaying the latest batch is idempotent."""
        self.stage(batch_no, changes_df, removed)
        self.log.commit(batch_no)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or its state just before batch ``before``.

        ``matching`` holds values for a subset of the key columns and filters rows before the merge.
        """
        batch_numbers = self.log.batches(before)
        snapshot_batch_no = max(
            (n for n in batch_numbers if n % SNAPSHOT_EVERY == 0), default=0
        )
        batch_numbers = [n for n in batch_numbers if n >= snapshot_batch_no]
        df = self.log.read_batches(batch_numbers)
        if batch_numbers and matching is not None:
            df = filter_by_keys(df, matching)
        if len(batch_numbers) > 1:
            df = keep_first(df, self.keys, [desc(BATCH_NO)])
        return df.filter(~col(_IS_REMOVED)).drop(_IS_REMOVED, BATCH_NO)
