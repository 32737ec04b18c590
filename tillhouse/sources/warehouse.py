"""Warehouse storage: Parquet tables under one root folder, queryable by name in Spark SQL."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.functions.names import quoted
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.session import defaulting

MONTH_ID = "month_id"
_UNPARTITIONED = "whole"

# With a concurrent file writer per month, a task can sort by date alone, which enables radix sort.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_MONTHS = 48

# Lets reports written for SQLite run unchanged. Supports %Y, %m, %d, %j, %w and %W.
_STRFTIME_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION strftime(pattern STRING, day DATE) RETURNS STRING
RETURN replace(replace(replace(replace(replace(replace(pattern,
    '%Y', lpad(year(day), 4, '0')),
    '%m', lpad(month(day), 2, '0')),
    '%d', lpad(dayofmonth(day), 2, '0')),
    '%j', lpad(dayofyear(day), 3, '0')),
    '%w', string(dayofweek(day) - 1)),
    '%W', lpad((dayofyear(day) + 6 - weekday(day)) div 7, 2, '0'))
"""


class WarehouseError(RuntimeError):
    """Raised when the warehouse cannot provide complete and consistent data."""


def month_id() -> Column:
    """Derive a fact row's month from ``date_id`` as a yyyyMM integer."""
    return expr("int(date_id div 100)").alias(MONTH_ID)


class Warehouse:
    """Versioned tables and report files stored under ``root``.

    Each refresh writes to its own folder and commits by adding a manifest that lists each table's
    folders. Readers use the latest manifest, so they see the last complete snapshot during a
    refresh or after a failed one, and a table they have already opened never changes.
    Fact tables are partitioned by month. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table_dir = join_path(root, "tables")
        self.report_dir = join_path(root, "reports")
        self._manifest_dir = join_path(root, "manifests")
        self._files = FileSystem(spark)
        self._refresh_id = ""
        self._written: dict[str, dict] = {}

    @contextmanager
    def refreshing(
        self, note: dict | None = None, keep_tables: bool = False
    ) -> Iterator[None]:
        """Group writes into one atomic refresh, published only if all of them succeed.

        With ``keep_tables``, tables and month partitions that are not rewritten are carried over.
        """
        version = f"{self._version() + 1:08d}"
        self._refresh_id = f"{version}-{uuid.uuid4().hex}"
        self._written = self._manifest()["tables"] if keep_tables else {}
        with defaulting(self.spark, {_MAX_WRITERS_SETTING: str(MAX_OPEN_MONTHS)}):
            yield
        temp_path = join_path(self._manifest_dir, f"_{self._refresh_id}")
        self._files.write_json(temp_path, {"tables": self._written, "note": note or {}})
        self._files.rename(temp_path, join_path(self._manifest_dir, version))

    def write(
        self,
        name: str,
        rows: DataFrame,
        months: Collection[int] | None = None,
        hidden: Collection[str] = (),
    ) -> DataFrame:
        """Replace a table, or the given ``months`` of a fact table, and return the full updated table.

        Fact rows are sorted by date within each file so date filters can skip most Parquet pages.
        Readers do not see ``hidden`` columns, or tables whose columns are all hidden.
        """
        folder = join_path(self._refresh_id, name)
        path = join_path(self.table_dir, folder)
        if "date_id" in rows.columns and not name.startswith("dim_"):
            month_sort_keys = (
                [] if int(self.spark.conf.get(_MAX_WRITERS_SETTING)) > 0 else [MONTH_ID]
            )
            sorted_df = rows.select("*", month_id()).sortWithinPartitions(
                *month_sort_keys, "date_id"
            )
            sorted_df.write.parquet(path, partitionBy=MONTH_ID)
            partition_dirs = (entry.name for entry in self._files.entries(path))
            folders = {
                subdir.partition("=")[2]: join_path(folder, subdir)
                for subdir in partition_dirs
            }
        else:
            rows.write.parquet(path)
            folders = {_UNPARTITIONED: folder}
        if months is not None:
            existing_folders = self._written[name]["folders"]
            folders |= {
                month: subdir
                for month, subdir in existing_folders.items()
                if int(month) not in months
            }
        self._written[name] = {
            "schema": rows.schema.jsonValue(),
            "columns": [column for column in rows.columns if column not in hidden],
            "folders": folders,
        }
        return self.written(name)

    def written(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a table from the in-progress refresh, including its hidden columns."""
        return self._open(self._written[name], months)

    def _open(self, metadata: dict, months: Collection[int] | None) -> DataFrame:
        paths = [
            join_path(self.table_dir, folder)
            for partition, folder in metadata["folders"].items()
            if months is None or partition == _UNPARTITIONED or int(partition) in months
        ]
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )

    def _version(self) -> int:
        versions = (
            int(entry.name) for entry in self._files.entries(self._manifest_dir)
        )
        return max(versions, default=0)

    def _manifest(self) -> dict:
        manifest = self._files.read_json(
            join_path(self._manifest_dir, f"{self._version():08d}")
        )
        if not manifest:
            raise WarehouseError(
                f"No refresh has finished at {self.root}; run one first"
            )
        return manifest

    def _published(self) -> dict[str, dict]:
        tables = self._manifest()["tables"]
        return {
            name: metadata for name, metadata in tables.items() if metadata["columns"]
        }

    def note(self) -> dict:
        """Return the commit metadata of the last completed refresh, or an empty dict if there is none."""
        return self._manifest()["note"] if self._version() else {}

    def tables(
        self, *names: str, months: Collection[int] | None = None
    ) -> dict[str, DataFrame]:
        """Read the named tables (default: all) from one snapshot. ``months`` (yyyyMM) filters fact tables."""
        published = self._published()
        if missing_tables := [name for name in names if name not in published]:
            raise WarehouseError(
                f"{self.root} lacks {', '.join(missing_tables)}; run a refresh first"
            )
        return {
            name: self._open(published[name], months).select(
                *map(quoted, published[name]["columns"])
            )
            for name in names or sorted(published)
        }

    def table(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        return self.tables(name, months=months)[name]

    def superseded_folders(self) -> list[str]:
        """List folders from earlier or failed refreshes that the latest manifest does not reference.

        They are not cleaned up automatically, but are safe to delete once readers of older snapshots finish.
        """
        latest_version = self._version()
        tables = self._manifest()["tables"].values()
        referenced_folders = {
            folder.partition("/")[0] for t in tables for folder in t["folders"].values()
        }
        return [
            entry.path
            for entry in self._files.entries(self.table_dir)
            if entry.name not in referenced_folders
            and int(entry.name.partition("-")[0]) <= latest_version
        ]

    def register(self, *names: str) -> None:
        """Register the named tables (default: all) as read-only temporary views."""
        self.spark.sql(_STRFTIME_DDL)
        for name, df in self.tables(*names).items():
            # A view directly over the files would accept INSERT; the no-op filter makes it read-only.
            df.filter("true").createOrReplaceTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query against the latest published tables."""
        self.register(
            *(name for name in self._published() if name in statement.lower())
        )
        return self.spark.sql(statement)
