"""Shared base for streaming jobs: read ledger deliveries and keep the first valid row per id.

Deliveries are directories of Parquet files in the landing layout, under ``<inbox>/<dataset>/``.
They must appear atomically and in source order. No Spark event-time watermark is set, because
duplicates must be dropped and late rows counted no matter how late they arrive.

Deduplication needs each id's valid row count and the sort key of its first valid row. A
long-running job keeps these in Spark's state store, where a small batch touches only its own ids.
An ``availableNow`` job would reload that store on every run and update it one id at a time, so it
keeps the ids in a table and aggregates them in bulk. A target keeps the backend it started with.

Both backends report only exceptions (duplicate or missing ids), which avoids joining a batch to an
id list of the same size. All other job state lives in the job's tables, which are read as of the
previous batch and committed under the current batch number. Replaying a batch after a restart is
therefore idempotent.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import LANDING_COLUMNS, LOAD_DATE, ROW_SEQ, Dataset
from tillhouse.functions.parsing import read_text
from tillhouse.operators.cleaning import IS_VALID, validate_columns
from tillhouse.operators.joins import join_dimension, filter_by_keys, union_by_name
from tillhouse.operators.quality import validate_with_evidence
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.runtime.session import (
    limit_task_size,
    defaulting,
    estimated_bytes,
    run_concurrently,
    is_local_mode,
)
from tillhouse.sources.batch_tables import AppendTable
from tillhouse.sources.landing import landing_schema

# The set of seen ids is unbounded, so keep state on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SEEN_IDS_SCHEMA = (
    f"dataset string, record_id string, {ROW_SEQ} bigint, {LOAD_DATE} date"
)
# Above this history-to-batch size ratio, filter stored ids to the batch's ids before aggregating.
LONG_HISTORY = 8

# Ids take over ten times their stored size in a hash table, so keep partitions small.
ID_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Parquet files can be split across tasks only at row group boundaries.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 * 1024 * 1024}

_ID_COLUMNS = ("dataset", "record_id")


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = dict(STATE_SETTINGS)
    if is_local_mode(spark):
        # Each partition gets its own state store, and the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


def emit_watermark(
    spark: SparkSession, inbox: str, ledger: Dataset, night: date
) -> None:
    """Mark a ledger as delivered through load date ``night``, even if it has no rows that recent.

    The marker is a single-row delivery without a ``row_seq``, so it is never treated as data.
    """
    fs = FileSystem(spark)
    ledger_dir = join_path(inbox, ledger.name)
    marker_path = join_path(ledger_dir, f"closed-{night}")
    if not fs.exists(marker_path):
        temp_path = join_path(ledger_dir, f"_{uuid.uuid4().hex}")
        spark.range(1).select(lit(night).alias(LOAD_DATE)).write.parquet(temp_path)
        fs.rename(temp_path, marker_path)


def _numeric_sort_key(order: Sequence[str]) -> Column:
    """Encode the ordering columns as one number, since ``min`` over a struct forces a sort."""
    if LOAD_DATE not in order:
        return col(ROW_SEQ)
    epoch_day = coalesce(unix_date(LOAD_DATE), lit(-(2**31)))
    return epoch_day * Decimal(2**64) + col(ROW_SEQ)


def _filter_by_ledgers(rows: DataFrame, ledgers: Sequence[Dataset]) -> DataFrame:
    return rows.filter(col("dataset").isin([ledger.name for ledger in ledgers]))


def _exceptions(places: DataFrame, *measures: Column) -> DataFrame:
    """Return duplicate or missing ids, with their valid row count and lowest sort key."""
    # Aggregate instead of using dropDuplicates, which would keep an arbitrary row within a batch
    # and shuffle every duplicate of a hot key to one task.
    id_stats_df = places.groupBy(*_ID_COLUMNS).agg(
        count("place").alias("copies"), F.min("place").alias("first_place"), *measures
    )
    return id_stats_df.filter("copies != 1")


class MicroBatch:
    """The rows of one micro-batch, plus its ids that are duplicated or missing so far."""

    def __init__(
        self,
        number: int,
        staged_df: DataFrame,
        exceptions_df: DataFrame,
        columns: Mapping[Dataset, Sequence[str]],
        order: Sequence[str],
    ):
        self.number = number
        self._stored = staged_df
        self._exceptions = exceptions_df
        self._columns = columns
        self._order = order

    def _named(
        self, rows: DataFrame, ledgers: Sequence[Dataset], *extra_cols: Column
    ) -> DataFrame:
        """Select the job's requested columns, restoring each ledger's key from ``record_id``."""
        exprs = {
            name: col(name) for ledger in ledgers for name in self._columns[ledger]
        }
        for ledger in ledgers:
            if ledger.key in self._columns[ledger]:
                key_expr = when(col("dataset") == ledger.name, col("record_id"))
                is_shared = ledger.key in rows.columns
                exprs[ledger.key] = (
                    key_expr.otherwise(exprs[ledger.key]) if is_shared else key_expr
                )
        with_keys_df = rows.withColumns(exprs)
        return with_keys_df.select(
            "dataset", *LANDING_COLUMNS, IS_VALID, *exprs, *extra_cols
        )

    def rows(self, *ledgers: Dataset) -> DataFrame:
        """Return the batch's typed rows for ``ledgers``, with ``dataset`` and ``is_valid``."""
        return self._named(
            _filter_by_ledgers(self._stored, ledgers).dropna(subset=[ROW_SEQ]), ledgers
        )

    def judged(self, *ledgers: Dataset) -> DataFrame:
        """Return ``rows`` with an ``is_new`` flag marking those that ``new`` returns."""
        rows = (
            _filter_by_ledgers(self._stored, ledgers)
            .filter(isnotnull(ROW_SEQ))
            .drop("first_place")
        )
        duplicate_ids_df = (
            _filter_by_ledgers(self._exceptions, ledgers)
            .filter("copies > 1")
            .drop("copies")
        )
        is_first = isnull("first_place") | (
            col("first_place") == _numeric_sort_key(self._order)
        )
        is_new = (col(IS_VALID) & is_first).alias("is_new")
        return self._named(
            join_dimension(rows, duplicate_ids_df, _ID_COLUMNS), ledgers, is_new
        )

    def new(self, *ledgers: Dataset) -> DataFrame:
        """Return rows that are the first valid occurrence of their id in the whole stream."""
        return self.judged(*ledgers).filter("is_new").drop(IS_VALID, "is_new")

    def missing_ids(self, ledger: Dataset) -> DataFrame:
        """Return the ledger's ids that this batch references but that have no valid row yet."""
        missing_df = _filter_by_ledgers(self._exceptions, [ledger]).filter("copies = 0")
        return missing_df.select(col("record_id").alias(ledger.key))

    def last_nights(self) -> dict[str, date]:
        """Return the batch's latest load date per dataset name, including watermark markers."""
        max_dates_df = (
            self._stored.dropna(subset=[LOAD_DATE])
            .groupBy("dataset")
            .agg(F.max(LOAD_DATE))
        )
        return dict(max_dates_df.collect())


class LedgerStream(ABC):
    """A job that streams ledgers from ``inbox`` and writes tables and checkpoints to ``target``."""

    # The ledgers that the job reads, and the columns required from each.
    columns: Mapping[Dataset, Sequence[str]]
    # Deduplication order within an id: by row sequence, optionally preceded by load date.
    order: Sequence[str] = (ROW_SEQ,)
    # Maps a ledger with a foreign key to the ledger it references; see ``MicroBatch.missing_ids``.
    references: Mapping[Dataset, Dataset] = {}

    def __init__(self, spark: SparkSession, inbox: str, target: str):
        self.spark = spark
        self.inbox = inbox
        self.target = target
        self._staging = create_scratch_folder(spark, "stream")
        self._progress = join_path(target, "_progress")
        self._seen_ids = AppendTable(
            spark, join_path(target, "seen_ids"), SEEN_IDS_SCHEMA
        )

    @abstractmethod
    def absorb(self, batch: MicroBatch) -> None:
        """Update the stored tables with one batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` under ``name``, overwriting the previous batch's staged data.

        The data is read back in the caller's session, because adaptive query execution is disabled
        in a stateful stream's own session.
        """
        path = join_path(self._staging, name)
        rows.write.options(**SMALL_ROW_GROUPS).parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def _follow(self, ledger: Dataset) -> DataFrame:
        ledger_dir = join_path(self.inbox, ledger.name)
        FileSystem(self.spark).make_folder(ledger_dir)
        reader = self.spark.readStream.schema(landing_schema(ledger))
        return reader.parquet(ledger_dir, recursiveFileLookup=True)

    @staticmethod
    def _typed(
        raw_df: DataFrame, ledger: Dataset, col_names: Sequence[str] = ()
    ) -> DataFrame:
        non_key_cols = [
            *LANDING_COLUMNS,
            *(name for name in col_names if name != ledger.key),
        ]
        if "original" in col_names:
            validated_df = validate_with_evidence(raw_df, ledger)
        else:
            validated_df = validate_columns(raw_df, ledger, [ledger.key, *non_key_cols])
        record_id = col(ledger.key).alias("record_id")
        return validated_df.select(
            lit(ledger.name).alias("dataset"), record_id, IS_VALID, *non_key_cols
        )

    def _arrivals(self, use_state_store: bool = True) -> DataFrame:
        """Build the stream of typed rows, including id exceptions if ``use_state_store`` is set."""
        sources = {ledger: self._follow(ledger) for ledger in self.columns}
        typed_dfs = (
            self._typed(sources[ledger], ledger, names)
            for ledger, names in self.columns.items()
        )
        if not use_state_store:
            return union_by_name(typed_dfs)
        valid_df = union_by_name(
            self._typed(sources[ledger], ledger) for ledger in sources
        ).filter(IS_VALID)
        # A row with a null sort key leaves its id's state unchanged but makes the store emit it.
        lookup_dfs = (
            sources[ledger]
            .select(lit(parent.name), read_text(col(parent.key)))
            .toDF(*_ID_COLUMNS)
            .dropna()
            for ledger, parent in self.references.items()
        )
        sort_keys_df = union_by_name(
            [
                valid_df.select(
                    *_ID_COLUMNS, _numeric_sort_key(self.order).alias("place")
                ),
                *lookup_dfs,
            ]
        )
        return union_by_name([_exceptions(sort_keys_df), *typed_dfs])

    def _add_exceptions(self, staged_df: DataFrame, number: int) -> DataFrame:
        """Record a staged batch's ids as seen, and append its id exceptions to the staged rows."""
        sort_key = _numeric_sort_key(self.order).alias("place")
        valid_df = staged_df.filter(IS_VALID)
        lookup_dfs = (
            _filter_by_ledgers(staged_df, [ledger])
            .select(lit(parent.name), parent.key)
            .toDF(*_ID_COLUMNS)
            .dropna()
            for ledger, parent in self.references.items()
        )
        current_ids_df = union_by_name(
            [valid_df.select(*_ID_COLUMNS, sort_key), *lookup_dfs]
        ).withColumn("is_named", lit(True))
        seen_ids_df = self._seen_ids.read(before=number)
        path = join_path(self._staging, "arrivals")

        all_ids_df = union_by_name([current_ids_df, seen_ids_df])
        with defaulting(self.spark, ID_PARTITION_SETTINGS), limit_task_size(
            self.spark, [all_ids_df]
        ):
            if estimated_bytes(seen_ids_df) > LONG_HISTORY * estimated_bytes(
                current_ids_df
            ):
                seen_ids_df = filter_by_keys(
                    seen_ids_df, current_ids_df.select("record_id", "dataset")
                )
            sort_keys_df = union_by_name(
                [current_ids_df, seen_ids_df.select(*_ID_COLUMNS, sort_key)]
            )
            exceptions_df = _exceptions(
                sort_keys_df, bool_or("is_named").alias("is_named")
            )
            exceptions_df = union_by_name(
                [exceptions_df.filter("is_named").drop("is_named"), staged_df.limit(0)]
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._seen_ids.append(number, valid_df),
                    lambda: exceptions_df.write.parquet(path, mode="append"),
                ],
            )
        return self.spark.read.schema(exceptions_df.schema).parquet(path)

    def _uses_state_store(self, interval: str | None) -> bool:
        """Check the target's existing id backend; ``interval`` decides only if it has none yet."""
        if self._seen_ids.batches():
            return False
        return bool(interval) or FileSystem(self.spark).exists(
            join_path(self._progress, "state")
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or else ``availableNow``."""
        use_state_store = self._uses_state_store(interval)

        def process_batch(batch_df: DataFrame, number: int) -> None:
            # Stage first, or every action on the batch would parse it and update the state again.
            staged_df = self.stage(batch_df, "arrivals")
            if not use_state_store:
                staged_df = self._add_exceptions(staged_df, number)
            # Stage exceptions separately so Spark knows their size and can broadcast them if small.
            exceptions_df = staged_df.filter(isnotnull("copies")).select(
                *_ID_COLUMNS, "copies", "first_place"
            )
            exceptions_df = self.stage(exceptions_df, "exceptions")
            self.absorb(
                MicroBatch(number, staged_df, exceptions_df, self.columns, self.order)
            )

        writer = (
            self._arrivals(use_state_store)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
        )
        with defaulting(self.spark, _stream_settings(self.spark)):
            return writer.start()

    def drain(self) -> None:
        """Process everything delivered since the last run, then stop."""
        self.start().awaitTermination()
