"""Incremental loads that update a stored table from unprocessed load dates only.

A load stores its watermarks in the metadata of its table's latest commit, so data and watermarks
are committed atomically: a run that fails before the commit changes nothing, and the next run
resumes from the same point. Each watermark is the latest load date actually found in its source, so
running before a date's data has landed does not cause a later run to skip it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.datasets import (
    CREDIT,
    LOAD_DATE,
    PAYMENTS,
    PRODUCTS,
    ROW_SEQ,
    SALES,
    Dataset,
)
from tillhouse.functions.amounts import MONEY
from tillhouse.functions.calendar import date_id
from tillhouse.operators import cleaning, prices, reconciliation, star_schema
from tillhouse.operators.joins import filter_by_keys, union_by_name
from tillhouse.operators.ordering import keep_first
from tillhouse.operators.totals import updated_totals
from tillhouse.plans.books import Books
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.batch_tables import AppendTable, KeyedTable
from tillhouse.sources.landing import filter_by_load_date

# Default load date of the last accounting close.
LAST_CLOSE = date(2026, 8, 31)


@dataclass(frozen=True)
class LoadWindow:
    """A batch's load dates by dataset name: ``after`` (exclusive) to ``through`` (inclusive)."""

    number: int
    after: Mapping[str, date]
    through: Mapping[str, date]

    @classmethod
    def following(
        cls,
        note: Mapping,
        number: int,
        source_tables: Books,
        datasets: Sequence[Dataset],
        night: date,
    ) -> LoadWindow:
        """Build the window of data landed after the watermarks in ``note``, through ``night``."""
        watermarks = {
            name: date.fromisoformat(iso_date)
            for name, iso_date in note.get("nights", {}).items()
        }
        load_dates_df = union_by_name(
            filter_by_load_date(
                source_tables.raw(dataset), watermarks.get(dataset.name), night
            ).select(lit(dataset.name).alias("dataset"), LOAD_DATE)
            for dataset in datasets
        )
        new_watermarks = dict(
            load_dates_df.groupBy("dataset").agg(F.max(LOAD_DATE)).collect()
        )
        return cls(number, watermarks, watermarks | new_watermarks)

    @property
    def note(self) -> dict:
        """The watermarks to store as commit metadata once the batch is loaded."""
        return {
            "nights": {
                name: watermark.isoformat() for name, watermark in self.through.items()
            }
        }

    @property
    def is_empty(self) -> bool:
        return self.through == self.after

    def has(self, dataset: Dataset) -> bool:
        return self.through.get(dataset.name) != self.after.get(dataset.name)

    def of(self, source_tables: Books, dataset: Dataset) -> DataFrame:
        """Return the dataset's raw rows within this window."""
        raw_df = filter_by_load_date(
            source_tables.raw(dataset),
            self.after.get(dataset.name),
            self.through.get(dataset.name),
        )
        return raw_df if self.has(dataset) else raw_df.limit(0)


def _ids(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    return cleaning.cast_columns(raw_df, dataset).select(dataset.key)


class IncrementalLoad(ABC):
    """Base class for a stored table that tracks a load date watermark for each of its ``sources``."""

    sources: Sequence[Dataset]

    def __init__(self, log: AppendTable):
        self._log = log

    def _next_number(self) -> int:
        return max(self._log.batches(), default=0) + 1

    def pending(
        self, source_tables: Books, night: date, number: int = 0
    ) -> LoadWindow | None:
        """Return the next batch to load through ``night``, or None if no new data has landed.

        The batch gets the next available number, or ``number`` if that is higher.
        """
        number = max(number, self._next_number())
        batch = LoadWindow.following(
            self._log.latest_note(), number, source_tables, self.sources, night
        )
        return None if batch.is_empty else batch

    @abstractmethod
    def stage(self, source_tables: Books, batch: LoadWindow) -> None:
        """Write the batch's changes without committing them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored table."""

    def run(
        self, source_tables: Books, night: date, number: int = 0
    ) -> LoadWindow | None:
        """Load new data through ``night``. A source's load dates must land complete and in order."""
        batch = self.pending(source_tables, night, number)
        if batch:
            self.stage(source_tables, batch)
            self._log.commit(batch.number, batch.note)
        return batch


class SalesLoad(IncrementalLoad):
    """Append-only load of new sale IDs into the sales fact table. Existing sales never change."""

    sources = (SALES,)

    def __init__(self, spark: SparkSession, target: str):
        path = join_path(target, "fact_sales")
        super().__init__(
            AppendTable(spark, path, star_schema.SALES_FACT_SCHEMA, [SALES.key])
        )

    def stage(self, source_tables: Books, batch: LoadWindow) -> None:
        self._log.compact()
        raw_sales_df = batch.of(source_tables, SALES)
        new_sales_df = cleaning.clean(raw_sales_df, SALES)
        if batch.after:
            new_sales_df = new_sales_df.join(
                self.stored_among(raw_sales_df), "sale_id", "left_anti"
            )
        self._log.stage(
            batch.number,
            star_schema.build_sales_fact(new_sales_df, source_tables.dim_product),
        )

    def stored_among(self, raw_sales_df: DataFrame) -> DataFrame:
        """Return the sale IDs in ``raw_sales_df`` that already exist in the table."""
        return filter_by_keys(
            self._log.read().select("sale_id"), _ids(raw_sales_df, SALES)
        )

    def read(self) -> DataFrame:
        """Read the stored sales, each with the ``batch_no`` that inserted it."""
        return self._log.read_batches(self._log.batches())


class CreditLedger(IncrementalLoad):
    """Credit entries with their latest repayments, upserted from the latest valid row per key."""

    sources = (CREDIT,)
    SCHEMA = (
        "credit_id string, customer_id string, credit_date date, due_date date, "
        f"credit_amount {MONEY}, amount_paid {MONEY}, outstanding_amount decimal(13,2), "
        f"date_id int, {ROW_SEQ} bigint"
    )

    def __init__(self, spark: SparkSession, target: str):
        path = join_path(target, "credit_ledger")
        self._table = KeyedTable(spark, path, self.SCHEMA, [CREDIT.key])
        super().__init__(self._table.log)

    def _changes(self, raw_credit_df: DataFrame) -> DataFrame:
        incoming_df = cleaning.add_outstanding_amount(
            cleaning.clean(raw_credit_df, CREDIT, last_wins=True)
        )
        existing_df = self._table.read(matching=_ids(raw_credit_df, CREDIT))
        versions_df = existing_df.select(CREDIT.key, col(ROW_SEQ).alias("stored_seq"))
        is_newer = col("stored_seq").isNull() | (col(ROW_SEQ) > col("stored_seq"))
        upserts_df = incoming_df.join(versions_df, CREDIT.key, "left").filter(is_newer)
        return upserts_df.withColumn("date_id", date_id(CREDIT.date_column))

    def stage(self, source_tables: Books, batch: LoadWindow) -> None:
        self._table.stage(batch.number, self._changes(batch.of(source_tables, CREDIT)))

    def apply(self, raw_credit_df: DataFrame) -> None:
        """Upsert out-of-band raw rows, such as a redelivered file. Stale rows are ignored."""
        number = self._next_number()
        self._table.stage(number, self._changes(raw_credit_df))
        self._log.commit(number, self._log.latest_note())

    def read(self) -> DataFrame:
        return self._table.read()


class PriceHistory(IncrementalLoad):
    """Effective-dated (SCD Type 2) history of each product's cost and selling price."""

    sources = (PRODUCTS,)

    def __init__(self, spark: SparkSession, target: str):
        path = join_path(target, "product_price_history")
        self._table = KeyedTable(
            spark, path, prices.HISTORY_SCHEMA, ["product_id", "version"]
        )
        super().__init__(self._table.log)

    def stage(self, source_tables: Books, batch: LoadWindow) -> None:
        incoming_df = batch.of(source_tables, PRODUCTS)
        history_df = self._table.read(matching=incoming_df.select("product_id"))
        self._table.stage(
            batch.number, prices.price_history_changes(history_df, incoming_df)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DailyReconciliation(IncrementalLoad):
    """Daily reconciliation in which late-arriving rows restate the totals for their event date.

    Alongside the daily totals, state tables store the required columns of each ID's deduplicated
    row, sorted by ID. Only the IDs in a batch are looked up: their previous contributions are
    subtracted from the totals and their current ones are added. ``entries`` counts each day's sales
    and payments, so that a day is deleted when its count reaches zero.
    """

    sources = (SALES, PAYMENTS)
    SCHEMA = f"{reconciliation.RECONCILIATION_SCHEMA}, entries bigint"
    KEPT_COLUMNS = {
        SALES: f"sale_date date, sales_amount {MONEY}, payment_method string",
        PAYMENTS: f"transaction_date date, amount {MONEY}",
    }

    def __init__(self, spark: SparkSession, target: str):
        path = join_path(target, "payment_reconciliation")
        self._table = KeyedTable(spark, path, self.SCHEMA, ["date"])
        super().__init__(self._table.log)
        self._kept = {
            ledger: KeyedTable(
                spark,
                join_path(target, f"reconciled_{ledger.name}"),
                f"{ledger.key} string, {ROW_SEQ} bigint, {columns}",
                [ledger.key],
                commits_with=self._log,
            )
            for ledger, columns in self.KEPT_COLUMNS.items()
        }

    def _stage_kept(
        self, source_tables: Books, batch: LoadWindow, ledger: Dataset
    ) -> tuple[DataFrame, ...]:
        """Stage a ledger's deduplicated rows; return (current, previous) rows for the batch's IDs."""
        raw_df = batch.of(source_tables, ledger)
        state_table = self._kept[ledger]
        existing_df = state_table.read(matching=_ids(raw_df, ledger))
        incoming_df = cleaning.clean(raw_df, ledger).select(existing_df.columns)
        candidates_df = materialize(
            union_by_name([incoming_df, existing_df.withColumn("is_stored", lit(True))])
        )
        deduplicated_df = keep_first(candidates_df, [ledger.key], [ROW_SEQ])
        state_table.stage(batch.number, deduplicated_df.filter("is_stored IS NULL"))
        return deduplicated_df, candidates_df.filter("is_stored")

    @staticmethod
    def _postings(sales: DataFrame, payments: DataFrame, sign: int) -> DataFrame:
        signed_totals = {
            name: col(name) * sign for name in ("sales_total", "payment_total")
        }
        entries_df = reconciliation.cash_entries(sales, payments)
        return entries_df.withColumns(signed_totals | {"entries": lit(sign)})

    def stage(self, source_tables: Books, batch: LoadWindow) -> None:
        staging_jobs = [
            partial(self._stage_kept, source_tables, batch, ledger)
            for ledger in self.sources
        ]
        current_dfs, previous_dfs = zip(
            *run_concurrently(self._log.spark, staging_jobs)
        )
        deltas_df = union_by_name(
            [
                self._postings(*current_dfs, sign=1),
                self._postings(*previous_dfs, sign=-1),
            ]
        )
        daily_df = reconciliation.add_reconciliation_status(
            updated_totals(self._table.read(), deltas_df, ["date"])
        )
        self._table.stage(batch.number, daily_df, removed=col("entries") == 0)

    def read(self, before: int | None = None) -> DataFrame:
        return self._table.read(before).drop("entries")

    def restatement(self, batch_no: int) -> DataFrame:
        """Return the days that a batch added, removed or restated."""
        return reconciliation.find_restated_days(
            self.read(batch_no), self.read(batch_no + 1)
        )


def product_price_history(
    spark: SparkSession, source_dir: str, last_close: date = LAST_CLOSE
) -> DataFrame:
    """Load the price history through ``last_close``, then merge in all later product rows."""
    source_tables = Books.landed(spark, source_dir)
    history_load = PriceHistory(spark, create_scratch_folder(spark, "prices"))
    history_load.run(source_tables, last_close)
    history_load.run(source_tables, date.max)
    return history_load.read()


def reconciliation_restatement(
    spark: SparkSession, source_dir: str, last_close: date = LAST_CLOSE
) -> DataFrame:
    """Return the reconciliation days added or restated by rows loaded after ``last_close``."""
    source_tables = Books.landed(spark, source_dir)
    reconciliation_load = DailyReconciliation(
        spark, create_scratch_folder(spark, "reconciliation")
    )
    reconciliation_load.run(source_tables, last_close)
    reconciliation_load.run(source_tables, date.max, number=2)
    return reconciliation_load.restatement(2)
