"""Incremental refresh of the whole warehouse from unprocessed source rows.

New rows are merged into the dimensions and the affected month partitions of the fact tables; other
partitions are not rewritten. The date dimension and analysis tables are then derived from stored
daily aggregates instead of the facts. Tables and watermarks are committed together in one manifest.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.datasets import (
    ALL_DATASETS,
    CREDIT,
    CUSTOMERS,
    FESTIVALS,
    LEDGER_DATASETS,
    LOAD_DATE,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    ROW_SEQ,
    SALES,
    SUPPLIERS,
    Dataset,
)
from tillhouse.operators import cleaning, star_schema
from tillhouse.operators.joins import join_dimension, filter_by_keys, union_by_name
from tillhouse.operators.ordering import keep_first
from tillhouse.plans.books import Books
from tillhouse.plans.incremental import LoadWindow
from tillhouse.plans.refresh import DERIVED_TABLES
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse, month_id

# Hidden columns: a row's source sequence number, and a purchase's cost before imputation.
_PLACE, _STATED_COST = "_row_seq", "_stated_cost"

_DIMENSIONS = {
    PRODUCTS: "dim_product",
    CUSTOMERS: "dim_customer",
    SUPPLIERS: "dim_supplier",
}
# Each ledger's daily aggregate: (grouping keys besides the date, measures to sum).
_DAILY_TOTALS = {
    SALES: (("product_id", "payment_method"), ("quantity", "sales_amount")),
    PAYMENTS: ((), ("amount",)),
    PURCHASES: (("product_id",), ("quantity",)),
    CREDIT: ((), ("credit_amount",)),
}


def _to_fact_table(
    entries_df: DataFrame, ledger: Dataset, products_df: DataFrame
) -> DataFrame:
    """Compute the derived fact columns for both new and existing rows."""
    entries_df = entries_df.drop("date_id")
    if ledger is SALES:
        base_sales_df = entries_df.drop("cost_price", "revenue", "cogs", "gross_profit")
        return star_schema.build_sales_fact(base_sales_df, products_df)
    if ledger is PURCHASES:
        original_cost_df = entries_df.withColumn("unit_cost", col(_STATED_COST))
        entries_df = cleaning.impute_purchase_costs(original_cost_df, products_df)
    if ledger is CREDIT:
        entries_df = cleaning.add_outstanding_amount(entries_df)
    return star_schema.fact(entries_df, ledger)


class _IncrementalMerge:
    """Merge steps for one incremental refresh. Each step returns its up-to-date table."""

    def __init__(
        self,
        source_tables: Books,
        batch: LoadWindow,
        warehouse: Warehouse,
        is_first: bool,
    ):
        self.books = source_tables
        self.batch = batch
        self.warehouse = warehouse
        self.is_first = is_first

    def _offered(self, dataset: Dataset) -> DataFrame:
        df = cleaning.clean(self.batch.of(self.books, dataset), dataset)
        df = df.drop(LOAD_DATE).withColumnRenamed(ROW_SEQ, _PLACE)
        return (
            df.withColumn(_STATED_COST, col("unit_cost"))
            if dataset is PURCHASES
            else df
        )

    def dimension(self, dataset: Dataset) -> DataFrame:
        table_name = _DIMENSIONS[dataset]
        df = self._offered(dataset)
        if not self.is_first:
            existing_df = self.warehouse.written(table_name)
            if not self.batch.has(dataset):
                return existing_df
            df = keep_first(union_by_name([existing_df, df]), [dataset.key], [_PLACE])
        return self.warehouse.write(table_name, df, hidden=[_PLACE])

    def calendar(self) -> DataFrame:
        festivals_df = self.batch.of(self.books, FESTIVALS)
        if not self.is_first:
            festivals_df = union_by_name(
                [self.warehouse.written("raw_festivals"), festivals_df]
            )
        return self.warehouse.write(
            "raw_festivals", festivals_df, hidden=festivals_df.columns
        )

    def daily_totals(
        self, ledger: Dataset, products_df: DataFrame, cost_changes_df: DataFrame
    ) -> DataFrame:
        """Merge the batch into a ledger's fact table and recompute daily totals for changed months."""
        fact_table = f"fact_{ledger.name}"
        daily_table = f"daily_{ledger.name}"
        entries_df, months = self._offered(ledger), None
        if not self.is_first:
            entries_df, months = self._restated_months(
                entries_df, ledger, cost_changes_df
            )
            if not months:
                return self.warehouse.written(daily_table)
        fact_df = _to_fact_table(entries_df, ledger, products_df)
        self.warehouse.write(fact_table, fact_df, months, hidden=[_PLACE, _STATED_COST])
        group_keys, measures = _DAILY_TOTALS[ledger]
        grouped = self.warehouse.written(fact_table, months).groupBy(
            "date_id", ledger.date_column, *group_keys
        )
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in measures))
        return self.warehouse.write(
            daily_table, totals_df, months, hidden=totals_df.columns
        )

    def _restated_months(
        self, incoming_df: DataFrame, ledger: Dataset, cost_changes_df: DataFrame
    ) -> tuple[DataFrame, set[int]]:
        """Return the merged rows and month IDs of partitions with row or product cost changes."""
        fact_table = f"fact_{ledger.name}"
        key = ledger.key
        incoming_df = materialize(star_schema.fact(incoming_df, ledger))
        existing_df = self.warehouse.written(fact_table).selectExpr(
            key, f"{_PLACE} AS _rival_place", "date_id AS _rival_date_id"
        )
        joined_df = join_dimension(
            incoming_df, filter_by_keys(existing_df, incoming_df.select(key)), key
        )
        upserts_df = materialize(
            joined_df.filter(f"_rival_place IS NULL OR {_PLACE} < _rival_place")
        )

        affected_date_dfs = [
            upserts_df.selectExpr(
                "explode(array(date_id, _rival_date_id)) AS date_id"
            ).dropna()
        ]
        if "product_id" in ledger.columns and self.batch.has(PRODUCTS):
            affected_date_dfs.append(
                filter_by_keys(
                    self.warehouse.written(f"daily_{ledger.name}"), cost_changes_df
                )
            )
        months = {
            month
            for month, in union_by_name(affected_date_dfs)
            .select(month_id())
            .distinct()
            .collect()
        }
        retained_df = join_dimension(
            self.warehouse.written(fact_table, months),
            upserts_df.select(key),
            key,
            "left_anti",
        )
        return (
            union_by_name(
                [upserts_df.drop("_rival_place", "_rival_date_id"), retained_df]
            ),
            months,
        )


def refresh_incrementally(
    source_tables: Books, warehouse: Warehouse, night: date = date.max
) -> bool:
    """Ingest the source rows landed through ``night``; return whether the warehouse was updated.

    Afterwards, the eleven tables match a full rebuild from all rows ingested so far. Previously
    processed load dates are skipped, whether or not ``source_tables`` still contains them. After a
    full refresh, or on a new warehouse, the first run loads everything.
    """
    spark = warehouse.spark
    metadata = warehouse.note()
    batch = LoadWindow.following(metadata, 0, source_tables, ALL_DATASETS, night)
    if metadata and batch.is_empty:
        return False
    merge = _IncrementalMerge(source_tables, batch, warehouse, is_first=not metadata)
    with warehouse.refreshing(batch.note, keep_tables=bool(metadata)):
        previous_products_df = warehouse.written("dim_product") if metadata else None
        dimension_jobs = [partial(merge.dimension, dataset) for dataset in _DIMENSIONS]
        raw_festivals_df, products_df, *_ = run_concurrently(
            spark, [merge.calendar, *dimension_jobs]
        )
        costs_df = products_df.select("product_id", "cost_price")
        changed_df = (
            costs_df
            if previous_products_df is None
            else costs_df.subtract(previous_products_df.select(costs_df.columns))
        )
        cost_changes_df = changed_df.select("product_id")

        ledger_jobs = [
            partial(merge.daily_totals, ledger, products_df, cost_changes_df)
            for ledger in LEDGER_DATASETS
        ]
        ledger_totals = zip(LEDGER_DATASETS, run_concurrently(spark, ledger_jobs))
        input_tables = {
            f"fact_{ledger.name}": totals_df for ledger, totals_df in ledger_totals
        }
        input_tables["dim_product"] = products_df
        festival_source = Books({FESTIVALS: raw_festivals_df}.get)

        def write_derived_table(name: str) -> None:
            warehouse.write(name, DERIVED_TABLES[name](input_tables, festival_source))

        run_concurrently(
            spark, [partial(write_derived_table, name) for name in DERIVED_TABLES]
        )
    return True
