"""Full refresh of the warehouse, and exports to report files or a database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date, timedelta
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.datasets import (
    CREDIT,
    CUSTOMERS,
    KEYED_DATASETS,
    LEDGER_DATASETS,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Dataset,
)
from tillhouse.functions.amounts import VALUE_TOTAL_TYPE, sum_or_zero
from tillhouse.operators import (
    festivals,
    inventory,
    quality,
    reconciliation,
    star_schema,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.tallies import report_totals
from tillhouse.plans.books import Books
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.runtime.session import limit_task_size, run_concurrently
from tillhouse.sources.csv_files import read_sources
from tillhouse.sources.database import Database, embedded_url
from tillhouse.sources.landing import filter_by_load_date, read_landed_in_full
from tillhouse.sources.reports import export_reports
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Built from the raw sources.
SOURCE_TABLES = (
    "fact_sales",
    "fact_payments",
    "fact_purchases",
    "fact_credit",
    "dim_product",
    "dim_customer",
    "dim_supplier",
)

# Built from the tables above after they are written, to avoid cleaning any ledger twice.
DERIVED_TABLES: Mapping[str, Callable[[Tables, Books], DataFrame]] = {
    "dim_date": lambda stored_tables, source_tables: star_schema.build_date_dimension(
        {ledger: stored_tables[f"fact_{ledger.name}"] for ledger in LEDGER_DATASETS}
    ),
    "inventory_snapshot": lambda stored_tables, source_tables: inventory.inventory_snapshot(
        stored_tables["dim_product"],
        stored_tables["fact_purchases"],
        stored_tables["fact_sales"],
    ),
    "payment_reconciliation": lambda stored_tables, source_tables: reconciliation.payment_reconciliation(
        stored_tables["fact_sales"], stored_tables["fact_payments"]
    ),
    "festival_demand": lambda stored_tables, source_tables: festivals.festival_demand(
        stored_tables["fact_sales"],
        source_tables.festivals,
        stored_tables["dim_product"],
    ),
}

WAREHOUSE_TABLES = (*SOURCE_TABLES, *DERIVED_TABLES)
REPORTED_TABLES = ("payment_reconciliation", "inventory_snapshot", "festival_demand")
QUALITY_REPORT = "data_quality_report"

# Tables holding a dataset's cleaned rows unchanged. Excludes purchases, whose costs are imputed.
_CLEANED_TABLE_NAMES = {
    PRODUCTS: "dim_product",
    CUSTOMERS: "dim_customer",
    SUPPLIERS: "dim_supplier",
    SALES: "fact_sales",
    PAYMENTS: "fact_payments",
    CREDIT: "fact_credit",
}

# The column summed for each table's control total, a quick check of load completeness.
CONTROL_COLUMNS = {
    "fact_sales": "revenue",
    "fact_payments": "amount",
    "fact_purchases": "purchase_amount",
    "fact_credit": "outstanding_amount",
    "inventory_snapshot": "current_stock_estimate",
    "payment_reconciliation": "difference",
    "festival_demand": "festival_window_units",
}

# The quality report is published as a file; a database table of this name would only go stale.
STALE_DATABASE_TABLE = "data_quality_log"


def build_warehouse(
    source_tables: Books, warehouse: Warehouse, without: Collection[str] = ()
) -> Tables:
    """Overwrite the warehouse tables, except those in ``without``; return the stored tables."""
    stored_tables: dict[str, DataFrame] = {}

    def build_and_write(name: str) -> DataFrame:
        builder = DERIVED_TABLES.get(name)
        return warehouse.write(
            name,
            (
                builder(stored_tables, source_tables)
                if builder
                else getattr(source_tables, name)
            ),
        )

    ledger_dfs = [
        source_tables.raw(ledger)
        for ledger in LEDGER_DATASETS
        if f"fact_{ledger.name}" not in without
    ]
    with warehouse.refreshing(), limit_task_size(warehouse.spark, ledger_dfs):
        for stage in (SOURCE_TABLES, DERIVED_TABLES):
            table_names = [name for name in stage if name not in without]
            written_dfs = run_concurrently(
                warehouse.spark,
                [partial(build_and_write, name) for name in table_names],
            )
            stored_tables.update(zip(table_names, written_dfs))
    return stored_tables


def refresh(source_tables: Books, warehouse: Warehouse) -> Tables:
    """Overwrite all eleven tables and the four report files; return the exported reports."""
    tables = build_warehouse(source_tables, warehouse)
    cleaned_tables = {
        dataset: tables[name] for dataset, name in _CLEANED_TABLE_NAMES.items()
    }
    reports = {name: tables[name] for name in REPORTED_TABLES}
    reports[QUALITY_REPORT] = quality.quality_report(
        source_tables.sources(KEYED_DATASETS), cleaned_tables
    )
    return export_reports(warehouse.spark, reports, warehouse.report_dir)


def control_totals(tables: Tables) -> DataFrame:
    """Return each table's row count and, except for dimensions, the sum of its main measure."""

    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        control_total = (
            sum_or_zero(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            control_total.cast(VALUE_TOTAL_TYPE).alias("control_total"),
        )

    return union_by_name(aggregate_table(name, df) for name, df in tables.items())


def refresh_from_csv(
    spark: SparkSession, csv_dir: str, target: str, single_line_records: bool = False
) -> DataFrame:
    """Rebuild the warehouse at ``target`` from the eight CSV sources; return its control totals.

    Nothing is written if a source or one of its columns is missing.
    """
    raw_tables = read_sources(spark, csv_dir, single_line_records=single_line_records)
    warehouse = Warehouse(spark, target)
    refresh(Books(raw_tables.get), warehouse)
    return control_totals(warehouse.tables())


def refresh_nightly(
    source_dir: str,
    warehouse: Warehouse,
    night: date,
    retries: int = 2,
    retry_wait: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Rebuild the warehouse from all rows landed through ``night``; return its control totals.

    This is the scheduler entry point. Every attempt is a full refresh, so a failure needs no cleanup
    and a missed run needs no backfill. If all attempts fail, the last error is raised.
    """

    def read_raw(dataset: Dataset) -> DataFrame:
        return filter_by_load_date(
            read_landed_in_full(warehouse.spark, source_dir, dataset), through=night
        )

    for retries_left in range(retries, -1, -1):
        try:
            refresh(Books(read_raw), warehouse)
            break
        except Exception as error:
            if not retries_left:
                raise
            logger.warning(
                "Refresh for %s failed, retrying in %s: %s", night, retry_wait, error
            )
            sleep(retry_wait.total_seconds())
    return control_totals(warehouse.tables())


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, defaulting to a new one in scratch space."""
    return Warehouse(spark, target or create_scratch_folder(spark, "warehouse"))


def export_report_files(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export only the four CSV reports to ``target``; return totals read back from the files."""
    source_tables = Books.landed(spark, source_dir)
    sales_df = materialize(
        source_tables.sales.select(
            "sale_date", "product_id", "quantity", "sales_amount", "payment_method"
        )
    )
    input_tables = {
        "fact_sales": sales_df,
        "fact_payments": source_tables.payments,
        "fact_purchases": source_tables.cleaned(PURCHASES),
        "dim_product": source_tables.dim_product,
    }
    reports = {
        name: DERIVED_TABLES[name](input_tables, source_tables)
        for name in REPORTED_TABLES
    }
    reports[QUALITY_REPORT] = quality.quality_report(
        source_tables.sources(KEYED_DATASETS), {SALES: sales_df}
    )
    return report_totals(
        export_reports(
            spark, reports, target or create_scratch_folder(spark, "reports")
        )
    )


def load_database(warehouse: Warehouse, database: Database) -> DataFrame:
    """Copy the warehouse into a database; return the loaded row and null counts per column."""
    database.replace_all(warehouse.tables(*WAREHOUSE_TABLES))
    database.drop(STALE_DATABASE_TABLE)
    counts = [
        (name, *row) for name in WAREHOUSE_TABLES for row in database.null_counts(name)
    ]
    return warehouse.spark.createDataFrame(
        counts,
        "table_name string, column_name string, row_count bigint, null_count bigint",
    )


def open_database(warehouse: Warehouse, url: str | None) -> Database:
    """Open the database at ``url``, defaulting to an embedded one in the warehouse directory."""
    return Database(
        warehouse.spark, url or embedded_url(join_path(warehouse.root, "database"))
    )


def load_warehouse_database(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Build the warehouse and load it into the database at ``url`` (embedded by default)."""
    warehouse = open_warehouse(spark, target)
    database = open_database(warehouse, url)
    build_warehouse(Books.landed(spark, source_dir), warehouse)
    return load_database(warehouse, database)
