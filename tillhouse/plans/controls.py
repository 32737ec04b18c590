"""Data quality checks for the sources and the warehouse, and audits of the cleaning step.

Jobs that persist their results take a ``target`` directory, which defaults to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    ALL_DATASETS,
    KEYED_DATASETS,
    LEDGER_DATASETS,
    MASTER_DATASETS,
    PRODUCTS,
    PURCHASES,
    ROW_SEQ,
    SALES,
    ColumnKind,
)
from tillhouse.operators import audits, cleaning, quality
from tillhouse.plans.books import Books
from tillhouse.runtime.scratch import materialize, create_scratch_folder, write_table
from tillhouse.runtime.session import limit_task_size
from tillhouse.sources.reports import export_report


def typed_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed date and numeric columns of each raw sale, with a validity flag."""
    typed_columns = [
        name for name, kind in SALES.columns.items() if kind is not ColumnKind.TEXT
    ]
    validated_df = cleaning.validate(Books.landed(spark, source_dir).raw(SALES), SALES)
    return validated_df.select(ROW_SEQ, *typed_columns, cleaning.IS_VALID)


def data_quality_report(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Export a CSV report of retained, duplicate, invalid and incomplete row counts per source."""
    report_df = quality.quality_report(
        Books.landed(spark, source_dir).sources(KEYED_DATASETS)
    )
    target = target or create_scratch_folder(spark, "reports")
    return export_report(report_df, target, "data_quality_report")


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source column for missing, unparseable, distinct and longest values."""
    return quality.column_profile(Books.landed(spark, source_dir).sources(ALL_DATASETS))


def rejected_rows(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid ledger rows with their raw text and reasons; return the failed columns.

    The quarantine table is fully overwritten, so reruns are idempotent.
    """
    rejected_df = quality.rejected_rows(
        Books.landed(spark, source_dir).sources(LEDGER_DATASETS)
    )
    quarantine_df = write_table(
        rejected_df,
        target or create_scratch_folder(spark, "quarantine"),
        "rejected_rows",
    )
    return quarantine_df.select(
        "dataset", ROW_SEQ, "record_id", "failed_columns", "recovered"
    )


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the rows dropped by deduplication and any conflicts with the retained row."""
    return quality.duplicate_audit(
        Books.landed(spark, source_dir).sources(KEYED_DATASETS)
    )


def purchase_cost_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the purchases whose cost was imputed or whose amount was restated."""
    source_tables = Books.landed(spark, source_dir)
    return quality.purchase_repairs(
        source_tables.cleaned(PURCHASES), source_tables.dim_product
    )


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find fact table foreign keys with no matching product, customer, supplier or sale."""
    source_tables = Books.landed(spark, source_dir)
    cleaned_tables = {
        dataset: source_tables.cleaned(dataset) for dataset in KEYED_DATASETS
    }
    sales_df = materialize(
        source_tables.sales.select("sale_id", "sale_date", "product_id", "customer_id")
    )
    return audits.find_orphan_references(cleaned_tables | {SALES: sales_df})


def warehouse_constraint_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report violations of the warehouse's key constraints, not-null constraints and invariants."""
    source_tables = Books.landed(spark, source_dir)
    tables = {name: getattr(source_tables, name) for name in audits.CONSTRAINTS}
    # Uniqueness checks hold all of a task's IDs in memory, so materialize with task size limited.
    with limit_task_size(spark, map(source_tables.raw, (*MASTER_DATASETS, SALES))):
        return materialize(audits.check_constraints(tables))


def ledger_arrival_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure arrival delays per ledger, to help decide how long a month should stay open."""
    source_tables = Books.landed(spark, source_dir)
    return audits.arrival_delays(
        {ledger: source_tables.cleaned(ledger) for ledger in LEDGER_DATASETS}
    )


def sales_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sales whose amount does not match the list price effective on the sale date."""
    source_tables = Books.landed(spark, source_dir)
    sales_df = source_tables.sales.select(
        "sale_id",
        "sale_date",
        "product_id",
        "quantity",
        "discount_per_unit",
        "sales_amount",
    )
    return audits.audit_prices(materialize(sales_df), source_tables.raw(PRODUCTS))


def sales_audit_sample(
    spark: SparkSession, source_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sales sample for manual audit, stratified by month and credit status."""
    sales_df = Books.landed(spark, source_dir).sales.select(
        "sale_id", "sale_date", "payment_method", "sales_amount"
    )
    return audits.draw_audit_sample(materialize(sales_df), per_stratum, seed)
