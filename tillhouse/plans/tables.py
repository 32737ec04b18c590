"""Queries that build individual cleaned or warehouse tables directly from the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import LEDGER_DATASETS, PURCHASES, SALES
from tillhouse.operators import festivals, inventory, reconciliation, star_schema
from tillhouse.plans.books import Books


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first valid row per sale ID, with columns cast to their target types."""
    return Books.landed(spark, source_dir).sales.select(*SALES.columns)


def clean_festivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the festival calendar with parsed dates. No rows are rejected."""
    return Books.landed(spark, source_dir).festivals


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first master row per product ID, with prices and reorder level cast to numbers."""
    return Books.landed(spark, source_dir).dim_product


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first master row per customer ID. Phone numbers stay strings to keep leading zeros."""
    return Books.landed(spark, source_dir).dim_customer


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first master row per supplier ID."""
    return Books.landed(spark, source_dir).dim_supplier


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the date range of the four fact tables."""
    tables = Books.landed(spark, source_dir)
    return star_schema.build_date_dimension(
        {dataset: tables.cleaned(dataset) for dataset in LEDGER_DATASETS}
    )


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned sales with revenue, cost and gross profit."""
    return Books.landed(spark, source_dir).fact_sales


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first valid row per transaction, regardless of status."""
    return Books.landed(spark, source_dir).fact_payments


def fact_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned purchases with missing costs filled in and amounts recomputed."""
    return Books.landed(spark, source_dir).fact_purchases


def fact_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cleaned credit entries with their outstanding balances."""
    return Books.landed(spark, source_dir).fact_credit


def inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's estimated stock, days of cover and status."""
    tables = Books.landed(spark, source_dir)
    return inventory.inventory_snapshot(
        tables.dim_product, tables.cleaned(PURCHASES), tables.sales
    )


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each day's non-credit sales against the payments received that day."""
    tables = Books.landed(spark, source_dir)
    return reconciliation.payment_reconciliation(tables.sales, tables.payments)


def festival_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare units sold per product in each pre-festival window with the preceding week."""
    tables = Books.landed(spark, source_dir)
    return festivals.festival_demand(tables.sales, tables.festivals, tables.dim_product)
