"""Queries that reconcile payments with sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PAYMENTS
from tillhouse.operators import reconciliation
from tillhouse.plans.books import Books
from tillhouse.plans.tables import payment_reconciliation


def reconciliation_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days on which sales and payments differ, largest discrepancy first."""
    return reconciliation.find_mismatches(payment_reconciliation(spark, source_dir))


def largest_reconciliation_gaps(
    spark: SparkSession, source_dir: str, count: int = 15
) -> DataFrame:
    """Return the ``count`` days with the largest discrepancy between sales and payments."""
    return reconciliation.top_discrepancies(
        payment_reconciliation(spark, source_dir), count
    )


def settled_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile daily non-credit sales against successful payments only."""
    source_tables = Books.landed(spark, source_dir)
    return reconciliation.settled_reconciliation(
        source_tables.sales, source_tables.payments
    )


def sale_payment_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find unpaid, underpaid and overpaid sales, and payments with no matching sale."""
    source_tables = Books.landed(spark, source_dir)
    return reconciliation.match_sales_to_payments(
        source_tables.sales, source_tables.payments
    )


def reconciliation_gap_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each day's reconciliation discrepancy by cause."""
    source_tables = Books.landed(spark, source_dir)
    return reconciliation.attribute_discrepancies(
        source_tables.sales, source_tables.payments
    )


def unlinked_payment_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find a likely matching sale for each payment that has no sale reference."""
    source_tables = Books.landed(spark, source_dir)
    return reconciliation.match_unlinked_payments(
        source_tables.sales, source_tables.raw(PAYMENTS)
    )


def daily_cash_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily sales, receipts, purchases and credit with a running cash balance."""
    source_tables = Books.landed(spark, source_dir)
    return reconciliation.cash_position(
        source_tables.sales,
        source_tables.payments,
        source_tables.purchases,
        source_tables.credit,
    )
