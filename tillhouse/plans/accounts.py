"""Customer and accounts receivable queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import CUSTOMERS
from tillhouse.operators import credit, customers
from tillhouse.plans.books import Books

# Default as-of date for credit aging.
STATEMENT_DATE = date(2026, 9, 30)


def outstanding_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with an outstanding balance, largest first."""
    return credit.outstanding_by_customer(Books.landed(spark, source_dir).credit)


def credit_aging(
    spark: SparkSession, source_dir: str, as_of: date = STATEMENT_DATE, count: int = 15
) -> DataFrame:
    """Return the top customers by outstanding balance, with the age of their oldest open credit."""
    return credit.credit_aging(Books.landed(spark, source_dir).credit, as_of, count)


def credit_overdue_buckets(
    spark: SparkSession, source_dir: str, as_of: date = STATEMENT_DATE
) -> DataFrame:
    """Bucket each customer's outstanding credit by days past due, for debt collection."""
    tables = Books.landed(spark, source_dir)
    return credit.overdue_buckets(tables.credit, tables.dim_customer, as_of)


def credit_sales_vs_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mismatches between credit sales and the credit ledger by customer and day."""
    tables = Books.landed(spark, source_dir)
    return credit.reconcile_credit_sales(tables.sales, tables.credit)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores and outstanding balance."""
    tables = Books.landed(spark, source_dir)
    return customers.rfm_scores(tables.sales, tables.credit)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.cohort_retention(Books.landed(spark, source_dir).sales)


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts by shared phone numbers to get each person's total outstanding balance."""
    tables = Books.landed(spark, source_dir)
    return customers.resolve_customer_identities(tables.raw(CUSTOMERS), tables.credit)
