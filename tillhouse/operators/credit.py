"""Customer credit reports: outstanding balances, aging and reconciliation."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lit

from tillhouse.functions.amounts import MONEY_TOTAL_TYPE, floor_at_zero, sum_or_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.reconciliation import TOLERANCE, is_credit_sale


def _sum_outstanding(condition: Column | None = None) -> Column:
    return sum_or_zero("outstanding_amount", condition).cast(MONEY_TOTAL_TYPE)


def aggregate_open_credit(credit: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate open credit per customer into ``outstanding`` and any extra ``measures``."""
    open_entries = credit.filter(col("outstanding_amount") > 0)
    return open_entries.groupBy("customer_id").agg(
        _sum_outstanding().alias("outstanding"), *measures
    )


def _sort_by_outstanding(customers: DataFrame) -> DataFrame:
    return customers.orderBy(desc("outstanding"), "customer_id")


def outstanding_by_customer(credit: DataFrame) -> DataFrame:
    """Return customers with an outstanding balance, largest first."""
    return _sort_by_outstanding(aggregate_open_credit(credit))


def credit_aging(credit: DataFrame, as_of: date, limit: int = 15) -> DataFrame:
    """Return the largest debtors with the age in days of their oldest open credit entry."""
    age_days = floor_at_zero(datediff(lit(as_of), F.min("credit_date")))
    return _sort_by_outstanding(
        aggregate_open_credit(credit, age_days.alias("max_days"))
    ).limit(limit)


def overdue_buckets(credit: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each debtor's contact details and open credit, bucketed by days past due."""
    days_overdue = datediff(lit(as_of), "due_date")
    buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "no_due_date": days_overdue.isNull(),
    }
    balances = aggregate_open_credit(
        credit,
        *(
            _sum_outstanding(condition).alias(name)
            for name, condition in buckets.items()
        ),
    )
    contacts = customers.select("customer_id", "customer_name", "phone")
    return balances.join(contacts, "customer_id", "left").select(
        *contacts.columns, *buckets, "outstanding"
    )


def reconcile_credit_sales(
    sales: DataFrame, credit: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return customer-days where credit sales and the ledger differ by more than ``tolerance``."""
    credit_sales = sales.filter(is_credit_sale())
    entries = union_by_name(
        [
            credit_sales.selectExpr("customer_id", "sale_date AS date", "sales_amount"),
            credit.selectExpr("customer_id", "credit_date AS date", "credit_amount"),
        ]
    )
    daily_totals = entries.groupBy("customer_id", "date").agg(
        sum_or_zero("sales_amount").alias("sales_total"),
        sum_or_zero("credit_amount").alias("ledger_total"),
    )
    difference = (col("sales_total") - col("ledger_total")).cast(MONEY_TOTAL_TYPE)
    return daily_totals.withColumn("difference", difference).filter(
        F.abs("difference") > tolerance
    )
