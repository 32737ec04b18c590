"""Reconcile sales against payments at daily and per-sale grain."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    desc,
    expr,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.datasets import PAYMENTS, ROW_SEQ
from tillhouse.functions.amounts import (
    MONEY_TOTAL_TYPE,
    VALUE_TOTAL_TYPE,
    zero_if_null,
    sum_or_zero,
)
from tillhouse.functions.calendar import explode_date_range
from tillhouse.operators.cleaning import IS_VALID, validate
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.ordering import accumulate, keep_first, single_partition_window
from tillhouse.runtime.scratch import materialize

# Maximum absolute difference at which two amounts still match.
TOLERANCE = Decimal("1.00")
MISMATCH = "MISMATCH"

RECONCILIATION_SCHEMA = (
    f"date date, sales_total {MONEY_TOTAL_TYPE}, payment_total {MONEY_TOTAL_TYPE}, "
    f"difference {MONEY_TOTAL_TYPE}, status string"
)


def is_credit_sale() -> Column:
    """Check whether the payment method is exactly CREDIT. A null method counts as non-credit."""
    return col("payment_method").eqNullSafe("CREDIT")


def cash_entries(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Union non-credit sales and all payments as ``date``, ``sales_total``, ``payment_total``."""
    non_credit_sales = sales.filter(~is_credit_sale())
    return union_by_name(
        [
            non_credit_sales.selectExpr(
                "sale_date AS date", "sales_amount AS sales_total"
            ),
            payments.selectExpr("transaction_date AS date", "amount AS payment_total"),
        ]
    )


def add_reconciliation_status(
    daily_totals: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Add ``difference`` and ``status`` to daily totals of sales and payments."""
    difference = (col("sales_total") - col("payment_total")).cast(MONEY_TOTAL_TYPE)
    status = when(F.abs(difference) <= tolerance, "RECONCILED").otherwise(MISMATCH)
    return daily_totals.withColumns({"difference": difference, "status": status})


def reconcile(entries: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Sum cash entries by day and add each day's status. Entries may include previous totals."""
    daily_totals = entries.groupBy("date").agg(
        sum_or_zero("sales_total").cast(MONEY_TOTAL_TYPE).alias("sales_total"),
        sum_or_zero("payment_total").cast(MONEY_TOTAL_TYPE).alias("payment_total"),
    )
    return add_reconciliation_status(daily_totals, tolerance)


def payment_reconciliation(
    sales: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile daily non-credit sales against payments, treating a missing side as zero."""
    return reconcile(cash_entries(sales, payments), tolerance)


def settled_reconciliation(
    sales: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile each day using only successful payments, and report the others separately.

    The standard reconciliation counts a failed attempt as money received, which can hide a
    shortfall or make a retried payment look like an overpayment.
    """
    entries = union_by_name(
        [
            sales.filter(~is_credit_sale()).selectExpr(
                "sale_date AS date", "sales_amount"
            ),
            payments.selectExpr("transaction_date AS date", "amount", "status"),
        ]
    )
    succeeded, failed = (
        col("status").eqNullSafe(status) for status in ("SUCCESS", "FAILED")
    )
    daily_totals = entries.groupBy("date").agg(
        sum_or_zero("sales_amount").alias("sales_total"),
        sum_or_zero("amount", succeeded).alias("payment_total"),
        sum_or_zero("amount", failed).alias("failed_total"),
        sum_or_zero("amount", ~succeeded & ~failed).alias("undecided_total"),
    )
    return add_reconciliation_status(daily_totals, tolerance)


def _sort_by_abs_difference(reconciliation: DataFrame) -> DataFrame:
    return reconciliation.orderBy(F.abs("difference").desc(), "date")


def find_mismatches(reconciliation: DataFrame) -> DataFrame:
    """Return the days that do not reconcile, largest absolute difference first."""
    return _sort_by_abs_difference(reconciliation.filter(col("status") == MISMATCH))


def top_discrepancies(reconciliation: DataFrame, count: int = 15) -> DataFrame:
    """Return the days with the largest absolute differences, regardless of status."""
    return _sort_by_abs_difference(reconciliation).limit(count)


def find_restated_days(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the days whose totals differ between two reconciliations: NEW, REMOVED or RESTATED."""
    value_cols = new_df.drop("date").columns
    previous = old_df.select(
        "date", *(col(name).alias(f"old_{name}") for name in value_cols)
    )
    is_restated = expr(
        "old_sales_total <> sales_total OR old_payment_total <> payment_total"
    )
    change_type = (
        when(col("old_status").isNull(), "NEW")
        .when(col("status").isNull(), "REMOVED")
        .when(is_restated, "RESTATED")
    )
    return (
        previous.join(new_df, "date", "full")
        .select(
            "date",
            change_type.alias("change"),
            "old_difference",
            "old_status",
            *value_cols,
        )
        .dropna(subset=["change"])
    )


def cash_position(
    sales: DataFrame, payments: DataFrame, purchases: DataFrame, credit: DataFrame
) -> DataFrame:
    """Return each ledger's total for every calendar day, with cumulative receipts less purchases.

    Credit repayments have no date and are excluded. The single-partition window runs over daily
    totals, so its size is bounded by the number of days rather than the number of ledger rows.
    """
    entries = union_by_name(
        [
            sales.selectExpr("sale_date AS day", "sales_amount AS revenue"),
            payments.selectExpr("transaction_date AS day", "amount AS received"),
            purchases.selectExpr(
                "purchase_date AS day", "purchase_amount AS purchased"
            ),
            credit.selectExpr("credit_date AS day", "credit_amount AS credit_given"),
        ]
    )
    amount_cols = entries.drop("day").columns
    window = single_partition_window(["day"])
    daily_totals = (
        entries.groupBy("day")
        .agg(*(sum_or_zero(name).alias(name) for name in amount_cols))
        .withColumn(
            "net_cash", (col("received") - col("purchased")).cast(VALUE_TOTAL_TYPE)
        )
        .withColumn(
            "running_cash", F.sum("net_cash").over(window).cast(VALUE_TOTAL_TYPE)
        )
        .withColumn(
            "quiet_until", coalesce(date_sub(lead("day").over(window), 1), "day")
        )
    )
    has_entries = col("date") == col("day")
    return daily_totals.withColumn(
        "date", explode_date_range("day", "quiet_until")
    ).select(
        "date",
        *(
            when(has_entries, col(name)).otherwise(0).alias(name)
            for name in (*amount_cols, "net_cash")
        ),
        "running_cash",
    )


def match_sales_to_payments(
    sales: DataFrame, payments: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return one row per sale ID in either input, with its payment totals and match outcome."""
    payment_totals = payments.groupBy("sale_id").agg(
        F.count("*").alias("payment_count"),
        F.count("amount").alias("known_amounts"),
        F.sum("amount").alias("paid_amount"),
        F.max("transaction_date").alias("last_payment_date"),
    )
    has_payment = col("payment_count").isNotNull()
    shortfall = col("sales_amount") - col("paid_amount")
    outcome = (
        when(col("sale_date").isNull(), "NO_SALE")
        .when(is_credit_sale(), when(has_payment, "CREDIT_PAID").otherwise("ON_CREDIT"))
        .when(~has_payment, "UNPAID")
        .when(
            shortfall.isNull() | (col("known_amounts") < col("payment_count")),
            "UNKNOWN",
        )
        .when(F.abs(shortfall) <= tolerance, "MATCHED")
        .when(shortfall > 0, "SHORT")
        .otherwise("OVER")
    )
    return sales.join(payment_totals, "sale_id", "full").select(
        "sale_id",
        "sale_date",
        "sales_amount",
        zero_if_null("payment_count").alias("payment_count"),
        zero_if_null("paid_amount").alias("paid_amount"),
        "last_payment_date",
        outcome.alias("outcome"),
    )


DISCREPANCY_CAUSES = ("unpaid", "wrong_amount", "timing", "no_sale", "credit_paid")


def _discrepancy_entry(
    entry_date: Column, difference: Column, **causes: Column
) -> Column:
    amounts = {"difference": difference} | {
        name: causes.get(name, lit(0)) for name in DISCREPANCY_CAUSES
    }
    fields = (
        amount.cast("decimal(23,2)").alias(name) for name, amount in amounts.items()
    )
    return struct(entry_date.alias("date"), *fields)


def attribute_discrepancies(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Break down each day's difference into five causes that sum to it exactly.

    The causes are unpaid sales, amount mismatches, payments dated differently from their sale,
    payments without a sale, and payments for credit sales. Payments are pre-aggregated by sale
    and day, which limits the join fan-out to one row per day for each sale.
    """
    daily_payments = payments.groupBy("sale_id", "transaction_date").agg(
        sum_or_zero("amount").alias("paid")
    )
    window = Window.partitionBy("sale_id").orderBy("transaction_date")
    instalments = daily_payments.withColumn("instalment", row_number().over(window))
    joined = sales.join(instalments, "sale_id", "full")

    sale_date = col("sale_date")
    payment_date = col("transaction_date")
    paid = col("paid")
    expects_payment = sale_date.isNotNull() & ~is_credit_sale()
    # The join repeats a sale for each payment date, so count the amount due only once.
    amount_due = when(col("instalment") > 1, 0).otherwise(zero_if_null("sales_amount"))
    timing_difference = when(expects_payment & (sale_date != payment_date), paid)
    sale_entry = _discrepancy_entry(
        when(expects_payment, sale_date),
        amount_due,
        unpaid=when(paid.isNull(), amount_due),
        wrong_amount=amount_due - paid,
        timing=timing_difference,
    )
    payment_entry = _discrepancy_entry(
        payment_date,
        -paid,
        timing=-timing_difference,
        no_sale=when(sale_date.isNull(), -paid),
        credit_paid=when(is_credit_sale(), -paid),
    )
    entries = joined.select(inline(array(sale_entry, payment_entry))).dropna(
        subset=["date"]
    )
    return entries.groupBy("date").agg(
        *(
            sum_or_zero(name).cast(MONEY_TOTAL_TYPE).alias(name)
            for name in ("difference", *DISCREPANCY_CAUSES)
        )
    )


def match_unlinked_payments(sales: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Suggest a matching sale for each payment rejected only for a missing ``sale_id``.

    Within each date and amount, unlinked payments and unpaid sales are numbered separately in
    source order and matched by row number, so no sale is suggested twice.
    """
    is_unlinked = expr(
        "sale_id IS NULL AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL"
        " AND coalesce(amount > 0, false)"
    )
    # Prefer a valid row to an unlinked one for the same transaction: the payment was corrected.
    deduplicated = keep_first(
        validate(raw_payments, PAYMENTS).withColumn("is_unlinked", is_unlinked),
        ["transaction_id"],
        [desc(IS_VALID), desc("is_unlinked"), ROW_SEQ],
    )
    payments = materialize(
        deduplicated.filter(col(IS_VALID) | col("is_unlinked")).select(
            ROW_SEQ, "transaction_id", "sale_id", "transaction_date", "amount"
        )
    )
    unlinked = payments.filter(col("sale_id").isNull())
    unpaid_sales = (
        sales.filter(~is_credit_sale() & col("sales_amount").isNotNull())
        .join(payments.select("sale_id").distinct(), "sale_id", "left_anti")
        .selectExpr(
            ROW_SEQ,
            "sale_id",
            "sale_date AS transaction_date",
            "sales_amount AS amount",
        )
    )

    match_keys = ["transaction_date", "amount"]
    is_sale = col("is_sale")
    ranked = accumulate(
        union_by_name([unlinked, unpaid_sales]).withColumn(
            "is_sale", col("sale_id").isNotNull()
        ),
        keys=[*match_keys, "is_sale"],
        order=[ROW_SEQ],
        sums={"place": lit(1)},
    )
    pairs = ranked.groupBy(*match_keys, "place").agg(
        F.max("transaction_id").alias("transaction_id"),
        F.max("sale_id").alias("sale_id"),
    )
    candidate_counts = (
        ranked.filter(is_sale)
        .groupBy(*match_keys)
        .agg(F.count("*").alias("candidates"))
    )
    return join_dimension(
        pairs.dropna(subset=["transaction_id"]), candidate_counts, match_keys
    ).select(
        "transaction_id",
        *match_keys,
        "sale_id",
        zero_if_null("candidates").alias("candidates"),
    )
