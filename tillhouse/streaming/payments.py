"""Streaming jobs that reconcile payments with sales. Either stream may run ahead of the other."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, isnotnull, isnull, when

from tillhouse.datasets import PAYMENTS, SALES
from tillhouse.functions.amounts import (
    MONEY,
    MONEY_TOTAL_TYPE,
    zero_if_null,
    sum_or_zero,
)
from tillhouse.operators.cleaning import IS_VALID
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.reconciliation import (
    RECONCILIATION_SCHEMA,
    TOLERANCE,
    cash_entries,
    is_credit_sale,
    add_reconciliation_status,
)
from tillhouse.operators.totals import updated_totals
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.session import estimated_bytes, run_concurrently
from tillhouse.sources.batch_tables import KeyedTable
from tillhouse.streaming.ledger_stream import MicroBatch, LedgerStream


class LiveReconciliation(LedgerStream):
    """Maintains the daily reconciliation, upserting only the dates affected by each batch."""

    columns = {
        SALES: ("sale_date", "sales_amount", "payment_method"),
        PAYMENTS: ("transaction_date", "amount"),
    }

    def __init__(self, spark: SparkSession, inbox: str, target: str):
        super().__init__(spark, inbox, target)
        path = join_path(target, "payment_reconciliation")
        self.days = KeyedTable(spark, path, RECONCILIATION_SCHEMA, ["date"])

    def absorb(self, batch: MicroBatch) -> None:
        entries_df = cash_entries(batch.new(SALES), batch.new(PAYMENTS))
        totals_df = updated_totals(
            self.days.read(before=batch.number), entries_df, self.days.keys
        )
        self.days.upsert(batch.number, add_reconciliation_status(totals_df))

    def result(self) -> DataFrame:
        return self.days.read()


class UnpaidSales(LedgerStream):
    """Tracks non-credit sales that were not paid in full within ``grace_days``.

    Paid totals never decrease, so a fully paid sale is dropped from state. Only flagged sales and
    payments whose sale has not yet arrived are retained. If either table is larger than a batch,
    it is read only for the sale ids that the batch references.
    """

    columns = {
        SALES: ("sale_id", "sale_date", "sales_amount", "payment_method"),
        PAYMENTS: ("sale_id", "transaction_date", "amount"),
    }
    references = {PAYMENTS: SALES}
    FLAGS_SCHEMA = (
        f"sale_id string, sale_date date, sales_amount {MONEY}, "
        f"timely_payments bigint, paid_amount {MONEY_TOTAL_TYPE}"
    )
    RECEIPTS_SCHEMA = f"sale_id string, transaction_date date, payments bigint, paid {MONEY_TOTAL_TYPE}"

    def __init__(
        self, spark: SparkSession, inbox: str, target: str, grace_days: int = 3
    ):
        super().__init__(spark, inbox, target)
        self.grace_days = grace_days
        self.flags = KeyedTable(
            spark, join_path(target, "unpaid_sales"), self.FLAGS_SCHEMA, ["sale_id"]
        )
        self.waiting = KeyedTable(
            spark,
            join_path(target, "waiting_payments"),
            self.RECEIPTS_SCHEMA,
            ["sale_id", "transaction_date"],
            commits_with=self.flags.log,
        )

    def absorb(self, batch: MicroBatch) -> None:
        batch_id = batch.number
        sale_ids_df = batch.rows(SALES, PAYMENTS).filter(IS_VALID).select("sale_id")
        flagged_df, pending_df = run_concurrently(
            self.spark,
            [
                partial(self._recall, table, batch_id, sale_ids_df)
                for table in (self.flags, self.waiting)
            ],
        )
        sales_df = batch.new(SALES)
        payments_df = batch.new(PAYMENTS).selectExpr(
            *self.waiting.keys, "1L AS payments", "amount AS paid", "true AS is_new"
        )

        open_sales_df = union_by_name([sales_df.filter(~is_credit_sale()), flagged_df])
        balances_df = self._credit_timely(
            open_sales_df, self._receipts(payments_df, pending_df)
        )
        shortfall = zero_if_null("sales_amount") - col("paid_amount")
        is_paid = (col("timely_payments") > 0) & (shortfall <= TOLERANCE)
        is_changed = when(col("was_flagged"), col("payments") > 0).otherwise(~is_paid)

        unmatched_df = join_dimension(
            payments_df, batch.missing_ids(SALES), "sale_id", "left_semi"
        )
        # Unlike a semi-join, an inner join lets Spark broadcast the pending payments when small.
        matched_df = pending_df.join(sales_df.select("sale_id"), "sale_id").distinct()
        pending_changes_df = union_by_name(
            [self._receipts(unmatched_df, pending_df).filter("is_new"), matched_df]
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.flags.stage(
                    batch_id, balances_df.filter(is_changed), removed=is_paid
                ),
                lambda: self.waiting.stage(
                    batch_id, pending_changes_df, removed=isnull("is_new")
                ),
            ],
        )
        self.flags.log.commit(batch_id)

    @staticmethod
    def _recall(table: KeyedTable, batch_id: int, sale_ids_df: DataFrame) -> DataFrame:
        """Read a table's rows for the given sale ids, or the full table if that is cheaper."""
        full_df = table.read(batch_id)
        is_small = estimated_bytes(full_df) <= estimated_bytes(sale_ids_df)
        return full_df if is_small else table.read(batch_id, sale_ids_df)

    def _receipts(self, payments_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Sum payments per sale and date. ``is_new`` is null for groups with no new payments."""
        return (
            union_by_name([payments_df, pending_df])
            .groupBy(*self.waiting.keys)
            .agg(
                F.sum("payments").alias("payments"),
                sum_or_zero("paid").cast(MONEY_TOTAL_TYPE).alias("paid"),
                bool_or("is_new").alias("is_new"),
            )
        )

    def _credit_timely(self, sales_df: DataFrame, receipts_df: DataFrame) -> DataFrame:
        """Add payments made within the grace period to each new or flagged sale's totals."""
        sales_df = sales_df.select(
            "sale_id", "sale_date", "sales_amount", "timely_payments", "paid_amount"
        )
        is_timely = datediff("transaction_date", "sale_date").between(
            0, self.grace_days
        )
        increments_df = (
            sales_df.join(receipts_df, "sale_id", "left")
            .groupBy(*sales_df.columns)
            .agg(
                sum_or_zero("payments", is_timely).alias("payments"),
                sum_or_zero("paid", is_timely).alias("paid"),
            )
        )
        return increments_df.withColumns(
            {
                "was_flagged": isnotnull("timely_payments"),
                "timely_payments": zero_if_null("timely_payments") + col("payments"),
                "paid_amount": (zero_if_null("paid_amount") + col("paid")).cast(
                    MONEY_TOTAL_TYPE
                ),
            }
        )

    def result(self) -> DataFrame:
        return self.flags.read()
