"""Streaming jobs for sales ingestion and daily revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, when

from tillhouse.datasets import LOAD_DATE, SALES
from tillhouse.functions.amounts import MONEY_TOTAL_TYPE
from tillhouse.operators.quality import QUARANTINE_SCHEMA, quarantine_records
from tillhouse.operators.star_schema import SALES_FACT_SCHEMA, build_sales_fact
from tillhouse.operators.totals import updated_totals
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import limit_task_size, run_concurrently
from tillhouse.sources.batch_tables import AppendTable, KeyedTable
from tillhouse.streaming.ledger_stream import MicroBatch, LedgerStream


class SalesIngest(LedgerStream):
    """Appends new sales to the sales fact table and quarantines invalid rows.

    Costs come from a snapshot of ``products`` taken when the job is created.
    """

    columns = {SALES: (*SALES.columns, "original")}

    def __init__(
        self, spark: SparkSession, inbox: str, target: str, products: DataFrame
    ):
        super().__init__(spark, inbox, target)
        self.products = materialize(products.select("product_id", "cost_price"))
        self.fact = AppendTable(
            spark, join_path(target, "fact_sales"), SALES_FACT_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, join_path(target, "quarantine"), QUARANTINE_SCHEMA
        )

    def absorb(self, batch: MicroBatch) -> None:
        fact_df = build_sales_fact(batch.new(SALES), self.products)
        rejected_df = quarantine_records(batch.rows(SALES), SALES)
        # If the product master is too large to broadcast, a hot key would cause a straggler task.
        with limit_task_size(self.spark, [batch.rows(SALES)]):
            run_concurrently(
                self.spark,
                [
                    lambda: self.fact.append(batch.number, fact_df),
                    lambda: self.quarantine.append(batch.number, rejected_df),
                ],
            )

    def result(self) -> DataFrame:
        return self.fact.read()


class DailyRevenue(LedgerStream):
    """Maintains daily sale counts and revenue, and the portion arriving over ``late_days`` late."""

    columns = {SALES: ("sale_date", "sales_amount")}
    SCHEMA = (
        f"sale_date date, sale_count bigint, revenue {MONEY_TOTAL_TYPE}, "
        f"late_count bigint, late_revenue {MONEY_TOTAL_TYPE}"
    )

    def __init__(
        self, spark: SparkSession, inbox: str, target: str, late_days: int = 3
    ):
        super().__init__(spark, inbox, target)
        self.late_days = late_days
        path = join_path(target, "daily_revenue")
        self.days = KeyedTable(spark, path, self.SCHEMA, ["sale_date"])

    def absorb(self, batch: MicroBatch) -> None:
        is_late = datediff(LOAD_DATE, "sale_date") > self.late_days
        increments_df = batch.new(SALES).select(
            "sale_date",
            lit(1).alias("sale_count"),
            col("sales_amount").alias("revenue"),
            is_late.cast("int").alias("late_count"),
            when(is_late, col("sales_amount")).alias("late_revenue"),
        )
        existing_df = self.days.read(before=batch.number)
        self.days.upsert(
            batch.number, updated_totals(existing_df, increments_df, self.days.keys)
        )

    def result(self) -> DataFrame:
        return self.days.read()
