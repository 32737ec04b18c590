"""Streaming low-stock alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lead, lit

from tillhouse.datasets import LOAD_DATE, PURCHASES, ROW_SEQ, SALES
from tillhouse.functions.amounts import QUANTITY_TOTAL_TYPE, zero_if_null, sum_or_zero
from tillhouse.operators.joins import union_by_name
from tillhouse.runtime.filesystem import join_path
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.batch_tables import AppendTable, KeyedTable
from tillhouse.streaming.ledger_stream import MicroBatch, LedgerStream


class StockAlerts(LedgerStream):
    """Emits an alert whenever a master product's closing stock falls to its reorder level or below.

    Closing stock is evaluated per load date, once both ledgers' watermarks have reached that date.
    Until then its totals per product stay pending, so either ledger may run ahead. A ledger's
    watermark is its latest delivered load date; ``emit_watermark`` advances it if there is no data.
    """

    columns = {SALES: ("product_id", "quantity"), PURCHASES: ("product_id", "quantity")}
    order = (LOAD_DATE, ROW_SEQ)
    STOCK_SCHEMA = f"product_id string, stock {QUANTITY_TOTAL_TYPE}"
    PENDING_SCHEMA = f"product_id string, load_date date, change {QUANTITY_TOTAL_TYPE}"
    ALERTS_SCHEMA = f"product_id string, load_date date, stock {QUANTITY_TOTAL_TYPE}, reorder_level int"

    def __init__(
        self, spark: SparkSession, inbox: str, target: str, products: DataFrame
    ):
        super().__init__(spark, inbox, target)
        self.levels = materialize(
            products.select(
                "product_id", zero_if_null("reorder_level").alias("reorder_level")
            )
        )
        self.alerts = AppendTable(
            spark, join_path(target, "stock_alerts"), self.ALERTS_SCHEMA
        )
        self.stock = KeyedTable(
            spark,
            join_path(target, "stock"),
            self.STOCK_SCHEMA,
            ["product_id"],
            self.alerts,
        )
        self.pending = KeyedTable(
            spark,
            join_path(target, "pending_nights"),
            self.PENDING_SCHEMA,
            ["product_id", LOAD_DATE],
            self.alerts,
        )

    def _changes(self, batch: MicroBatch) -> DataFrame:
        """Return each tracked product's net stock change for every load date not yet evaluated."""
        movements_df = union_by_name(
            [
                batch.new(PURCHASES).withColumn("change", col("quantity")),
                batch.new(SALES).withColumn("change", -col("quantity")),
                self.pending.read(before=batch.number).withColumn(
                    "was_pending", lit(True)
                ),
            ]
        )
        daily_changes_df = movements_df.groupBy("product_id", LOAD_DATE).agg(
            sum_or_zero("change").cast(QUANTITY_TOTAL_TYPE).alias("change"),
            bool_or("was_pending").alias("was_pending"),
        )
        return daily_changes_df.join(self.levels, "product_id")

    def _closing_stock(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        opening_df = self.stock.read(before=batch_id).withColumnRenamed(
            "stock", "opening"
        )
        product_window = Window.partitionBy("product_id").orderBy(LOAD_DATE)
        return (
            changes_df.withColumn("moved", F.sum("change").over(product_window))
            .withColumn("is_latest", lead(LOAD_DATE).over(product_window).isNull())
            .join(opening_df, "product_id", "left")
            .withColumn(
                "stock",
                (zero_if_null("opening") + col("moved")).cast(QUANTITY_TOTAL_TYPE),
            )
        )

    def absorb(self, batch: MicroBatch) -> None:
        batch_id = batch.number
        watermarks = dict.fromkeys(
            (ledger.name for ledger in self.columns), date.min.isoformat()
        )
        watermarks |= self.alerts.latest_note(before=batch_id)
        for name, load_date in batch.last_nights().items():
            watermarks[name] = max(watermarks[name], load_date.isoformat())
        is_complete = col(LOAD_DATE) <= lit(min(watermarks.values())).cast("date")

        changes_df = self.stage(self._changes(batch), "changes")
        closing_df = self._closing_stock(changes_df.filter(is_complete), batch_id)
        crosses_reorder_level = expr(
            "stock <= reorder_level AND stock - change > reorder_level"
        )
        updates_df = self.stage(
            closing_df.filter(crosses_reorder_level | col("is_latest")), "nights"
        )
        pending_changes_df = changes_df.filter(~is_complete | col("was_pending"))
        run_concurrently(
            self.spark,
            [
                lambda: self.alerts.stage(
                    batch_id, updates_df.filter(crosses_reorder_level)
                ),
                lambda: self.stock.stage(batch_id, updates_df.filter("is_latest")),
                lambda: self.pending.stage(
                    batch_id, pending_changes_df, removed=is_complete
                ),
            ],
        )
        self.alerts.commit(batch_id, watermarks)
        self.alerts.compact()

    def result(self) -> DataFrame:
        return self.alerts.read()
