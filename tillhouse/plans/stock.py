"""Queries on inventory, costing and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PURCHASES, SALES
from tillhouse.operators import costing, inventory, products
from tillhouse.operators.star_schema import daily_product_sales
from tillhouse.plans.books import Books
from tillhouse.plans.tables import inventory_snapshot
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import limit_task_size


def stockout_risk(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Return the products expected to run out of stock within ``days``."""
    return inventory.stockout_risk(inventory_snapshot(spark, source_dir), days)


def inventory_risk(spark: SparkSession, source_dir: str, count: int = 15) -> DataFrame:
    """Return the products with the fewest days of stock left."""
    return inventory.inventory_risk(inventory_snapshot(spark, source_dir), count)


def daily_stock_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily units purchased, units sold and stock balance per product."""
    tables = Books.landed(spark, source_dir)
    return inventory.stock_ledger(tables.cleaned(PURCHASES), tables.sales)


def stockout_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every period in which the ledger shows a product as out of stock."""
    return inventory.stockout_episodes(daily_stock_ledger(spark, source_dir))


def reorder_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest an order quantity, supplier and cost for products that need restocking."""
    tables = Books.landed(spark, source_dir)
    daily_sales_df = materialize(daily_product_sales(tables.sales).drop("sales_amount"))
    snapshot_df = inventory.inventory_snapshot(
        tables.dim_product, tables.cleaned(PURCHASES), daily_sales_df
    )
    return inventory.reorder_suggestions(snapshot_df, tables.purchases, daily_sales_df)


def dead_stock(spark: SparkSession, source_dir: str, idle_days: int = 90) -> DataFrame:
    """Return stock that has not sold for ``idle_days``, with its inventory value."""
    tables = Books.landed(spark, source_dir)
    return inventory.dead_stock(
        tables.dim_product, tables.cleaned(PURCHASES), tables.sales, idle_days
    )


def margin_at_latest_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each sale's profit using the latest purchase cost."""
    tables = Books.landed(spark, source_dir)
    sales_df = tables.fact_sales.select(
        "sale_id",
        "sale_date",
        "product_id",
        "quantity",
        "revenue",
        "cost_price",
        "gross_profit",
    )
    return costing.margin_at_latest_cost(materialize(sales_df), tables.purchases)


def fifo_cost_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each sale's cost by allocating purchase lots in FIFO order."""
    tables = Books.landed(spark, source_dir)
    with limit_task_size(spark, map(tables.raw, (PURCHASES, SALES))):
        return costing.fifo_cost_of_sales(tables.purchases, tables.sales)


def moving_average_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's stock and cost of sales using moving average cost."""
    tables = Books.landed(spark, source_dir)
    return costing.moving_average_cost(tables.purchases, tables.sales)


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare suppliers by spend, product range and price relative to the product master cost."""
    tables = Books.landed(spark, source_dir)
    return costing.supplier_scorecard(
        tables.purchases, tables.dim_supplier, tables.dim_product
    )


def product_duplicate_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate products with different IDs so their stock can be merged."""
    return products.duplicate_products(Books.landed(spark, source_dir).dim_product)
