"""Queries on revenue, margins, festivals and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import PURCHASES
from tillhouse.operators import (
    baskets,
    festivals,
    inventory,
    sales,
    star_schema,
    trends,
)
from tillhouse.plans.books import Books
from tillhouse.runtime.scratch import materialize


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total revenue, gross profit, outstanding credit and the number of products to restock."""
    tables = Books.landed(spark, source_dir)
    totals_df = sales.product_profit_totals(
        tables.cleaned(PURCHASES), tables.sales, tables.dim_product
    )
    return sales.kpi_summary(
        totals_df,
        tables.credit,
        inventory.compute_stock_metrics(tables.dim_product, totals_df),
    )


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue for each day with sales."""
    return sales.daily_revenue(Books.landed(spark, source_dir).sales)


def weekly_revenue_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and gross profit per week, with weeks starting on Monday."""
    return sales.weekly_revenue_profit(Books.landed(spark, source_dir).fact_sales)


def top_products_by_revenue(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue, with units sold."""
    return sales.top_products(Books.landed(spark, source_dir).sales, count)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily revenue per category with moving averages, month-to-date and prior-year values."""
    tables = Books.landed(spark, source_dir)
    return trends.revenue_trend(tables.sales, tables.dim_product)


def revenue_anomaly_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find days when a category's revenue was unusually high or low for that weekday."""
    tables = Books.landed(spark, source_dir)
    return trends.detect_revenue_anomalies(tables.sales, tables.dim_product)


def sales_margin_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales, profit and customers by month, category and customer type, with all subtotals."""
    tables = Books.landed(spark, source_dir)
    return sales.margin_cube(tables.fact_sales, tables.dim_product, tables.dim_customer)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly payment method breakdown for each customer type."""
    tables = Books.landed(spark, source_dir)
    return sales.payment_method_mix(tables.sales, tables.dim_customer)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them as A, B or C by revenue share."""
    return sales.abc_classes(Books.landed(spark, source_dir).sales)


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per category over a trailing 30-day window."""
    tables = Books.landed(spark, source_dir)
    return sales.active_customers(tables.sales, tables.dim_product)


def approx_sale_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per month and category."""
    tables = Books.landed(spark, source_dir)
    return sales.sale_quantiles(tables.sales, tables.dim_product)


def festival_leaderboard(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """Return the festival and product pairs with the highest demand uplift."""
    tables = Books.landed(spark, source_dir)
    daily_sales_df = materialize(star_schema.daily_product_sales(tables.sales))
    demand_df = festivals.festival_demand(
        daily_sales_df, tables.festivals, tables.dim_product
    )
    return festivals.festival_leaderboard(demand_df, daily_sales_df, count)


def festival_category_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return demand per category before, during and after each festival."""
    tables = Books.landed(spark, source_dir)
    return festivals.category_uplift(tables.sales, tables.festivals, tables.dim_product)


def frequent_product_sets(
    spark: SparkSession, source_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two to four products bought by a customer on the same day."""
    return baskets.frequent_product_sets(
        Books.landed(spark, source_dir).sales, min_baskets
    )
