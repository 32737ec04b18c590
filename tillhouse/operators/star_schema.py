"""Build the warehouse dimension and fact tables from cleaned records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from tillhouse.datasets import LANDING_COLUMNS, SALES, Dataset
from tillhouse.functions.amounts import MONEY, QUANTITY, VALUE_TYPE
from tillhouse.functions.calendar import (
    date_id,
    day_name,
    explode_date_range,
    month_name,
)
from tillhouse.operators.joins import join_dimension, union_by_name

SATURDAY = 5

SALES_FACT_SCHEMA = (
    "sale_id string, sale_date date, product_id string, customer_id string, "
    f"quantity {QUANTITY}, discount_per_unit {MONEY}, sales_amount {MONEY}, payment_method string, "
    f"cost_price {MONEY}, revenue {MONEY}, cogs {VALUE_TYPE}, gross_profit {VALUE_TYPE}, date_id int"
)


def dimension(master_data: DataFrame) -> DataFrame:
    """Drop the landing columns from cleaned master data, keeping any extra source columns."""
    return master_data.drop(*LANDING_COLUMNS)


def fact(entries: DataFrame, dataset: Dataset) -> DataFrame:
    """Drop the landing columns from a cleaned ledger and add its date dimension key."""
    return entries.drop(*LANDING_COLUMNS).withColumn(
        "date_id", date_id(dataset.date_column)
    )


def build_sales_fact(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build the sales fact table, deriving COGS and profit from the product master's cost price.

    ``sales_amount`` is already net of discount. Sales of unknown products keep their revenue
    and have null cost and profit.
    """
    cogs = col("cost_price") * col("quantity")
    with_costs = join_dimension(
        sales, products.select("product_id", "cost_price"), "product_id"
    ).withColumns(
        {
            "revenue": col("sales_amount"),
            "cogs": cogs.cast(VALUE_TYPE),
            "gross_profit": (col("sales_amount") - cogs).cast(VALUE_TYPE),
        }
    )
    return fact(with_costs, SALES)


def build_date_dimension(ledgers: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Build one row per day from the earliest to the latest ledger date, with ISO week numbers."""
    dates = union_by_name(
        entries.select(col(dataset.date_column).alias("day"))
        for dataset, entries in ledgers.items()
    )
    bounds = dates.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return bounds.select(
        explode_date_range("first_day", "last_day").alias("full_date")
    ).select(
        date_id("full_date").alias("date_id"),
        "full_date",
        year("full_date").alias("year"),
        month("full_date").alias("month"),
        month_name("full_date").alias("month_name"),
        weekofyear("full_date").alias("week"),
        dayofmonth("full_date").alias("day"),
        day_name("full_date").alias("day_name"),
        (weekday("full_date") >= SATURDAY).alias("is_weekend"),
    )


def get_date_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return a materialized table's min and max dates as literals, or nulls if it is empty."""
    epoch_days = df.agg(unix_date(F.min(date_col)), unix_date(F.max(date_col))).first()
    min_date, max_date = (
        date_from_unix_date(lit(day).cast("int")) for day in epoch_days
    )
    return min_date, max_date


def daily_product_sales(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by product and day so that best-sellers do not skew downstream joins."""
    return sales.groupBy("product_id", "sale_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales_amount")
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, null if the product or its category is unknown."""
    return join_dimension(df, products.select("product_id", "category"), "product_id")


def with_customer_type(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each row's customer type, null for walk-ins and unknown customers."""
    return join_dimension(
        df, customers.select("customer_id", "customer_type"), "customer_id"
    )
