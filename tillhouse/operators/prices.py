"""SCD Type 2 price history built from successive loads of the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.datasets import LOAD_DATE, PRODUCTS, ROW_SEQ
from tillhouse.functions.amounts import MONEY
from tillhouse.operators.cleaning import cast_columns
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordering import keep_first

PRICES = ("cost_price", "selling_price")
HISTORY_SCHEMA = (
    f"product_id string, version int, cost_price {MONEY}, selling_price {MONEY}, "
    "valid_from date, valid_to date, is_current boolean"
)


def nightly_prices(raw_products: DataFrame) -> DataFrame:
    """Return the prices from the latest master row for each product and load date."""
    products = cast_columns(raw_products, PRODUCTS).dropna(subset=["product_id"])
    latest_per_load = keep_first(products, ["product_id", LOAD_DATE], [desc(ROW_SEQ)])
    return latest_per_load.select("product_id", LOAD_DATE, *PRICES)


def price_history_changes(history: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Return the price history versions that newer product master loads close or insert.

    A version is valid from the load date its prices appeared (inclusive) to the load date they
    changed (exclusive). Each product has at most one row per load date, which bounds its window.
    """
    current = history.filter("is_current").select(
        "product_id", "version", *PRICES, "valid_from"
    )
    incoming = nightly_prices(raw_products).withColumnRenamed(LOAD_DATE, "valid_from")
    is_existing = col("version").isNotNull()
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy("valid_from")

    current_valid_from = F.max(when(is_existing, col("valid_from"))).over(
        product_window
    )
    is_current_or_newer = is_existing | coalesce(
        col("valid_from") > current_valid_from, lit(True)
    )
    prices = struct(*PRICES)
    version_starts = (
        union_by_name([current, incoming])
        .withColumn("is_news", is_current_or_newer)
        .filter("is_news")
        .withColumn("opens", ~prices.eqNullSafe(lag(prices).over(date_window)))
        .filter("opens")
    )
    first_version = coalesce(first("version").over(date_window), lit(1))
    valid_to = lead("valid_from").over(date_window)
    versions = version_starts.select(
        "product_id",
        (first_version + row_number().over(date_window) - 1).alias("version"),
        *PRICES,
        "valid_from",
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        is_existing.alias("was_current"),
    )
    return versions.filter("NOT (was_current AND is_current)").drop("was_current")
