"""Stock levels estimated from purchases and sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    lead,
    least,
    lit,
    max_by,
    when,
)

from tillhouse.datasets import PRODUCTS, ROW_SEQ
from tillhouse.functions.amounts import (
    QUANTITY_TOTAL_TYPE,
    VALUE_TOTAL_TYPE,
    floor_at_zero,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.ordering import keep_first
from tillhouse.runtime.scratch import materialize

HEALTHY = "HEALTHY"
CRITICAL_DAYS = 3
LOW_DAYS = 7
# Sentinel days of cover for products with no sales.
MAX_DAYS_OF_COVER = 9999.0


def product_totals(
    purchases: DataFrame, sales: DataFrame, *sales_measures: str
) -> DataFrame:
    """Aggregate units purchased and sold, sale date range and ``sales_measures`` sums by product.

    The result is materialized because it is also used to derive the overall sales period.
    """
    movements = union_by_name(
        [
            purchases.selectExpr("product_id", "quantity AS bought"),
            sales.selectExpr(
                "product_id", "quantity AS sold", "sale_date", *sales_measures
            ),
        ]
    )
    return materialize(
        movements.groupBy("product_id").agg(
            F.sum("bought").cast(QUANTITY_TOTAL_TYPE).alias("units_purchased"),
            F.sum("sold").cast(QUANTITY_TOTAL_TYPE).alias("units_sold"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            *(F.sum(name).alias(name) for name in sales_measures),
        )
    )


def _join_product_totals(products: DataFrame, totals: DataFrame) -> DataFrame:
    """Join ``product_totals`` to products, adding stock and the overall sales ``period``."""
    period = totals.selectExpr(
        "struct(min(first_sale_date) AS first, max(last_sale_date) AS last)"
    )
    purchased = zero_if_null("units_purchased")
    sold = zero_if_null("units_sold")
    return (
        products.select(*PRODUCTS.columns)
        .join(totals, "product_id", "left")
        .withColumns(
            {
                "units_purchased": purchased,
                "units_sold": sold,
                "current_stock_estimate": floor_at_zero(purchased - sold).cast(
                    QUANTITY_TOTAL_TYPE
                ),
                "period": period.scalar(),
            }
        )
    )


def stock_status(
    critical_days: float = CRITICAL_DAYS, low_days: float = LOW_DAYS
) -> Column:
    """Classify a snapshot row's restocking urgency as CRITICAL, LOW, REORDER or HEALTHY."""
    days_of_cover = col("estimated_days_remaining")
    return (
        when(days_of_cover <= critical_days, "CRITICAL")
        .when(days_of_cover <= low_days, "LOW")
        .when(col("current_stock_estimate") <= col("reorder_level"), "REORDER")
        .otherwise(HEALTHY)
    )


def compute_stock_metrics(
    products: DataFrame,
    totals: DataFrame,
    critical_days: float = CRITICAL_DAYS,
    low_days: float = LOW_DAYS,
) -> DataFrame:
    """Compute stock, days of cover and status for each master product from ``product_totals``.

    Daily sales are averaged over the overall sales period, not the product's own date range.
    """
    trading_days = coalesce(datediff("period.last", "period.first") + 1, lit(1))
    daily_sales = safe_divide("units_sold", trading_days)
    days_of_cover = coalesce(
        safe_divide("current_stock_estimate", daily_sales), lit(MAX_DAYS_OF_COVER)
    )
    snapshot = _join_product_totals(products, totals).select(
        "product_id",
        "product_name",
        "category",
        zero_if_null("reorder_level").alias("reorder_level"),
        "units_purchased",
        "units_sold",
        "current_stock_estimate",
        daily_sales.alias("avg_daily_sales"),
        days_of_cover.alias("estimated_days_remaining"),
    )
    return snapshot.withColumn("stock_status", stock_status(critical_days, low_days))


def inventory_snapshot(
    products: DataFrame, purchases: DataFrame, sales: DataFrame
) -> DataFrame:
    """Estimate current stock for each master product from all purchases and sales."""
    return compute_stock_metrics(products, product_totals(purchases, sales))


def _sort_by_days_remaining(inventory: DataFrame) -> DataFrame:
    return inventory.orderBy("estimated_days_remaining", asc_nulls_last("product_id"))


def stockout_risk(inventory: DataFrame, days: float = LOW_DAYS) -> DataFrame:
    """Return products expected to run out of stock within ``days``, soonest first."""
    at_risk = inventory.filter(col("estimated_days_remaining") <= days).select(
        "product_id",
        "product_name",
        "current_stock_estimate",
        "estimated_days_remaining",
    )
    return _sort_by_days_remaining(at_risk)


def inventory_risk(inventory: DataFrame, limit: int = 15) -> DataFrame:
    """Return the products with the fewest days of cover, regardless of status."""
    return _sort_by_days_remaining(inventory.drop("category", "reorder_level")).limit(
        limit
    )


def dead_stock(
    products: DataFrame, purchases: DataFrame, sales: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return in-stock products never sold or unsold for at least ``idle_days``, valued at cost."""
    stock = col("current_stock_estimate")
    in_stock = (
        _join_product_totals(products, product_totals(purchases, sales))
        .filter(stock > 0)
        .select(
            "product_id",
            "category",
            stock,
            "last_sale_date",
            datediff("period.last", "last_sale_date").alias("idle_days"),
            (stock * col("cost_price")).cast(VALUE_TOTAL_TYPE).alias("stock_value"),
        )
    )
    return in_stock.filter(
        col("last_sale_date").isNull() | (col("idle_days") >= idle_days)
    )


def reorder_suggestions(
    inventory: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    lookback_days: int = 28,
) -> DataFrame:
    """Suggest orders covering recent demand and the reorder level, at the latest supplier and cost.

    ``purchases`` must include ``row_seq`` to break ties between purchases on the same day.
    """
    last_sale_date = sales.agg(F.max("sale_date")).scalar()
    demand = (
        sales.filter(col("sale_date") > date_sub(last_sale_date, lookback_days))
        .groupBy("product_id")
        .agg(F.sum("quantity").cast(QUANTITY_TOTAL_TYPE).alias("recent_units"))
    )
    latest_purchases = keep_first(
        purchases.dropna(subset=["supplier_id", "unit_cost"]),
        ["product_id"],
        [desc("purchase_date"), desc(ROW_SEQ)],
    ).select("product_id", "supplier_id", "unit_cost")

    recent_units = zero_if_null("recent_units")
    shortfall = recent_units + col("reorder_level") - col("current_stock_estimate")
    order_units = ceil(shortfall).cast("bigint")
    return (
        inventory.filter(
            col("product_id").isNotNull() & (col("stock_status") != HEALTHY)
        )
        .join(demand, "product_id", "left")
        .filter(shortfall > 0)
        .join(latest_purchases, "product_id", "left")
        .select(
            "product_id",
            "stock_status",
            "current_stock_estimate",
            recent_units.alias("recent_units"),
            order_units.alias("order_units"),
            "supplier_id",
            "unit_cost",
            (order_units * col("unit_cost")).cast("decimal(32,2)").alias("order_value"),
        )
    )


def stock_ledger(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each product's closing stock for every day with a stock movement.

    ``book_stock`` is the running balance and can be negative. ``shelf_stock`` writes off shortfalls
    by subtracting the balance's running minimum when that is negative. The windows run over daily
    totals, so even a high-volume product has at most one row per day.
    """
    movements = union_by_name(
        [
            purchases.selectExpr(
                "product_id", "purchase_date AS date", "quantity AS units_in"
            ),
            sales.selectExpr(
                "product_id", "sale_date AS date", "quantity AS units_out"
            ),
        ]
    )
    daily_totals = movements.groupBy("product_id", "date").agg(
        sum_or_zero("units_in").alias("units_in"),
        sum_or_zero("units_out").alias("units_out"),
    )
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balance = F.sum(col("units_in") - col("units_out")).over(running_window)
    written_off = least(F.min("book_stock").over(running_window), lit(0))
    return daily_totals.withColumn(
        "book_stock", balance.cast(QUANTITY_TOTAL_TYPE)
    ).withColumn(
        "shelf_stock", (col("book_stock") - written_off).cast(QUANTITY_TOTAL_TYPE)
    )


def stockout_episodes(ledger: DataFrame) -> DataFrame:
    """Group each product's consecutive out-of-stock ledger rows into episodes with durations.

    An ongoing episode is counted through the last date of the whole ledger.
    """
    date_window = Window.partitionBy("product_id").orderBy("date")
    is_stockout = col("book_stock") <= 0
    labelled = ledger.select(
        "product_id",
        "date",
        "units_out",
        "book_stock",
        lead("date").over(date_window).alias("next_date"),
        count_if(~is_stockout).over(date_window).alias("episode"),
    )
    # Also keep each product's last row, which is needed to find the ledger's end date.
    labelled = materialize(labelled.filter(is_stockout | col("next_date").isNull()))
    end_date_exclusive = date_add(labelled.agg(F.max("date")).scalar(), 1)
    episodes = (
        labelled.filter(is_stockout)
        .groupBy("product_id", "episode")
        .agg(
            F.min("date").alias("start_date"),
            max_by("next_date", "date").alias("restock_date"),
            F.min("book_stock").alias("lowest_stock"),
            F.sum("units_out").cast(QUANTITY_TOTAL_TYPE).alias("units_sold"),
        )
    )
    return episodes.select(
        "product_id",
        "start_date",
        "restock_date",
        datediff(coalesce("restock_date", end_date_exclusive), "start_date").alias(
            "days_out"
        ),
        "lowest_stock",
        "units_sold",
    )
