"""Cost of goods sold (COGS) from actual purchase costs: latest cost, FIFO and moving average.

``purchases`` must be cleaned and costed. Where intraday order matters, inputs need ``row_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.datasets import ROW_SEQ
from tillhouse.functions.amounts import (
    QUANTITY,
    QUANTITY_TOTAL_TYPE,
    VALUE_TYPE,
    VALUE_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillhouse.operators.joins import as_of_join, join_dimension, union_by_name
from tillhouse.operators.ordering import Accumulate, keep_first, accumulate_skew_aware
from tillhouse.runtime.scratch import materialize


def margin_at_latest_cost(fact_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute profit at the latest cost as of each sale date, falling back to the master cost."""
    closing_costs = keep_first(
        purchases.dropna(subset=["unit_cost"]),
        ["product_id", "purchase_date"],
        [desc(ROW_SEQ)],
    ).select("product_id", "purchase_date", "purchase_id", "unit_cost")
    sales = as_of_join(
        fact_sales, closing_costs, "product_id", "sale_date", "purchase_date"
    )
    unit_cost = coalesce("unit_cost", "cost_price")
    profit = col("revenue") - col("quantity") * unit_cost
    return sales.select(
        "sale_id",
        "sale_date",
        "product_id",
        "purchase_id",
        unit_cost.alias("unit_cost"),
        profit.cast(VALUE_TYPE).alias("latest_profit"),
        (profit - col("gross_profit")).cast(VALUE_TYPE).alias("profit_change"),
    )


def _stock_events(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Union purchase lots and sales, dropping rows with no quantity and lots with no cost."""
    common_cols = ("product_id", ROW_SEQ, "quantity")
    return union_by_name(
        [
            purchases.dropna(subset=["quantity", "unit_cost"]).selectExpr(
                *common_cols, "purchase_date AS date", "unit_cost", "false AS is_sale"
            ),
            sales.dropna(subset=["quantity"]).selectExpr(
                *common_cols, "sale_date AS date", "sale_id", "true AS is_sale"
            ),
        ]
    )


def _allocate_sales_to_lots(events: DataFrame, accumulate: Accumulate) -> DataFrame:
    """Allocate sales to purchase lots with a sweep line, avoiding pairwise comparisons.

    Each lot and sale covers an interval of the product's cumulative units purchased or sold. Every
    overlap begins at the start of one of the two intervals, so a single pass over the start
    offsets, tracking the latest lot and sale, finds all overlaps.
    """
    intervals = accumulate(
        events,
        keys=["product_id", "is_sale"],
        order=["date", ROW_SEQ],
        sums={"end": "quantity"},
    )
    is_sale = col("is_sale")
    interval_starts = intervals.select(
        "product_id",
        (col("end") - col("quantity")).alias("start"),
        is_sale,
        when(~is_sale, struct("end", "unit_cost")).alias("new_lot"),
        when(is_sale, struct("end", "sale_id", "quantity")).alias("new_sale"),
    )
    forward_filled = accumulate(
        interval_starts,
        keys=["product_id"],
        order=["start", "is_sale"],
        maxima={"lot": "new_lot", "sale": "new_sale"},
    )
    overlaps = forward_filled.filter(col("sale.end") > col("start")).select(
        "sale.sale_id",
        "product_id",
        "sale.quantity",
        "lot.unit_cost",
        (least("sale.end", zero_if_null("lot.end")) - col("start")).alias("taken"),
    )
    allocated = col("taken")
    return overlaps.groupBy("sale_id", "product_id", "quantity").agg(
        count_if(allocated > 0).alias("lots_used"),
        sum_or_zero(allocated * col("unit_cost"), allocated > 0)
        .cast(VALUE_TOTAL_TYPE)
        .alias("fifo_cogs"),
        (col("quantity") - sum_or_zero(allocated, allocated > 0))
        .cast(QUANTITY)
        .alias("uncovered_units"),
    )


def fifo_cost_of_sales(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute FIFO COGS per sale. A sale may consume lots recorded after its date."""
    return accumulate_skew_aware(
        _stock_events(purchases, sales), ["product_id"], _allocate_sales_to_lots
    )


def _stock_state(
    stock: Column, avg_cost: Column, cogs: Column, uncovered_units: Column
) -> Column:
    return struct(
        stock.cast(QUANTITY_TOTAL_TYPE).alias("closing_stock"),
        avg_cost.cast("double").alias("average_cost"),
        cogs.cast("double").alias("cogs"),
        uncovered_units.cast(QUANTITY_TOTAL_TYPE).alias("uncovered_units"),
    )


def _update_stock_state(account: Column, day: Column) -> Column:
    """Return the stock state after applying one day's purchases and then its sales."""
    available = account["closing_stock"] + day["bought"]
    stock_value = (
        account["closing_stock"] * zero_if_null(account["average_cost"]) + day["paid"]
    )
    avg_cost = when(day["bought"] > 0, safe_divide(stock_value, available)).otherwise(
        account["average_cost"]
    )
    allocated = least(day["sold"], available)
    return _stock_state(
        available - allocated,
        avg_cost,
        account["cogs"] + allocated * zero_if_null(avg_cost),
        account["uncovered_units"] + day["sold"] - allocated,
    )


def moving_average_cost(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute closing stock and COGS per product using the moving weighted average cost.

    Within a day, purchases are applied before sales, and the order within each does not affect the
    result. The recurrence therefore runs over daily totals, at most one per calendar day.
    """
    is_sale = col("is_sale")
    daily_totals = (
        _stock_events(purchases, sales)
        .groupBy("product_id", "date")
        .agg(
            sum_or_zero("quantity", ~is_sale).alias("bought"),
            sum_or_zero(col("quantity") * col("unit_cost"))
            .cast("double")
            .alias("paid"),
            sum_or_zero("quantity", is_sale).alias("sold"),
        )
    )
    history = sort_array(collect_list(struct("date", "bought", "paid", "sold")))
    initial_state = _stock_state(lit(0), lit(None), lit(0), lit(0))
    final_state = aggregate(history, initial_state, _update_stock_state).alias(
        "closing"
    )
    return (
        daily_totals.groupBy("product_id")
        .agg(final_state)
        .select("product_id", "closing.*")
    )


def supplier_scorecard(
    purchases: DataFrame, suppliers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise each supplier's spend, product count and price variance against the master cost.

    Suppliers without purchases are included. Purchases without a supplier are grouped into one row
    with a null ``supplier_id``.
    """
    with_master_cost = join_dimension(
        purchases, products.select("product_id", "cost_price"), "product_id"
    )
    price_variance = col("quantity") * (col("unit_cost") - col("cost_price"))
    supplier_totals = materialize(
        with_master_cost.groupBy("supplier_id").agg(
            count("*").alias("purchase_count"),
            count_distinct("product_id").alias("product_count"),
            F.sum("purchase_amount").alias("spend"),
            F.sum(price_variance).cast(VALUE_TOTAL_TYPE).alias("price_variance"),
            F.max("purchase_date").alias("last_purchase_date"),
        )
    )
    supplier_names = suppliers.select("supplier_id", "supplier_name").dropna(
        subset=["supplier_id"]
    )
    total_cols = ("purchase_count", "product_count", "spend", "price_variance")
    return (
        supplier_names.join(supplier_totals, "supplier_id", "full")
        .withColumns({name: zero_if_null(name) for name in total_cols})
        .withColumn(
            "spend_share",
            safe_divide("spend", supplier_totals.agg(F.sum("spend")).scalar()),
        )
    )
