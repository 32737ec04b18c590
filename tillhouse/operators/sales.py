"""Revenue and margin reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from tillhouse.functions.amounts import (
    MONEY_TOTAL_TYPE,
    QUANTITY_TOTAL_TYPE,
    VALUE_TOTAL_TYPE,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.calendar import month_label, year_week
from tillhouse.operators.inventory import HEALTHY, product_totals
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.ordering import accumulate
from tillhouse.operators.star_schema import with_category, with_customer_type

PAYMENT_METHODS = ("CASH", "UPI", "CARD", "CREDIT")

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1%.
SKETCH_SIZE_LOG2 = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Return the revenue for each day with sales, sorted by date."""
    daily_totals = sales.groupBy("sale_date").agg(
        sum_or_zero("sales_amount").alias("revenue")
    )
    return daily_totals.orderBy("sale_date")


def weekly_revenue_profit(fact_sales: DataFrame) -> DataFrame:
    """Sum revenue and gross profit by week to two decimal places; all-null inputs sum to null."""
    daily_totals = fact_sales.groupBy("sale_date").agg(
        F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit")
    )
    weekly_totals = daily_totals.groupBy(year_week("sale_date").alias("year_week")).agg(
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        F.round(F.sum("gross_profit"), 2).cast("decimal(32,2)").alias("gross_profit"),
    )
    return weekly_totals.orderBy("year_week")


def top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by revenue with units sold, breaking ties by lowest product ID."""
    per_product = sales.groupBy("product_id").agg(
        sum_or_zero("quantity").alias("units"),
        sum_or_zero("sales_amount").alias("revenue"),
    )
    return per_product.orderBy(desc("revenue"), "product_id").limit(count)


def product_profit_totals(
    purchases: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Extend ``product_totals`` with revenue and gross profit, applying costs after aggregation."""
    is_complete = isnotnull("quantity") & isnotnull("sales_amount")
    measures = {
        "revenue": col("sales_amount"),
        "costed_revenue": when(is_complete, col("sales_amount")),
        "costed_units": when(is_complete, col("quantity")),
    }
    totals = product_totals(purchases, sales.withColumns(measures), *measures)
    with_costs = join_dimension(
        totals, products.select("product_id", "cost_price"), "product_id"
    )
    profit = col("costed_revenue") - col("cost_price") * col("costed_units")
    return with_costs.withColumn("gross_profit", profit).drop("cost_price")


def kpi_summary(
    fact_sales: DataFrame, credit: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return a single-row KPI summary. Sales with unknown cost add revenue but no profit."""
    kpi_inputs = union_by_name(
        [
            fact_sales.select("revenue", "gross_profit"),
            credit.select("outstanding_amount"),
            inventory.select("stock_status"),
        ]
    )
    return kpi_inputs.agg(
        sum_or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        sum_or_zero("gross_profit").cast(VALUE_TOTAL_TYPE).alias("total_gross_profit"),
        sum_or_zero("outstanding_amount")
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_outstanding"),
        count_if(col("stock_status") != HEALTHY).alias("low_stock_items"),
    )


def margin_cube(
    fact_sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of sales, profit and distinct customers by month, category and customer type.

    ``level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for category, 1 for customer
    type. Sales are pre-aggregated by customer, month and category before the grouping sets expand
    them. Each customer has one type, so subtotals across types just sum the few per-type rows.
    """
    per_customer = (
        with_category(fact_sales, products)
        .groupBy(month_label("sale_date").alias("month"), "category", "customer_id")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("gross_profit").alias("gross_profit"),
        )
    )
    sum_exprs = [
        F.sum("sale_count").alias("sale_count"),
        sum_or_zero("units").cast(QUANTITY_TOTAL_TYPE).alias("units"),
        sum_or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        sum_or_zero("gross_profit").cast(VALUE_TOTAL_TYPE).alias("gross_profit"),
    ]
    dimensions = ["month", "category", "customer_type"]
    grouping_sets = [
        dimensions,
        ["month", "customer_type"],
        ["category", "customer_type"],
        ["customer_type"],
    ]
    by_type = (
        with_customer_type(per_customer, customers)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            grouping_id().alias("typed_level"),
            *sum_exprs,
            count_distinct("customer_id").alias("customers"),
        )
    )
    group_cols = ["typed_level", *dimensions]
    cube = by_type.groupingSets([group_cols, group_cols[:-1]], *group_cols).agg(
        *sum_exprs,
        F.sum("customers").alias("customers"),
        grouping_id().alias("all_types"),
    )
    level = expr("int(typed_level + all_types) AS level")
    return cube.select(level, "*").drop("typed_level", "all_types")


def payment_method_mix(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Pivot revenue by payment method per month and customer type.

    Null and unrecognised methods count as ``other``.
    """
    method = col("payment_method")
    is_other = method.isNull() | ~method.isin(*PAYMENT_METHODS)
    per_customer = sales.groupBy(
        month_label("sale_date").alias("month"), "customer_id"
    ).agg(
        *(
            sum_or_zero("sales_amount", method == name).alias(name.lower())
            for name in PAYMENT_METHODS
        ),
        sum_or_zero("sales_amount", is_other).alias("other"),
        sum_or_zero("sales_amount").alias("revenue"),
    )
    mix = (
        with_customer_type(per_customer, customers)
        .groupBy("month", "customer_type")
        .agg(
            *(
                sum_or_zero(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in per_customer.columns[2:]
            )
        )
    )
    return mix.withColumn("credit_share", safe_divide("credit", "revenue"))


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative share ranked above each."""
    ranked = accumulate(
        sales.groupBy("product_id").agg(sum_or_zero("sales_amount").alias("revenue")),
        keys=[],
        order=[desc("revenue"), "product_id"],
        sums={"position": lit(1), "running_revenue": "revenue"},
    )
    total_revenue = col("all_revenue")
    scaled_prior_revenue = (col("running_revenue") - col("revenue")) * 100
    return ranked.withColumn(
        "all_revenue", ranked.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        "position",
        safe_divide("running_revenue", total_revenue).alias("cumulative_share"),
        when(scaled_prior_revenue < total_revenue * a_percent, "A")
        .when(scaled_prior_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def active_customers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct customers over a trailing 30-day window for each category and day.

    Daily HyperLogLog sketches are built once and merged to avoid processing each sale 30 times.
    """
    daily_sketches = (
        with_category(sales.filter(col("customer_id").isNotNull()), products)
        .groupBy("category", "sale_date")
        .agg(
            F.count("*").alias("sale_count"),
            hll_sketch_agg("customer_id", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-29, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return daily_sketches.withColumn("customers_30d", estimate).drop("sketch")


def sale_quantiles(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale amount per month and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "sales_amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        with_category(sales.filter(col("sales_amount").isNotNull()), products)
        .groupBy(month_label("sale_date").alias("month"), "category")
        .agg(
            F.count("*").alias("sale_count"),
            F.max("sales_amount").alias("max_amount"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
