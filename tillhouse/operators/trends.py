"""Revenue trends and anomaly detection by category.

Sales are pre-aggregated by category and day, so window sizes are bounded by the number of days.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, trunc, weekday, when

from tillhouse.functions.amounts import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.calendar import explode_date_range
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.star_schema import (
    get_date_bounds,
    daily_product_sales,
    with_category,
)
from tillhouse.runtime.scratch import materialize

# 52 weeks, so year-over-year comparisons fall on the same weekday.
YOY_LAG_DAYS = 364


def _daily_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    grouped = with_category(daily_product_sales(sales), products).groupBy(
        "category", "sale_date"
    )
    return grouped.agg(
        sum_or_zero("sales_amount").cast(MONEY_TOTAL_TYPE).alias("revenue")
    )


def revenue_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue by category with moving averages, MTD and year-ago values."""
    daily_totals = materialize(
        _daily_category_revenue(sales, products).withColumnRenamed("sale_date", "date")
    )
    date_spine = daily_totals.select("category").distinct()
    date_spine = date_spine.withColumn(
        "date", explode_date_range(*get_date_bounds(daily_totals, "date"))
    )
    gap_filled = join_dimension(
        date_spine, daily_totals, ["category", "date"], nulls_match=True
    )

    category_window = Window.partitionBy("category").orderBy("date")
    month_window = Window.partitionBy("category", trunc("date", "month")).orderBy(
        "date"
    )

    def moving_average(num_days: int) -> Column:
        rolling_window = category_window.rowsBetween(1 - num_days, Window.currentRow)
        return safe_divide(
            F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
        )

    return gap_filled.withColumn("revenue", zero_if_null("revenue")).withColumns(
        {
            "avg_7d": moving_average(7),
            "avg_28d": moving_average(28),
            "month_to_date": F.sum("revenue").over(month_window).cast(MONEY_TOTAL_TYPE),
            "revenue_year_ago": lag("revenue", YOY_LAG_DAYS).over(category_window),
        }
    )


def _with_median(
    df: DataFrame, window: WindowSpec, value_col: str, output_col: str
) -> DataFrame:
    """Add each window partition's median as a decimal; Spark's built-in median casts to double."""
    doubled_rank = row_number().over(window.orderBy(value_col)) * 2
    row_count = count("*").over(window)
    with_middle = df.withColumn(
        "_middle", when(doubled_rank.between(row_count, row_count + 2), col(value_col))
    )
    middle_sum = F.min("_middle").over(window) + F.max("_middle").over(window)
    return with_middle.withColumn(output_col, middle_sum * Decimal("0.5")).drop(
        "_middle"
    )


def detect_revenue_anomalies(
    sales: DataFrame, products: DataFrame, threshold: int = 5
) -> DataFrame:
    """Return the days on which a category's revenue is an outlier for that weekday.

    An outlier differs from the median by more than ``threshold`` times the median absolute
    deviation (MAD), which is robust to extreme values.
    """
    weekday_window = Window.partitionBy("category", "weekday")
    daily_totals = _daily_category_revenue(sales, products).withColumn(
        "weekday", weekday("sale_date")
    )
    deviation = col("revenue") - col("usual_revenue")
    daily_totals = _with_median(
        daily_totals, weekday_window, "revenue", "usual_revenue"
    )
    daily_totals = daily_totals.withColumn("distance", F.abs(deviation))
    daily_totals = _with_median(daily_totals, weekday_window, "distance", "spread")
    mad = col("spread")
    return daily_totals.filter((mad > 0) & (col("distance") > mad * threshold)).select(
        "category",
        "sale_date",
        "revenue",
        col("usual_revenue").cast("double"),
        mad.cast("double"),
        safe_divide(deviation, mad).alias("score"),
    )
