"""Product demand models.

Sales are first aggregated to one row per product and day. This limits skew from best-sellers,
since a product's row count is bounded by the number of days.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    floor,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    rint,
    row_number,
    when,
)

from tillhouse.functions.amounts import QUANTITY_TOTAL_TYPE, safe_divide, sum_or_zero
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.star_schema import with_category
from tillhouse.runtime.scratch import materialize

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13
BACKTESTS = 6
DECAYS = (0.85, 0.95, 0.7, 0.5)


def daily_units(sales: DataFrame) -> DataFrame:
    """Aggregate ``units`` by product and sale date, and materialize the result for reuse."""
    grouped = sales.groupBy("product_id", "sale_date")
    return materialize(grouped.agg(sum_or_zero("quantity").alias("units")))


def intermittent_demand_rate(sales: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Estimate each product's current daily demand using Croston's method.

    Demand sizes and inter-demand intervals are smoothed separately. Exponential smoothing is
    computed as a weighted sum, so no recursion is needed.
    """
    daily_sales = daily_units(sales.dropna(subset=["quantity"]))
    date_window = Window.partitionBy("product_id").orderBy("sale_date")
    previous_date = lag("sale_date").over(date_window)
    rows_after = count("*").over(Window.partitionBy("product_id")) - row_number().over(
        date_window
    )
    # The first observation is the initial value, so it is not scaled by the smoothing factor.
    base_weight = when(previous_date.isNull(), 1.0).otherwise(smoothing)
    weighted = daily_sales.withColumn(
        "eve", date_sub(daily_sales.agg(F.min("sale_date")).scalar(), 1)
    ).select(
        "product_id",
        "units",
        datediff("sale_date", coalesce(previous_date, "eve")).alias("gap"),
        (base_weight * F.pow(1 - smoothing, rows_after)).alias("weight"),
    )
    smoothed = weighted.groupBy("product_id").agg(
        count("*").alias("demand_days"),
        F.expr("sum(weight * units) AS smoothed_size"),
        F.expr("sum(weight * gap) AS smoothed_gap"),
    )
    return smoothed.withColumn(
        "daily_rate", safe_divide("smoothed_size", "smoothed_gap")
    )


def discount_response(
    sales: DataFrame,
    products: DataFrame,
    min_sales: int = 30,
    min_rate_range: float = 0.001,
) -> DataFrame:
    """Fit a least-squares regression of log quantity on discount rate for each category.

    The slope and intercept are null when the rates vary too little for a meaningful fit.
    """
    discount = col("discount_per_unit") * col("quantity")
    valid_sales = sales.dropna(subset=["quantity", "sales_amount"]).filter(
        "discount_per_unit >= 0"
    )
    observations = with_category(valid_sales, products).select(
        "category",
        safe_divide(discount, col("sales_amount") + discount).alias("rate"),
        log("quantity").alias("log_quantity"),
    )
    rates_vary = F.max("rate") - F.min("rate") >= min_rate_range
    regressions = observations.groupBy("category").agg(
        count("*").alias("sale_count"),
        avg("rate").alias("mean_rate"),
        when(rates_vary, regr_intercept("log_quantity", "rate")).alias("intercept"),
        when(rates_vary, regr_slope("log_quantity", "rate")).alias("slope"),
    )
    return regressions.filter(col("sale_count") >= min_sales)


@dataclass(frozen=True)
class SmoothingParams:
    """Exponential smoothing parameters for four-week periods with yearly category seasonality.

    A ``scale`` below 1 shifts the forecast from the mean towards the median, which reduces
    absolute error for lumpy demand.
    """

    decay: float
    season_weight: float
    scale: float

    def forecast(self) -> str:
        """Return the forecast as a SQL expression over ``_build_backtest_features`` columns."""
        level_column = f"level_{DECAYS.index(self.decay)}"
        return (
            f"{self.scale} * {level_column} * (1 + {self.season_weight} * (season - 1))"
        )


# The first entry is the default when there is no history to backtest on.
PARAM_GRID = [
    SmoothingParams(*values)
    for values in product(DECAYS, (0.0, 0.5, 1.0), (1.0, 0.9, 0.8))
]


def _build_backtest_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build point-in-time features and actuals for each product and recent forecast origin.

    Periods count back from the last sale; ``origin`` 0 is the latest. Weighted units are summed
    as whole thousandths so that the smoothed levels do not depend on row order.
    """
    daily_sales = daily_units(sales)
    days_ago = datediff(daily_sales.agg(F.max("sale_date")).scalar(), "sale_date")
    periods = (
        daily_sales.withColumn("period", floor(days_ago / PERIOD_DAYS))
        .groupBy("product_id", "period")
        .agg(F.sum("units").cast(QUANTITY_TOTAL_TYPE).alias("units"))
        .withColumn(
            "origin", F.expr(f"explode(sequence(0, least(period, {BACKTESTS})))")
        )
        .withColumn("age", F.expr("period - origin"))
    )
    age = col("age")

    def smoothed_level(decay: float) -> Column:
        thousandths = rint(col("units").cast("double") * 1000 * F.pow(decay, age - 1))
        total_weight = (1 - F.pow(decay, F.max(age))) / (1 - decay)
        return safe_divide(sum_or_zero(thousandths, age > 0), total_weight * 1000)

    product_stats = periods.groupBy("product_id", "origin").agg(
        F.max(age).alias("history"),
        sum_or_zero("units", age == 0).cast(QUANTITY_TOTAL_TYPE).alias("actual_units"),
        sum_or_zero("units", age == 1)
        .cast(QUANTITY_TOTAL_TYPE)
        .alias("previous_units"),
        sum_or_zero("units", age == PERIODS_PER_YEAR).alias("year_ago"),
        sum_or_zero("units", age.between(1, PERIODS_PER_YEAR)).alias("past_year"),
        *(
            smoothed_level(decay).alias(f"level_{index}")
            for index, decay in enumerate(DECAYS)
        ),
    )
    features = materialize(with_category(product_stats.filter("history > 0"), products))

    has_full_year = F.max("history") > PERIODS_PER_YEAR
    seasonal_index = safe_divide(
        F.sum("year_ago") * PERIODS_PER_YEAR, F.sum("past_year")
    )
    seasonality = features.groupBy("category", "origin").agg(
        coalesce(when(has_full_year, seasonal_index), lit(1.0)).alias("season")
    )
    return join_dimension(
        features, seasonality, ["category", "origin"], nulls_match=True
    )


def demand_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast each product's units for the latest four weeks from earlier sales.

    Selects the smoothing parameters with the lowest absolute backtest error over the preceding
    periods. Actual units and the previous period's units (a naive baseline) are also returned.
    """
    features = _build_backtest_features(sales, products)
    error_exprs = (
        f"rint(1000 * abs({params.forecast()} - actual_units))" for params in PARAM_GRID
    )
    errors = (
        features.filter("origin > 0")
        .agg(*(sum_or_zero(F.expr(expr)) for expr in error_exprs))
        .first()
    )
    best_params = PARAM_GRID[errors.index(min(errors))]
    return features.filter("origin = 0").selectExpr(
        "product_id",
        f"{best_params.forecast()} AS forecast_units",
        "actual_units",
        "previous_units",
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compare the total absolute error of ``demand_forecast`` with a previous-period baseline."""
    return forecasts.selectExpr(
        "count(*) AS products",
        "sum(abs(forecast_units - actual_units)) AS model_error",
        "double(sum(abs(previous_units - actual_units))) AS previous_period_error",
    )
