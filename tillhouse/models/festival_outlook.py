"""Demand uplift forecasts for upcoming festivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
)

from tillhouse.functions.amounts import zero_if_null, safe_divide, sum_or_zero
from tillhouse.functions.calendar import explode_date_range
from tillhouse.models.demand import daily_units
from tillhouse.operators.festivals import WINDOW
from tillhouse.operators.joins import join_dimension, build_report_grid
from tillhouse.operators.star_schema import get_date_bounds
from tillhouse.runtime.scratch import materialize

# Lookback window for a product's baseline daily rate. Only non-festival days are counted.
RECENT_DAYS = 182
# Prior strength: observed uplift outweighs the category or shop prior above this many baseline units.
PRIOR_UNITS = 200

_DAY_TYPES = ("festive", "ordinary", "recent")


def _build_trading_calendar(
    daily_sales: DataFrame, seasons: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Return one row per sale date, with a boolean flag for each of the ``_DAY_TYPES``."""
    festive_days = (
        seasons.filter((col("opens") <= last_day) & (col("closes") >= first_day))
        .select(
            explode_date_range(
                greatest("opens", first_day), least("closes", last_day)
            ).alias("day")
        )
        .distinct()
    )
    is_ordinary = col("day").isNull()
    calendar = daily_sales.select("sale_date").distinct()
    return calendar.join(festive_days, col("sale_date") == col("day"), "left").select(
        "sale_date",
        (~is_ordinary).alias("festive"),
        is_ordinary.alias("ordinary"),
        (is_ordinary & (datediff(last_day, "sale_date") < RECENT_DAYS)).alias("recent"),
    )


def _estimate_rate_and_uplift(
    daily_sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate each master product's recent daily ``rate`` and historical festival ``uplift``."""
    day_counts = calendar.agg(
        *(count_if(day_type).alias(day_type) for day_type in _DAY_TYPES)
    ).first()

    def daily_rate(units: Column | str, day_type: str) -> Column:
        return zero_if_null(safe_divide(units, lit(day_counts[day_type])))

    def smoothed_uplift(
        festive_units: Column, ordinary_units: Column, prior: Column | float
    ) -> Column:
        baseline_units = daily_rate(ordinary_units, "ordinary") * day_counts["festive"]
        return (festive_units + PRIOR_UNITS * prior) / (baseline_units + PRIOR_UNITS)

    product_units = (
        join_dimension(daily_sales, calendar, "sale_date")
        .groupBy("product_id")
        .agg(
            *(
                sum_or_zero("units", col(day_type)).alias(day_type)
                for day_type in _DAY_TYPES
            )
        )
    )
    catalogue = products.dropna(subset=["product_id"]).select("product_id", "category")
    history = materialize(catalogue.join(product_units, "product_id", "left"))
    unit_totals = (sum_or_zero("festive"), sum_or_zero("ordinary"))
    (shop_uplift,) = history.agg(smoothed_uplift(*unit_totals, 1.0)).first()
    category_priors = history.groupBy("category").agg(
        smoothed_uplift(*unit_totals, shop_uplift).alias("prior")
    )
    return join_dimension(
        history, category_priors, "category", nulls_match=True
    ).select(
        "product_id",
        daily_rate("recent", "recent").alias("rate"),
        smoothed_uplift(zero_if_null("festive"), col("ordinary"), col("prior")).alias(
            "uplift"
        ),
    )


def festival_demand_forecast(
    sales: DataFrame, festivals: DataFrame, products: DataFrame
) -> DataFrame:
    """Forecast baseline and extra units per master product for each festival after the last sale.

    A festival's season runs from a week before its start through its end. ``uplift`` is the ratio
    of a product's daily rate in past seasons to its non-festival rate. With sparse history, product
    estimates shrink towards the category uplift, and category estimates towards the shop-wide one.
    """
    daily_sales = daily_units(sales)
    first_day, last_day = get_date_bounds(daily_sales, "sale_date")
    seasons = festivals.dropna(subset=["start_date"]).withColumns(
        {
            "opens": date_add("start_date", WINDOW[0]),
            "closes": greatest("start_date", "end_date"),
        }
    )
    calendar = materialize(
        _build_trading_calendar(daily_sales, seasons, first_day, last_day)
    )
    estimates = _estimate_rate_and_uplift(daily_sales, calendar, products)

    season_days = datediff("closes", "opens") + 1
    baseline_units = col("rate") * season_days
    return build_report_grid(
        estimates, "product_id", seasons.filter(col("start_date") > last_day)
    ).select(
        "festival_seq",
        "festival_id",
        "festival_name",
        "product_id",
        season_days.alias("season_days"),
        baseline_units.alias("normal_units"),
        "uplift",
        (baseline_units * (col("uplift") - 1)).alias("extra_units"),
    )
