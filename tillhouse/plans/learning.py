"""Machine learning and forecasting queries over the source tables.

Queries evaluated on held-out data write their result to ``target`` (scratch space by default),
alongside a one-row CSV report of evaluation metrics. The metrics are also logged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import PRODUCTS
from tillhouse.models import (
    categories,
    credit_risk,
    demand,
    festival_outlook,
    recommendations,
    segments,
)
from tillhouse.plans.books import Books
from tillhouse.runtime.scratch import create_scratch_folder, write_table
from tillhouse.sources.reports import export_report

logger = logging.getLogger(__name__)


def _publish(
    name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    target: str | None,
) -> DataFrame:
    target = target or create_scratch_folder(predictions_df.sparkSession, "model")
    stored_df = write_table(predictions_df, target, name)
    metrics_df = export_report(evaluate(stored_df), target, f"{name}_quality")
    logger.info("%s on held-out data: %s", name, metrics_df.first().asDict())
    return stored_df


def intermittent_demand_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each product's current daily demand, weighting recent sales more heavily."""
    return demand.intermittent_demand_rate(Books.landed(spark, source_dir).sales)


def discount_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the demand uplift from discounts for each product category."""
    source_tables = Books.landed(spark, source_dir)
    return demand.discount_response(source_tables.sales, source_tables.dim_product)


def demand_forecast(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Forecast four weeks of unit sales per product, backtested on the latest four weeks."""
    source_tables = Books.landed(spark, source_dir)
    forecasts_df = demand.demand_forecast(
        source_tables.sales, source_tables.dim_product
    )
    return _publish("demand_forecast", forecasts_df, demand.forecast_errors, target)


def festival_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each product's demand uplift for festivals after the last sale date."""
    source_tables = Books.landed(spark, source_dir)
    return festival_outlook.festival_demand_forecast(
        source_tables.sales, source_tables.festivals, source_tables.dim_product
    )


def credit_default_scores(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = date(2026, 4, 1),
    target: str | None = None,
) -> DataFrame:
    """Score the default risk of each credit entry dated on or after ``cutoff``."""
    source_tables = Books.landed(spark, source_dir)
    scores_df = credit_risk.score_default_risk(
        source_tables.credit, source_tables.dim_customer, cutoff
    )
    return _publish(
        "credit_default_scores", scores_df, credit_risk.score_quality, target
    )


def customer_segments(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Books.landed(spark, source_dir).sales, count)


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = date(2026, 7, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend products each customer has not yet bought, based on sales before ``cutoff``."""
    training_df = Books.landed(spark, source_dir).sales.filter(
        col("sale_date") < cutoff
    )
    return recommendations.recommend(training_df, count)


def product_category_fill(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Impute missing product categories by predicting them from product names."""
    imputed_df = categories.fill_categories(
        Books.landed(spark, source_dir).cleaned(PRODUCTS)
    )
    return _publish(
        "product_category_fill", imputed_df, categories.fill_accuracy, target
    )
