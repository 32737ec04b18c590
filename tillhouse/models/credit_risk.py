"""Default risk scoring for credit entries."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    log1p,
    when,
)

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.star_schema import with_customer_type
from tillhouse.runtime.scratch import materialize

# Prior strength: a customer's or customer type's observed rate dominates above this many entries.
PRIOR_ENTRIES = 4
RIDGE_PENALTY = 1e-3
# Round fitted weights because their last digits depend on partition aggregation order.
WEIGHT_DIGITS = 6


def _smoothed_default_rate(
    unpaid_count: Column, entry_count: Column, prior: Column | float
) -> Column:
    return (unpaid_count + PRIOR_ENTRIES * prior) / (entry_count + PRIOR_ENTRIES)


def score_default_risk(
    credit: DataFrame, customers: DataFrame, cutoff: date
) -> DataFrame:
    """Predict default ``risk`` for entries on or after ``cutoff``, training on earlier entries.

    Fits a logistic regression on the credit amount and the customer's historical default rate,
    which is smoothed towards the customer type's rate when history is sparse. Training uses
    leave-one-out customer rates to match scoring, where an entry's own outcome is not included.
    """
    entries = materialize(
        credit.dropna(subset=["outstanding_amount"]).select(
            "credit_id",
            "customer_id",
            "credit_amount",
            (col("credit_date") < cutoff).alias("is_history"),
            (col("outstanding_amount") > 0).alias("unpaid"),
        )
    )
    customer_stats = entries.groupBy("customer_id").agg(
        expr("count_if(is_history) AS known"),
        expr("count_if(is_history AND unpaid) AS lapses"),
    )
    customer_stats = materialize(with_customer_type(customer_stats, customers))
    train_count, unpaid_count = customer_stats.agg(
        sum_or_zero("known"), sum_or_zero("lapses")
    ).first()
    base_rate = (unpaid_count + 1) / (train_count + 2)
    type_rates = customer_stats.groupBy("customer_type").agg(
        _smoothed_default_rate(F.sum("lapses"), F.sum("known"), base_rate).alias(
            "type_rate"
        )
    )
    customer_stats = join_dimension(
        customer_stats, type_rates, "customer_type", nulls_match=True
    )

    entries = join_dimension(entries, customer_stats, "customer_id")
    customer_rate = _smoothed_default_rate(
        expr("lapses - int(is_history AND unpaid)"),
        expr("known - int(is_history)"),
        col("type_rate"),
    )
    features = [log(customer_rate) - log1p(-customer_rate), log("credit_amount")]

    risk = lit(base_rate)
    if 0 < unpaid_count < train_count:
        training_data = entries.filter("is_history").select(
            array_to_vector(array(*features)).alias("features"),
            expr("double(unpaid) AS label"),
        )
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_PENALTY
        )
        model = regression.fit(materialize(training_data))
        weights = (
            round(float(w), WEIGHT_DIGITS)
            for w in (model.intercept, *model.coefficients)
        )
        log_odds = sum(
            term * weight for term, weight in zip([lit(1.0), *features], weights)
        )
        risk = 1 / (1 + exp(-log_odds))
    scoring_data = entries.filter("NOT is_history")
    return scoring_data.select("credit_id", "customer_id", "unpaid", risk.alias("risk"))


def score_quality(scores: DataFrame) -> DataFrame:
    """Evaluate ``score_default_risk`` output for discrimination (ROC AUC) and calibration."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(scores.selectExpr("risk", "double(unpaid) AS label"))
    has_both_classes = bool_or("unpaid") & ~bool_and("unpaid")
    return scores.agg(
        count("*").alias("entries"),
        when(has_both_classes, auc).alias("area_under_roc"),
        avg("risk").alias("mean_risk"),
        expr("avg(int(unpaid)) AS unpaid_share"),
    )
