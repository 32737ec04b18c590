"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    length,
    lit,
    month,
    regexp_replace,
    replace,
    sequence,
    substring,
    trunc,
    when,
    year,
)

from tillhouse.datasets import CUSTOMERS
from tillhouse.functions.amounts import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillhouse.functions.calendar import month_label
from tillhouse.operators.cleaning import cast_columns
from tillhouse.operators.credit import aggregate_open_credit
from tillhouse.operators.graph import link_by_shared_value
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import accumulate
from tillhouse.runtime.scratch import materialize

TOP_SCORE = 5
MIN_PHONE_DIGITS = 7


def customer_activity(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``visit_days`` and ``revenue`` for each identified customer.

    Recency is relative to the latest sale date overall, including sales with no ``customer_id``.
    """
    activity = materialize(
        sales.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_visit"),
            count_distinct("sale_date").alias("visit_days"),
            sum_or_zero("sales_amount").alias("revenue"),
        )
    )
    last_sale_date = activity.agg(F.max("last_visit")).scalar()
    return activity.dropna(subset=["customer_id"]).select(
        "customer_id",
        datediff(last_sale_date, "last_visit").alias("recency_days"),
        "visit_days",
        "revenue",
    )


def _score_thresholds(
    customers: DataFrame, metrics: dict[str, Column]
) -> dict[str, list]:
    """Return each metric's minimum value for every score above 1, or None if unreachable."""
    metric_cols = [
        metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items()
    ]
    unpivoted = customers.select(*metric_cols).unpivot([], None, "merit", "value")
    value_counts = unpivoted.groupBy("merit", "value").count()
    cumulative_counts = accumulate(
        value_counts, ["merit"], ["value"], sums={"no_better": "count"}
    )
    count_below = col("no_better") - col("count")
    customer_count = customers.count()
    thresholds = (
        F.min(when(count_below * TOP_SCORE >= step * customer_count, col("value")))
        for step in range(1, TOP_SCORE)
    )
    return dict(cumulative_counts.groupBy("merit").agg(array(*thresholds)).collect())


def rfm_scores(sales: DataFrame, credit: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value by percentile rank.

    Scores are monotonic in each metric, so four exact thresholds assign them without a join.
    """
    customers = customer_activity(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("visit_days"),
        "m_score": col("revenue"),
    }
    thresholds = _score_thresholds(customers, metrics)

    def compute_score(name: str) -> Column:
        cutoffs = [cutoff for cutoff in thresholds.get(name, []) if cutoff is not None]
        return sum(
            ((metrics[name] >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
        )

    return customers.join(
        aggregate_open_credit(credit), "customer_id", "left"
    ).withColumns(
        {"outstanding": zero_if_null("outstanding")}
        | {name: compute_score(name) for name in metrics}
    )


def _months_between(start: Column | str, end: Column | str) -> Column:
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    customer_months = (
        sales.dropna(subset=["customer_id"])
        .groupBy("customer_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn("joined", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohort_activity = materialize(
        customer_months.groupBy("joined", "month").agg(
            count("*").alias("active"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )
    cohorts = cohort_activity.filter("month = joined").select(
        "joined",
        col("active").alias("cohort_size"),
        cohort_activity.agg(F.max("month")).scalar().alias("last_month"),
    )
    month_offsets = explode(sequence(lit(0), _months_between("joined", "last_month")))
    return (
        cohorts.withColumn("months_since", month_offsets)
        .withColumn("month", add_months("joined", "months_since"))
        .join(cohort_activity, ["joined", "month"], "left")
        .select(
            month_label("joined").alias("cohort"),
            "months_since",
            "cohort_size",
            zero_if_null("active").alias("active_customers"),
            safe_divide(zero_if_null("active"), "cohort_size").alias("retention"),
            zero_if_null("revenue").alias("revenue"),
        )
    )


def _normalise_phone(phone_col: str) -> Column:
    """Strip non-digits, returning null if the number is too short or is one repeated digit."""
    digits = regexp_replace(phone_col, "[^0-9]+", "")
    is_placeholder = replace(digits, substring(digits, 1, 1)) == ""
    return when((length(digits) >= MIN_PHONE_DIGITS) & ~is_placeholder, digits)


def resolve_customer_identities(
    raw_customers: DataFrame, credit: DataFrame
) -> DataFrame:
    """Group accounts linked by shared phone numbers and sum each group's outstanding balance.

    Uses the raw customer master to match on all of an account's phone numbers, not just the first.
    """
    phones = (
        cast_columns(raw_customers, CUSTOMERS)
        .dropna(subset=["customer_id"])
        .select("customer_id", _normalise_phone("phone").alias("phone"))
    )
    linked = link_by_shared_value(phones, "customer_id", "phone")
    accounts = materialize(
        linked.join(aggregate_open_credit(credit), "customer_id", "left")
    )
    groups = accounts.groupBy("group_id").agg(
        count("*").alias("group_size"),
        sum_or_zero("outstanding").cast(MONEY_TOTAL_TYPE).alias("group_outstanding"),
    )
    return join_dimension(accounts.drop("outstanding"), groups, "group_id")
