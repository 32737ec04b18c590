"""Test physical plan properties that let jobs scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import keep_first
from tillhouse.plans.catalogue import QUERIES


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_is_optimized_when_downstream_stages_reuse_join_key(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    raw_dim_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS version")
    dim_df = keep_first(raw_dim_df, ["key"], ["version"])
    joined_df = join_dimension(
        join_dimension(skewed_df, dim_df, "key"), dim_df.toDF("key", "again"), "key"
    )
    totals_df = joined_df.groupBy("key").agg(
        F.sum(expr("id + version + again")).alias("total")
    )
    assert get_final_plan(totals_df.dropna()).count("skew=true") == 2


def test_partial_deduplication_runs_before_single_shuffle(spark, small_shop):
    plan = get_final_plan(QUERIES["clean_sales"](spark, small_shop))
    assert plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .*Partial", plan.partition("Exchange")[2])


def test_values_are_parsed_once_and_unused_columns_are_pruned(
    spark, small_shop, as_if_large, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(QUERIES["daily_revenue"](spark, small_shop))
    assert len([line for line in plan.splitlines() if "RLIKE" in line]) == 1
    assert "customer_id" not in plan and "payment_method" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "top_products_by_revenue",
        "inventory_risk",
        "credit_aging",
        "festival_leaderboard",
    ],
)
def test_top_n_queries_avoid_global_sort(spark, small_shop, name):
    plan = get_final_plan(QUERIES[name](spark, small_shop))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "fact_sales",
        "inventory_snapshot",
        "festival_demand",
        "kpi_summary",
        "margin_at_latest_cost",
    ],
)
def test_queries_use_equi_joins_without_broadcast(spark, small_shop, as_if_large, name):
    plan = get_final_plan(QUERIES[name](spark, small_shop))
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)
