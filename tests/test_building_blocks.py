"""Test the generic operators against naive, non-scalable reference implementations."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, row_number

from tests.compare import assert_same_rows
from tillhouse.operators import graph
from tillhouse.operators.joins import as_of_join, join_dimension
from tillhouse.operators.ordering import accumulate, accumulate_skew_aware
from tillhouse.runtime.scratch import CHECKPOINT_SETTING, materialize
from tillhouse.runtime.session import run_concurrently


@pytest.mark.parametrize("keys", [["key"], []])
def test_accumulate_matches_window_aggregation(spark, as_if_large, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None]),
            position,
            rng.choice([None, -5, 1, position]),
        )
        for position in range(400)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    window = Window.partitionBy(*keys).orderBy(desc("place"))
    expected_df = df.select(
        "*", coalesce(F.sum("value").over(window), lit(0)), F.max("value").over(window)
    )
    result_df = accumulate(
        df, keys, [desc("place")], {"sum": "value"}, {"max": "value"}
    )
    assert result_df.columns == [*df.columns, "sum", "max"]
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_skew_aware_accumulate_splits_only_hot_keys(spark, as_if_large):
    df = spark.range(300).selectExpr("id", "if(id % 3 = 0, NULL, id % 20) AS key")
    split_keys = []

    def add_row_number(subset_df, accumulate_fn):
        if accumulate_fn is accumulate:
            split_keys.extend(
                row.key for row in subset_df.select("key").distinct().collect()
            )
        return accumulate_fn(subset_df, ["key"], ["id"], sums={"place": lit(1)})

    expected_df = df.select(
        "*", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        accumulate_skew_aware(df, ["key"], add_row_number).collect(),
        expected_df.collect(),
    )
    assert split_keys == [None]


def test_join_dimension_preserves_column_order_and_null_safe_join_is_opt_in(spark):
    fact_df = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "x")], "n int, key string"
    )
    dim_df = spark.createDataFrame(
        [("a", "A"), (None, "nobody")], "key string, name string"
    )
    assert sorted(join_dimension(fact_df, dim_df, "key").collect()) == [
        (1, "a", "A"),
        (2, None, None),
        (3, "x", None),
    ]
    assert sorted(
        join_dimension(fact_df, dim_df, "key", "inner", nulls_match=True).collect()
    ) == [(1, "a", "A"), (2, None, "nobody")]


def test_as_of_join_uses_latest_version_even_if_value_is_null(spark):
    dates = [date(2026, 1, 1) + timedelta(offset) for offset in range(6)]
    events_df = spark.createDataFrame(
        [("a", d) for d in [*dates, dates[1]]], "key string, day date"
    )
    versions_df = spark.createDataFrame(
        [
            ("a", dates[1], 10),
            ("a", dates[3], None),
            ("a", dates[5], 30),
            ("b", dates[0], 99),
        ],
        "key string, since date, price int",
    )
    actual = (
        as_of_join(events_df, versions_df, "key", "day", "since")
        .orderBy("day")
        .collect()
    )
    assert [row.price for row in actual] == [None, 10, 10, 10, None, None, 30]


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    nodes = list(range(1, 501))
    random.Random(2).shuffle(nodes)
    chain = [
        (node, link)
        for position, node in enumerate(nodes)
        for link in (position, position + 1)
    ]
    clique = [(node, -1) for node in range(1000, 1300)]
    df = spark.createDataFrame(
        [*chain, *clique, (7000, None), (7001, None)], "who int, link int"
    )

    iterations = []
    large_star = graph._large_star
    monkeypatch.setattr(
        graph, "_large_star", lambda edges: iterations.append(1) or large_star(edges)
    )
    component_sizes_df = (
        graph.link_by_shared_value(df, "who", "link").groupBy("group_id").count()
    )
    assert dict(component_sizes_df.collect()) == {1: 500, 1000: 300, 7000: 1, 7001: 1}
    assert len(iterations) <= 10


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(9).count())]
        )
    assert results == [9]
