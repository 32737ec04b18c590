"""Test that larger tables produce more tasks, not larger ones, using scaled-down size limits."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit, spark_partition_id

from tests import shops
from tillhouse.datasets import SALES
from tillhouse.operators import audits
from tillhouse.operators.ordering import accumulate, accumulate_skew_aware
from tillhouse.plans.books import Books
from tillhouse.plans.controls import warehouse_constraint_checks
from tillhouse.plans.refresh import WAREHOUSE_TABLES, build_warehouse
from tillhouse.runtime import session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sales import SalesIngest

SALE_COUNT = 20_000


@pytest.fixture(autouse=True)
def scaled_down(monkeypatch, configure):
    size_overrides = {
        name: "24k" for name in session.SMALL_TASKS if name.endswith("InBytes")
    }
    monkeypatch.setattr(session, "SMALL_TASKS", session.SMALL_TASKS | size_overrides)
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 500)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def make_skewed_sales():
    """Generate raw sales rows, half of which share one product ID."""
    day = date(2026, 3, 1)
    return [
        (
            n,
            day,
            f"S{n}",
            str(day),
            f"P{n}" if n % 2 else "A",
            None,
            "1",
            "",
            "2",
            "CASH",
        )
        for n in range(1, SALE_COUNT + 1)
    ]


def max_group_size(df, key):
    return df.groupBy(key).count().agg(F.max("count")).first()[0]


def test_refresh_distributes_skewed_sales_across_tasks(spark, books_of, tmp_path):
    source_tables = books_of(sales=make_skewed_sales(), products="A,Alpha,Food,1,2,5")
    other_tables = set(WAREHOUSE_TABLES) - {"fact_sales"}
    fact_df = build_warehouse(
        source_tables, Warehouse(spark, str(tmp_path)), other_tables
    )["fact_sales"]
    assert fact_df.agg(count("*"), F.sum("cogs")).first() == (
        SALE_COUNT,
        SALE_COUNT / 2,
    )
    assert max_group_size(fact_df, input_file_name()) < SALE_COUNT / 4
    assert not any(spark.conf.get(name, None) for name in session.SMALL_TASKS)


def test_running_totals_use_more_partitions_than_session_default(spark):
    df = spark.range(SALE_COUNT).selectExpr(
        "id", "if(id % 10 = 0, 0, id % 2000) AS key"
    )

    def add_row_numbers(subset_df, accumulate_fn):
        numbered_df = accumulate_fn(subset_df, ["key"], ["id"], sums={"place": lit(1)})
        is_sliced = lit(accumulate_fn is accumulate)
        return numbered_df.withColumns(
            {"task": spark_partition_id(), "is_sliced": is_sliced}
        )

    result_df = accumulate_skew_aware(df, ["key"], add_row_numbers)
    hot_key_rows = sorted(result_df.filter("is_sliced").select("id", "place").collect())
    assert hot_key_rows == [(10 * n, n + 1) for n in range(SALE_COUNT // 10)]
    assert max_group_size(result_df.filter("NOT is_sliced"), "task") < 1000


def test_constraints_are_checked_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(audits.RULES, "positive", lambda _: F.max("task") + 1)
    get_fact_sales = Books.fact_sales.fget
    with_partition_id = property(
        lambda self: get_fact_sales(self).withColumn("task", spark_partition_id())
    )
    monkeypatch.setattr(Books, "fact_sales", with_partition_id)
    source_dir = shops.write_landing_tables(
        tmp_path, sales=make_skewed_sales(), products="A,Alpha,Food,1,2,5"
    )
    checks_df = warehouse_constraint_checks(spark, source_dir).filter(
        "table_name = 'fact_sales'"
    )
    counts = {row.rule: row.violations for row in checks_df.collect()}
    assert counts["unique"] == 0 and counts["profit_identity"] == SALE_COUNT / 2
    task_count = counts["positive"]
    assert task_count > session.shuffle_partitions(spark)


def test_stream_distributes_skewed_sales_across_tasks(spark, books_of, tmp_path):
    inbox = tmp_path / "inbox"
    sales = make_skewed_sales()
    for part in range(5):
        shops.write_raw(
            inbox / "sales" / "delivery" / f"{part}.parquet", SALES, sales[part::5]
        )
    products_df = books_of(products="A,Alpha,Food,1,2,5").dim_product
    job = SalesIngest(spark, str(inbox), str(tmp_path / "target"), products_df)
    job.drain()
    assert job.result().agg(count("*"), F.sum("cogs")).first() == (
        SALE_COUNT,
        SALE_COUNT / 2,
    )
    assert max_group_size(job.result(), input_file_name()) < SALE_COUNT / 3
