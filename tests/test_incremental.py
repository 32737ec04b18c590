"""Test incremental batch loads and the tables they maintain."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tillhouse.datasets import CREDIT, SALES
from tillhouse.plans.backfill import MonthlySalesTable
from tillhouse.plans.books import Books
from tillhouse.plans.incremental import (
    CreditLedger,
    DailyReconciliation,
    PriceHistory,
    SalesLoad,
)
from tillhouse.sources import batch_tables
from tillhouse.sources.batch_tables import AppendTable, KeyedTable
from tillhouse.sources.landing import filter_by_load_date

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))


def make_sale(row_seq, load_date, sale_id, day="2026-03-01", amount="10"):
    return (row_seq, load_date, sale_id, day, "A", None, "1", "0", amount, "CASH")


def test_keyed_table_handles_upserts_deletes_and_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    batches = [
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None},
        {"d": 3},
        {"c": None},
        {"b": 5},
    ]
    expected_states = [{}]
    for batch_no, changes in enumerate(batches):
        changes_df = spark.createDataFrame(
            list(changes.items()), "key string, value int"
        )
        table.upsert(batch_no, changes_df, removed=col("value").isNull())
        table.upsert(batch_no, changes_df.limit(0))
        expected_states.append(
            {k: v for k, v in (expected_states[-1] | changes).items() if v is not None}
        )
    assert [
        dict(table.read(before=batch_no).collect()) for batch_no in range(6)
    ] == expected_states
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch_no=3",
        "batch_no=4",
    }
    with pytest.raises(ValueError, match="already at batch 4"):
        table.upsert(0, changes_df)


def test_sales_load_recovers_from_interruption_and_is_append_only(
    spark, books_of, tmp_path
):
    sources = books_of(
        sales=[
            make_sale(5, MONDAY, "kept"),
            make_sale(6, MONDAY, "corrected", amount="-1"),
            make_sale(1, TUESDAY, "kept", amount="99"),
            make_sale(7, TUESDAY, "corrected", amount="20"),
            make_sale(8, WEDNESDAY, "late", day="2025-01-01"),
        ]
    )
    interrupted_load = SalesLoad(spark, str(tmp_path))
    interrupted_load.run(sources, MONDAY)
    interrupted_load.stage(sources, interrupted_load.pending(sources, TUESDAY))
    assert interrupted_load.read().count() == 1

    restarted_load = SalesLoad(spark, str(tmp_path))
    assert restarted_load.run(sources, WEDNESDAY).after == {"sales": MONDAY}
    assert restarted_load.run(sources, TUESDAY) is None
    stored_df = restarted_load.read().select("sale_id", "sales_amount", "batch_no")
    assert sorted(stored_df.collect()) == [
        ("corrected", 20, 2),
        ("kept", 10, 1),
        ("late", 10, 2),
    ]


def test_sales_load_picks_up_late_arriving_batch(spark, books_of, tmp_path):
    sales = [
        make_sale(1, MONDAY, "S1"),
        make_sale(2, TUESDAY, "S2"),
        make_sale(3, WEDNESDAY, "S3"),
    ]
    load = SalesLoad(spark, str(tmp_path))
    load.run(books_of(sales=sales[:1]), TUESDAY)
    load.run(books_of(sales=sales), WEDNESDAY)
    assert sorted(row.sale_id for row in load.read().collect()) == ["S1", "S2", "S3"]


def test_watermarks_are_tracked_per_source(spark, books_of, tmp_path):
    sales = [make_sale(1, TUESDAY, "S1")]
    reconciliation = DailyReconciliation(spark, str(tmp_path))
    reconciliation.run(books_of(sales=sales), TUESDAY)
    reconciliation.run(
        books_of(
            sales=sales, payments=[(1, MONDAY, "T1", "S1", "2026-03-01", "10", "")]
        ),
        TUESDAY,
    )
    assert reconciliation.read().collect() == [
        (date(2026, 3, 1), 10, 10, 0, "RECONCILED")
    ]


def test_batch_key_range_is_pushed_down_to_target_scan(
    spark, books_of, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    load = SalesLoad(spark, str(tmp_path))
    load.run(books_of(sales=[make_sale(i, MONDAY, f"S{i}") for i in range(6)]), MONDAY)
    existing_ids_df = load.stored_among(
        books_of(sales=[make_sale(i, TUESDAY, f"S{i}") for i in (5, 7)]).raw(SALES)
    )
    plan = existing_ids_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sale_id,S5), LessThanOrEqual(sale_id,S7)" in plan
    assert existing_ids_df.collect() == [("S5",)]


def test_append_table_compacts_old_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "SNAPSHOT_EVERY", 3)
    table = AppendTable(spark, str(tmp_path), "id bigint", ["id"])
    for batch_no in range(5):
        table.append(batch_no, spark.range(batch_no, batch_no + 1))
    assert sorted(table.read_batches(table.batches()).collect()) == [
        (i, i) for i in range(5)
    ]
    assert table.read(before=2).count() == 2
    input_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert input_dirs == {"0", "batch_no=3", "batch_no=4"}


@pytest.mark.parametrize("nights", [(MONDAY, TUESDAY, MONDAY), (TUESDAY, MONDAY)])
def test_credit_ledger_keeps_latest_valid_record_regardless_of_batch_order(
    spark, books_of, tmp_path, nights
):
    sources = books_of(
        credit=[
            (1, MONDAY, "U1", "K1", "2026-03-01", "2026-04-01", "50", "0"),
            (2, TUESDAY, "U1", "K1", "2026-03-01", None, "50", "30"),
            (3, TUESDAY, "U1", None, "2026-03-01", None, "50", "50"),
            (9, MONDAY, "U2", "K1", "2026-03-01", None, "10", "15"),
            (4, TUESDAY, "U2", "K1", "2026-03-01", None, "10", None),
        ]
    )
    ledger = CreditLedger(spark, str(tmp_path))
    for load_date in nights:
        ledger.apply(sources.raw(CREDIT).filter(col("load_date") == load_date))
    assert ledger.pending(sources, MONDAY).after == {}
    stored_df = ledger.read().select(
        "credit_id", "due_date", "outstanding_amount", "row_seq"
    )
    assert sorted(stored_df.collect()) == [("U1", None, 20, 2), ("U2", None, 0, 9)]


def test_restatement_shows_new_removed_and_restated_days(spark, books_of, tmp_path):
    sources = books_of(
        sales=[
            make_sale(5, MONDAY, "moved", day="2026-02-01"),
            make_sale(6, MONDAY, "steady", day="2026-02-02"),
            make_sale(7, MONDAY, "repeated", day="2026-02-03"),
            make_sale(1, TUESDAY, "moved", day="2026-02-04"),
            make_sale(8, TUESDAY, "late", day="2026-02-02"),
            make_sale(9, TUESDAY, "repeated", day="2026-02-03", amount="77"),
        ]
    )
    reconciliation = DailyReconciliation(spark, str(tmp_path))
    reconciliation.run(sources, MONDAY)
    changes_df = reconciliation.restatement(reconciliation.run(sources, TUESDAY).number)
    assert sorted(
        changes_df.select(F.day("date"), "change", "sales_total").collect()
    ) == [(1, "REMOVED", None), (2, "RESTATED", 20), (4, "NEW", 10)]


def test_load_date_filter_is_pushed_down_to_scan(spark, small_shop):
    batch_df = filter_by_load_date(
        Books.landed(spark, small_shop).raw(CREDIT), MONDAY, TUESDAY
    )
    assert (
        "GreaterThan(load_date"
        in batch_df._jdf.queryExecution().executedPlan().toString()
    )


def test_backfill_overwrites_only_open_month_partitions(spark, books_of, tmp_path):
    initial_sales = [
        make_sale(5, MONDAY, "january", "2026-01-10"),
        make_sale(6, MONDAY, "moved", "2026-03-01"),
    ]
    late_sales = [
        make_sale(1, TUESDAY, "moved", "2026-02-10"),
        make_sale(7, TUESDAY, "too late", "2026-01-11"),
    ]
    table = MonthlySalesTable(spark, str(tmp_path))
    table.create(books_of(sales=initial_sales).fact_sales)

    def get_closed_partition_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(table.path).glob("month=2026-01/*")
        }

    initial_mtimes = get_closed_partition_mtimes()
    all_sales_df = books_of(sales=initial_sales + late_sales).fact_sales
    for _ in range(2):
        table.backfill(all_sales_df, "2026-02")
        comparison_df = table.compare_with(all_sales_df).select(
            "month", "sale_count", "pending_sales"
        )
        assert sorted(comparison_df.collect()) == [("2026-01", 1, 1), ("2026-02", 1, 0)]
    assert initial_mtimes and get_closed_partition_mtimes() == initial_mtimes
