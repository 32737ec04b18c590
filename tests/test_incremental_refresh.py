"""Test incremental refresh of the whole warehouse from newly loaded rows."""

from datetime import date

import pytest
from tests.test_incremental import MONDAY, TUESDAY, WEDNESDAY, make_sale
from tests.test_warehouse import FlakyWriter
from tillhouse.plans.incremental_refresh import refresh_incrementally
from tillhouse.sources.warehouse import Warehouse


def test_refresh_is_atomic_and_rewrites_only_affected_months(spark, books_of, tmp_path):
    unaffected_sale = (
        1,
        MONDAY,
        "december",
        "2025-12-01",
        "B",
        None,
        "1",
        "0",
        "10",
        "CASH",
    )
    initial_sources = books_of(
        sales=[
            unaffected_sale,
            make_sale(5, MONDAY, "january", "2026-01-05"),
            make_sale(9, MONDAY, "moved"),
        ],
        purchases=[(1, MONDAY, "R1", "2026-01-01", "V1", "A", "3", None, None)],
    )
    late_sources = books_of(
        sales=[make_sale(2, TUESDAY, "moved", "2026-02-01")],
        products=[(1, WEDNESDAY, "A", "Alpha", "Food", "4", "10", "0")],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    refresh_incrementally(initial_sources, warehouse)
    december_files = warehouse.table("fact_sales", months=[202512]).inputFiles()

    def collect_sales():
        return sorted(warehouse.sql("SELECT date_id, cogs FROM fact_sales").collect())

    with pytest.raises(OSError, match="unplugged"):
        refresh_incrementally(
            late_sources, FlakyWriter(spark, str(tmp_path), "fact_purchases", times=1)
        )
    assert collect_sales() == [(20251201, None), (20260105, None), (20260301, None)]

    refresh_incrementally(late_sources, warehouse)
    assert not refresh_incrementally(initial_sources, warehouse)
    assert collect_sales() == [(20251201, None), (20260105, 4), (20260201, 4)]
    assert warehouse.table("fact_purchases").first().purchase_amount == 12
    assert warehouse.table("inventory_snapshot").first().current_stock_estimate == 1
    assert warehouse.table("dim_date").count() == 31 + 31 + 1
    assert warehouse.table("fact_sales", months=[202512]).inputFiles() == december_files
