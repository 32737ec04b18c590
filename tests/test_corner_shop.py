"""Test the sample shop's main tables and reports against hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, day

from tillhouse.datasets import ROW_SEQ, SALES
from tillhouse.operators.cleaning import clean
from tillhouse.operators.inventory import inventory_snapshot
from tillhouse.plans.books import Books
from tillhouse.plans.catalogue import QUERIES


@pytest.fixture
def figures(spark, corner_shop):
    def run_query(name, *columns, **options):
        result_df = QUERIES[name](spark, corner_shop, **options)
        return sorted(map(tuple, result_df.select(*columns or "*").collect()))

    return run_query


def test_quality_report(figures):
    assert figures("data_quality_report") == [
        ("credit", 5, 4, 0, 1, 0, "WARN"),
        ("customers", 3, 2, 1, 0, 0, "PASS"),
        ("payments", 5, 3, 1, 1, 0, "WARN"),
        ("products", 6, 5, 1, 0, 1, "WARN"),
        ("purchases", 5, 4, 0, 1, 2, "WARN"),
        ("sales", 12, 7, 1, 4, 0, "WARN"),
        ("suppliers", 1, 1, 0, 0, 0, "PASS"),
    ]


def test_dedup_keeps_first_valid_sale_and_profit_is_null_for_missing_inputs(figures):
    assert figures(
        "fact_sales", "sale_id", "quantity", "discount_per_unit", "gross_profit"
    ) == [
        ("S1", 32, 0, 160),
        ("S2", 30, 0, 150),
        ("S3", 3, 0, 15),
        ("S4", 16, 0, 160),
        ("S5", 16, 0, 48),
        ("S6", None, 0, None),
        ("S7", 1, 0, None),
    ]


def test_purchase_amounts_are_recomputed(figures):
    amounts = figures("fact_purchases", "purchase_id", "purchase_amount")
    assert amounts == [("R1", 600), ("R2", 460), ("R3", 200), ("R4", None)]


def test_outstanding_amount_is_zero_if_overpaid_and_null_if_credit_is_null(figures):
    balances = figures("fact_credit", "credit_id", "outstanding_amount")
    assert balances == [("U1", 45), ("U2", 0), ("U3", 30), ("U4", None)]


def test_dim_date_covers_fact_date_range_and_uses_iso_weeks(figures):
    days = figures("dim_date")
    first, last = days[0], days[-1]
    assert len(days) == 18
    assert first == (
        20251231,
        date(2025, 12, 31),
        2025,
        12,
        "December",
        1,
        31,
        "Wednesday",
        False,
    )
    assert last == (
        20260117,
        date(2026, 1, 17),
        2026,
        1,
        "January",
        3,
        17,
        "Saturday",
        True,
    )


def test_inventory_snapshot_assigns_each_stock_status(figures):
    columns = (
        "product_id",
        "current_stock_estimate",
        "estimated_days_remaining",
        "stock_status",
    )
    assert figures("inventory_snapshot", *columns) == [
        ("A", 0, 0, "CRITICAL"),
        ("B", 7, 7, "LOW"),
        ("C", 24, 24, "REORDER"),
        ("D", 0, 9999, "REORDER"),
        ("E", 3, 9999, "HEALTHY"),
    ]


def test_reconciliation_tolerates_one_unit_difference_and_keeps_unmatched_dates(
    figures,
):
    assert figures("payment_reconciliation", day("date"), "difference", "status") == [
        (1, 1, "RECONCILED"),
        (7, 480, "MISMATCH"),
        (8, Decimal("1.01"), "MISMATCH"),
        (16, 158, "MISMATCH"),
        (17, -128, "MISMATCH"),
    ]


def test_festival_demand(figures):
    columns = (
        "product_id",
        "baseline_units",
        "festival_window_units",
        "demand_change_pct",
    )
    assert figures("festival_demand", *columns) == [
        ("A", 32, 33, 3.12),
        ("B", 16, 0, -100),
        ("C", 0, 0, None),
        ("D", 0, 0, None),
        ("E", 0, 0, None),
    ]


def test_revenue_reports(figures):
    top_products = figures("top_products_by_revenue", "product_id", "revenue")
    assert top_products == [("A", 975), ("B", 510), ("C", 128), ("Z", 50)]
    weekly_totals = figures("weekly_revenue_profit")
    assert weekly_totals == [
        ("2026-00", 480, 160),
        ("2026-01", 930, 310),
        ("2026-02", 253, 63),
    ]
    assert figures("kpi_summary") == [(1663, 533, 75, 4)]


def test_credit_issued_after_as_of_date_has_zero_age(figures):
    assert figures("credit_aging", as_of=date(2026, 1, 15)) == [
        ("K1", 30, 0),
        ("K2", 45, 5),
    ]


def test_estimated_days_remaining_uses_fixed_division_order(books_of):
    tables = books_of(
        products="A,Alpha,Food,1,2,20",
        purchases="R1,2026-01-01,V1,A,1377,1,",
        sales="S1,2026-01-01,A,,900,0,1,CASH\nS2,2026-09-30,A,,95,0,1,CASH",
    )
    snapshot = inventory_snapshot(
        tables.dim_product, tables.purchases, tables.sales
    ).first()
    assert snapshot.estimated_days_remaining == 382 / (995 / 273)


def test_clean_is_idempotent(spark, messy_shop):
    cleaned_df = Books.landed(spark, messy_shop).sales
    string_df = cleaned_df.withColumns(
        {name: col(name).cast("string") for name in SALES.columns}
    )
    assert (
        clean(string_df, SALES).orderBy(ROW_SEQ).collect()
        == cleaned_df.orderBy(ROW_SEQ).collect()
    )
