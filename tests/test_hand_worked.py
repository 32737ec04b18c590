"""Test report invariants and boundary conditions on synthetic rows with hand-calculated results."""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import shops
from tests.compare import assert_same_rows
from tillhouse.plans.catalogue import QUERIES

FOOD_AND_HOME_PRODUCTS = "A,Alpha,Food,4,10,5\nB,Beta,Home,1,2,0"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on input tables, which may be lists of CSV lines."""

    def run_query(name, **tables):
        csv_tables = {
            key: "\n".join(rows)
            for key, rows in tables.items()
            if isinstance(rows, list)
        }
        return QUERIES[name](
            spark, shops.write_landing_tables(tmp_path, **tables | csv_tables)
        )

    return run_query


def day(day_number):
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(day_number)


def make_sale(
    sale_id,
    day_number,
    amount,
    product="A",
    customer="K1",
    quantity=1,
    method="CASH",
    discount=0,
):
    return f"{sale_id},{day(day_number)},{product},{customer},{quantity},{discount},{amount},{method}"


def make_payment(transaction, sale_id, day_number, amount, status="SUCCESS"):
    return f"{transaction},{sale_id},{day(day_number)},{amount},{status}"


def make_purchase(
    purchase_id, day_number, quantity, product="A", supplier="V1", cost=4
):
    return f"{purchase_id},{day(day_number)},{supplier},{product},{quantity},{cost},"


def test_gap_causes_sum_to_reconciliation_difference(answer):
    causes_df = answer(
        "reconciliation_gap_causes",
        sales=[
            make_sale("unpaid", 1, 100),
            make_sale("short", 1, 50),
            make_sale("owed", 1, 7, method="CREDIT"),
        ],
        payments=[
            make_payment("T1", "short", 2, 30),
            make_payment("T2", "owed", 2, 7),
            make_payment("T3", "?", 2, 2),
        ],
    )
    assert sorted(causes_df.collect()) == [
        (day(1), 150, 100, 20, 30, 0, 0),
        (day(2), -39, 0, 0, -30, -2, -7),
    ]


def test_gap_cause_invariants_hold_on_dirty_data(spark, messy_shop):
    daily_gaps = QUERIES["reconciliation_gap_causes"](spark, messy_shop).collect()
    assert all(sum(row[2:]) == row.difference for row in daily_gaps)
    assert sum(row.timing for row in daily_gaps) == 0 and any(
        row.timing for row in daily_gaps
    )


def test_unlinked_payments_match_unpaid_sales_in_order(answer):
    matches_df = answer(
        "unlinked_payment_matching",
        sales=[
            make_sale("paid", 1, 10),
            make_sale("z first", 1, 10),
            make_sale("owed", 1, 10, method="CREDIT"),
            make_sale("a second", 1, 10),
        ],
        payments=[
            make_payment("T0", "paid", 1, 10),
            *(
                make_payment(transaction_id, "", 1, 10)
                for transaction_id in ("T0", "T3", "T2", "T3", "T1")
            ),
            make_payment("T4", "", 2, 10),
        ],
    )
    assert sorted(
        matches_df.select("transaction_id", "sale_id", "candidates").collect()
    ) == [("T1", None, 2), ("T2", "a second", 2), ("T3", "z first", 2), ("T4", None, 0)]


def test_payment_matching_uses_inclusive_tolerance_of_one(answer):
    paid_amounts = {
        "low": "9.00",
        "lower": "8.99",
        "high": "11.00",
        "higher": "11.01",
        "blank": "",
    }
    outcomes_df = answer(
        "sale_payment_matching",
        sales=[make_sale(sale_id, 1, 10) for sale_id in (*paid_amounts, "open")]
        + [
            make_sale(sale_id, 1, 10, method="CREDIT") for sale_id in ("owed", "repaid")
        ],
        payments=[
            make_payment(key, key, 1, amount)
            for key, amount in (paid_amounts | {"repaid": 1, "?": 1}).items()
        ],
    )
    assert dict(outcomes_df.select("sale_id", "outcome").collect()) == {
        "low": "MATCHED",
        "lower": "SHORT",
        "high": "MATCHED",
        "higher": "OVER",
        "blank": "UNKNOWN",
        "open": "UNPAID",
        "owed": "ON_CREDIT",
        "repaid": "CREDIT_PAID",
        "?": "NO_SALE",
    }


def test_settled_reconciliation_counts_only_successful_payments(answer):
    reconciliation_df = answer(
        "settled_payment_reconciliation",
        sales=[make_sale("retried", 1, 10), make_sale("stuck", 2, 10)],
        payments=[
            make_payment("T1", "retried", 1, 10, "FAILED"),
            make_payment("T2", "retried", 1, 9),
            make_payment("T3", "stuck", 2, "1.01", "PENDING"),
            make_payment("T4", "stuck", 2, "8.99"),
        ],
    )
    assert sorted(
        reconciliation_df.select("date", "difference", "status").collect()
    ) == [(day(1), 1, "RECONCILED"), (day(2), Decimal("1.01"), "MISMATCH")]


def test_cube_total_revenue_is_equal_across_grouping_levels(answer):
    cube_rows = answer(
        "sales_margin_cube",
        products=FOOD_AND_HOME_PRODUCTS,
        customers="K1,One,,Family",
        sales=[
            make_sale("S1", 1, 10),
            make_sale("S2", 32, 20, quantity=2),
            make_sale("S3", 32, 2, product="B", customer=""),
            make_sale("S4", 32, 5, product="?", customer="K9"),
        ],
    ).collect()
    revenue_by_level = Counter()
    for row in cube_rows:
        revenue_by_level[row.level] += row.revenue
    assert revenue_by_level == dict.fromkeys(range(8), 37)
    assert (7, None, None, None, 4, 5, 37, 6 + 12 + 1, 2) in cube_rows
    assert (5, None, "Food", None, 2, 3, 30, 18, 1) in cube_rows
    assert (0, "2026-02", None, None, 1, 1, 5, 0, 1) in cube_rows


def test_revenue_trend_fills_missing_dates_and_uses_364_day_lag(answer):
    sales = [
        make_sale("S1", 1, 70),
        make_sale("S2", 31, 7),
        make_sale("S3", 32, 14),
        make_sale("S4", 365, 28),
    ]
    trend_df = answer("revenue_trend", products=FOOD_AND_HOME_PRODUCTS, sales=sales)
    metrics_by_date = {row.date: tuple(row)[2:] for row in trend_df.collect()}
    assert len(metrics_by_date) == 365
    assert metrics_by_date[day(2)] == (0, 35, 35, 70, None)
    assert metrics_by_date[day(7)] == (0, 10, 10, 70, None)
    assert metrics_by_date[day(8)] == (0, 0, 8.75, 70, None)
    assert metrics_by_date[day(32)] == (14, 3, 0.75, 14, None)
    assert metrics_by_date[day(364)][-1] is None and metrics_by_date[day(365)] == (
        28,
        4,
        1,
        28,
        70,
    )


def test_anomaly_must_exceed_five_median_absolute_deviations(answer):
    # The median is 100 and the median absolute deviation (MAD) is 2.
    amounts = ["89.99", 98, 99, 100, 101, 102, 110]
    sales = [
        make_sale(f"S{week}", 1 + 7 * week, amount)
        for week, amount in enumerate(amounts)
    ]
    anomalies_df = answer(
        "revenue_anomaly_days",
        products=FOOD_AND_HOME_PRODUCTS,
        sales=[*sales, make_sale("lone", 2, 900)],
    )
    assert_same_rows(
        anomalies_df.collect(), [("Food", day(1), Decimal("89.99"), 100, 2, -5.005)]
    )


@pytest.mark.parametrize(
    ("amounts", "classes"),
    [([80, 15, 5], "ABC"), (["79.99", 15, "2.51", "2.50"], "AABC")],
)
def test_abc_classes_end_at_exact_cumulative_share_thresholds(answer, amounts, classes):
    sales = [
        make_sale(f"S{i}", 1, amount, product=f"P{i}")
        for i, amount in enumerate(amounts)
    ]
    ranked_rows = (
        answer("product_abc_classes", sales=sales).orderBy("position").collect()
    )
    assert "".join(row.abc_class for row in ranked_rows) == classes
    assert ranked_rows[-1].cumulative_share == 1


def test_tied_customers_get_equal_rfm_scores(answer):
    visits = [
        ("K1", 1, 5),
        ("K1", 10, 5),
        ("K2", 10, 4),
        ("K2", 10, 6),
        ("K3", 7, 1),
        ("K4", 2, 99),
    ]
    scores_df = answer(
        "customer_rfm_scores",
        sales=[
            make_sale(f"S{i}", day_number, amount, customer=customer)
            for i, (customer, day_number, amount) in enumerate(visits)
        ]
        + [make_sale("walk-in", 11, 1, customer="")],
        credit=f"U1,K3,{day(7)},,10,4",
    )
    assert sorted(scores_df.collect()) == [
        ("K1", 1, 2, 10, 0, 3, 4, 2),
        ("K2", 1, 1, 10, 0, 3, 1, 2),
        ("K3", 4, 1, 1, 6, 2, 1, 1),
        ("K4", 9, 1, 99, 0, 1, 1, 4),
    ]


def test_cohort_retention_includes_inactive_months(answer):
    visits = [("K1", 60, 4), ("K1", 31, 1), ("K2", 1, 2), ("K3", 59, 8), ("", 99, 16)]
    sales = [
        make_sale(f"S{i}", day_number, amount, customer=customer)
        for i, (customer, day_number, amount) in enumerate(visits)
    ]
    assert sorted(answer("customer_cohort_retention", sales=sales).collect()) == [
        ("2026-01", 0, 2, 2, 1, 3),
        ("2026-01", 1, 2, 0, 0, 0),
        ("2026-01", 2, 2, 1, 0.5, 4),
        ("2026-02", 0, 1, 1, 1, 8),
        ("2026-02", 1, 1, 0, 0, 0),
    ]


def test_stockout_starts_at_zero_and_lasts_until_stock_is_positive(answer):
    episodes_df = answer(
        "stockout_episodes",
        purchases=[
            make_purchase("R1", 1, 5),
            make_purchase("R2", 6, 2),
            make_purchase("R3", 8, 1),
            make_purchase("R4", 20, 1, "B"),
        ],
        sales=[
            make_sale("S1", 2, 1, quantity=5),
            make_sale("S2", 4, 1, quantity=2),
            make_sale("S3", 10, 1),
        ],
    )
    assert sorted(episodes_df.collect()) == [
        ("A", day(2), day(8), 6, -2, 7),
        ("A", day(10), None, 11, 0, 1),
    ]


def test_reorder_covers_28_days_plus_reorder_level_at_latest_supplier_cost(answer):
    suggestions_df = answer(
        "reorder_suggestions",
        products=FOOD_AND_HOME_PRODUCTS,
        purchases=[
            make_purchase("R1", 1, 5),
            make_purchase("R2", 1, 4, supplier="V2", cost=3),
            make_purchase("R3", 2, 1, supplier=""),
        ],
        sales=[
            make_sale("old", 1, 1, quantity=4),
            make_sale("S2", 2, 1, quantity="2.25"),
            make_sale("S3", 29, 1),
        ],
    )
    # 28-day demand (3.25) + reorder level (5) - stock on hand (2.75) = 5.5, rounded up to 6.
    assert suggestions_df.collect() == [("A", "REORDER", 2.75, 3.25, 6, "V2", 3, 18)]


def test_overdue_bucket_bounds_are_inclusive(answer):
    days_overdue = [-1, 0, 1, 30, 31, 60, 61, 90, 91]
    due_dates = [date(2026, 9, 30) - timedelta(days) for days in days_overdue] + [""]
    credit = [
        f"U{i},K1,{day(1)},{due_date},{2**i}," for i, due_date in enumerate(due_dates)
    ]
    buckets_df = answer(
        "credit_overdue_buckets", credit=[*credit, f"repaid,K2,{day(1)},,5,5"]
    )
    assert buckets_df.collect() == [("K1", None, None, 3, 12, 48, 192, 256, 512, 1023)]


def test_discount_regression_requires_at_least_thirty_sales(answer):
    full_price_sales = [make_sale(f"F{i}", 1, 20, quantity=2) for i in range(15)]
    half_price_sales = [
        make_sale(f"H{i}", 1, 40, quantity=8, discount=5) for i in range(15)
    ]
    small_sample_sales = [make_sale(f"B{i}", 1, 2, product="B") for i in range(29)]
    regression_df = answer(
        "discount_response",
        products=FOOD_AND_HOME_PRODUCTS,
        sales=full_price_sales + half_price_sales + small_sample_sales,
    )
    assert_same_rows(
        regression_df.collect(), [("Food", 30, 0.25, math.log(2), math.log(4) / 0.5)]
    )


def test_arrival_delays_count_deduplicated_records(answer):
    arrivals = [("S1", 5), ("S2", 5), ("S3", 8), ("S4", 4), ("S1", 30)]
    sales = tuple(
        (row_seq, day(load_day), *make_sale(sale_id, 5, 1).split(","))
        for row_seq, (sale_id, load_day) in enumerate(arrivals)
    )
    assert sorted(answer("ledger_arrival_delays", sales=sales).collect()) == [
        ("sales", -1, 1, 0.25),
        ("sales", 0, 2, 0.75),
        ("sales", 3, 1, 1),
    ]
