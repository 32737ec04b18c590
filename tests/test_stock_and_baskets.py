"""Test order-dependent costing and basket mining against Python reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import combinations
from math import prod

import pytest

from tests.compare import assert_same_rows
from tillhouse.operators import baskets, costing
from tillhouse.operators.products import duplicate_products
from tillhouse.plans.books import Books

parametrize_shops = pytest.mark.parametrize("shop", ["messy_shop", "small_shop"])


def get_sorted_events(sources):
    lots = sources.purchases.dropna(subset=["quantity", "unit_cost"]).collect()
    sales = sources.sales.dropna(subset=["quantity"]).collect()
    events = [(row.purchase_date, False, row.row_seq, row) for row in lots]
    events += [(row.sale_date, True, row.row_seq, row) for row in sales]
    return [(is_sale, row) for _, is_sale, _, row in sorted(events)]


@parametrize_shops
def test_fifo_cost_matches_sequential_reference(spark, request, as_if_large, shop):
    sources = Books.landed(spark, request.getfixturevalue(shop))
    events = get_sorted_events(sources)
    lots_by_product = defaultdict(deque)
    for row in (row for is_sale, row in events if not is_sale):
        lots_by_product[row.product_id].append([row.quantity, row.unit_cost])
    expected = []
    for row in (row for is_sale, row in events if is_sale):
        remaining_qty = row.quantity
        lots_used = 0
        cost = 0
        lots = lots_by_product[row.product_id]
        while remaining_qty and lots:
            allocated_qty = min(remaining_qty, lots[0][0])
            remaining_qty = remaining_qty - allocated_qty
            lots_used = lots_used + 1
            cost = cost + allocated_qty * lots[0][1]
            lots[0][0] -= allocated_qty
            if not lots[0][0]:
                lots.popleft()
        expected.append(
            (row.sale_id, row.product_id, row.quantity, lots_used, cost, remaining_qty)
        )
    result_df = costing.fifo_cost_of_sales(sources.purchases, sources.sales)
    assert sorted(result_df.collect()) == sorted(expected)


@parametrize_shops
def test_moving_average_cost_matches_sequential_reference(
    spark, request, as_if_large, shop
):
    sources = Books.landed(spark, request.getfixturevalue(shop))
    state_by_product = defaultdict(lambda: (0, None, 0, 0))
    for is_sale, row in get_sorted_events(sources):
        stock, avg_cost, cogs, uncovered_qty = state_by_product[row.product_id]
        if is_sale:
            allocated_qty = min(stock, row.quantity)
            stock = stock - allocated_qty
            cogs = cogs + allocated_qty * (avg_cost or 0)
            uncovered_qty += row.quantity - allocated_qty
        else:
            stock_value = stock * (avg_cost or 0) + row.quantity * row.unit_cost
            stock += row.quantity
            avg_cost = stock_value / stock
        state_by_product[row.product_id] = (stock, avg_cost, cogs, uncovered_qty)
    result_df = costing.moving_average_cost(sources.purchases, sources.sales)
    expected = [
        (product, *state) for product, state in sorted(state_by_product.items())
    ]
    assert_same_rows(sorted(result_df.collect()), expected, ordered=True)


def create_sales_df(spark, transactions):
    rows = [
        (f"K{i}", "2026-01-01", item)
        for i, basket in enumerate(transactions)
        for item in basket
    ]
    return spark.createDataFrame(
        rows, "customer_id string, sale_date string, product_id string"
    )


@pytest.mark.parametrize("wide_basket", [2, 6])
def test_wide_basket_handling_preserves_all_frequent_itemsets(spark, wide_basket):
    rng = random.Random(wide_basket)
    products = [f"P{i}" for i in range(16)]
    transactions = [
        sorted(rng.sample(products, rng.choice([1, 2, 3, 5, 8, 13]))) for _ in range(30)
    ]
    support_counts = Counter(
        itemset
        for basket in transactions
        for k in range(1, 5)
        for itemset in combinations(basket, k)
    )
    expected = [
        (
            ",".join(itemset),
            len(itemset),
            count,
            count / 30 / prod(support_counts[(item,)] / 30 for item in itemset),
        )
        for itemset, count in support_counts.items()
        if count >= 5 and len(itemset) > 1
    ]
    itemsets_df = baskets.frequent_product_sets(
        create_sales_df(spark, transactions), wide_basket=wide_basket
    )
    assert_same_rows(itemsets_df.collect(), expected)


def test_wide_basket_is_not_expanded_into_all_pairs(spark, monkeypatch):
    products = [f"P{i}" for i in range(1500)]
    transactions = (
        [products] + [[product] for product in products] * 4 + [["P1", "P2"]] * 4
    )
    row_counts = []
    original_materialize = baskets.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(baskets, "materialize", spy_materialize)
    itemsets_df = baskets.frequent_product_sets(create_sales_df(spark, transactions))
    assert itemsets_df.select("product_ids", "basket_count").collect() == [("P1,P2", 5)]
    assert max(row_counts) <= sum(map(len, transactions))


def test_wide_basket_of_frequent_pairs_is_not_expanded_into_triples(spark, monkeypatch):
    products = [f"P{i}" for i in range(120)]
    transactions = [products] + list(combinations(products, 2)) * 4
    triple_counts = []
    original_combine = baskets._combine

    def spy_combine(left_df, right_df, size, *extra_join_keys):
        occurrences_df = original_combine(left_df, right_df, size, *extra_join_keys)
        if size == 2:
            triple_counts.append(occurrences_df.count())
        return occurrences_df

    monkeypatch.setattr(baskets, "_combine", spy_combine)
    itemsets_df = baskets.frequent_product_sets(create_sales_df(spark, transactions))
    assert itemsets_df.groupBy("set_size", "basket_count").count().collect() == [
        (2, 5, 7140)
    ]
    assert triple_counts == [0]


def test_fuzzy_match_requires_exact_sizes_and_allows_typos_only_in_long_rare_words(
    spark,
):
    # The product names and typos are synthetic.
    duplicate_names = ["Green Tea", "Grene Tea", "Gren Tea", "Greem Tea"]
    distinct_names = [
        *(f"Saffron Threads 1 {unit}" for unit in ("kg", "g")),
        *(f"Alkaline Battery {size}" for size in ("AAA", "AA")),
        *(f"Cotton Vest {size}" for size in ("XXXXL", "XXXL", "XXL", "XL", "L")),
        *(f"Rice {pack} kg" for pack in ("5 x 2", "2 x 5", "5 2", "52")),
        *(
            f"{brand} {food}"
            for brand in ("Sun", "Oak", "Fox")
            for food in ("Butter", "Batter")
        ),
        "Green Pea",
    ]
    rows = [(name, name) for name in duplicate_names + distinct_names]
    duplicates_df = duplicate_products(
        spark.createDataFrame(rows, "product_id string, product_name string")
    )
    assert dict(
        duplicates_df.select("product_id", "group_size").collect()
    ) == dict.fromkeys(duplicate_names, 4)


def test_detects_duplicate_products_and_distinguishes_pack_sizes(spark):
    # The product names and typos are synthetic.
    names_by_id = {
        "P01": "Hilltop Green Tea 120 g",
        "P02": " HILLTOP green tea 120g",
        "P03": "Green Tea 120 g, Hilltop",
        "P04": "Hiltop Green Tea 120 g",
        "P05": "Hilltop Green Tea 12 g",
        "P06": "Brook Oil 1.5 l",
        "P07": "Brook Oil 15 l",
        "P08": "Rice",
        "P09": "Ice",
        "P10": "चावल 5 किलो",
        "P11": "चावल, 5किलो",
        "P12": "?",
        "P13": "!",
        "P14": None,
        None: "Rice",
    }
    products_df = spark.createDataFrame(
        list(names_by_id.items()), "product_id string, product_name string"
    )
    duplicates_df = duplicate_products(products_df).select(
        "product_id", "master_product_id", "match"
    )
    assert sorted(duplicates_df.collect()) == [
        ("P01", "P01", "MASTER"),
        ("P02", "P01", "SAME_NAME"),
        ("P03", "P01", "SIMILAR_NAME"),
        ("P04", "P01", "SIMILAR_NAME"),
        ("P10", "P10", "MASTER"),
        ("P11", "P10", "SAME_NAME"),
    ]
