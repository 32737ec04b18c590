"""Test model quality on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests import shops
from tests.compare import assert_matches_sql, run_sql
from tests.settings import large_table_paths
from tillhouse.datasets import PRODUCTS
from tillhouse.models import recommendations
from tillhouse.models.categories import fill_categories
from tillhouse.models.credit_risk import score_default_risk
from tillhouse.models.demand import demand_forecast, intermittent_demand_rate
from tillhouse.models.festival_outlook import festival_demand_forecast
from tillhouse.models.segments import customer_segments
from tillhouse.plans import learning
from tillhouse.plans.books import Books
from tillhouse.plans.definitions import get_sql_definition, inline_dependencies

APRIL = date(2026, 4, 1)


def read_report_metrics(output_dir, model_name):
    (report,) = shops.read_report(Path(output_dir, f"{model_name}_quality.csv"))
    return {column: float(value) for column, value in report.items()}


def test_rate_and_forecast_match_constant_demand(books_of):
    days = (date(2025, 1, 1) + timedelta(offset) for offset in range(28 * 5))
    sources = books_of(sales="\n".join(f"S{day},{day},A,,3,0,9,CASH" for day in days))
    assert intermittent_demand_rate(sources.sales).first().daily_rate == pytest.approx(
        3
    )
    forecast = demand_forecast(sources.sales, sources.dim_product).first()
    assert forecast.forecast_units == pytest.approx(84, rel=1e-4)


def test_forecast_outperforms_naive_baseline(spark, medium_shop, tmp_path):
    rows = learning.demand_forecast(spark, medium_shop, str(tmp_path)).collect()
    model_error = sum(abs(row.forecast_units - float(row.actual_units)) for row in rows)
    baseline_error = float(
        sum(abs(row.previous_units - row.actual_units) for row in rows)
    )
    assert model_error <= 0.9 * baseline_error
    assert read_report_metrics(tmp_path, "demand_forecast") == pytest.approx(
        {
            "products": len(rows),
            "model_error": model_error,
            "previous_period_error": baseline_error,
        }
    )


def test_forecast_has_no_target_leakage(spark, messy_shop):
    sources = Books.landed(spark, messy_shop)
    forecast_df = demand_forecast(sources.sales, sources.dim_product)
    period_units_df = forecast_df.drop("forecast_units")
    assert_matches_sql(
        period_units_df, get_sql_definition("latest_period_units"), messy_shop
    )

    test_start = sources.sales.agg(F.max("sale_date")).first()[0] - timedelta(27)
    perturbed_quantity = when(col("sale_date") >= test_start, 5).otherwise(
        col("quantity")
    )
    perturbed_forecast_df = demand_forecast(
        sources.sales.withColumn("quantity", perturbed_quantity), sources.dim_product
    )
    forecast_by_product = dict(
        forecast_df.select("product_id", "forecast_units").collect()
    )
    assert (
        dict(perturbed_forecast_df.select("product_id", "forecast_units").collect())
        == forecast_by_product
    )
    assert all(0 <= units < float("inf") for units in forecast_by_product.values())


def test_festival_forecast_learns_product_uplift(books_of):
    def get_lamp_units(day):
        return 90 if date(2026, 3, 13) <= day <= date(2026, 3, 21) else 30

    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(150)]
    sources = books_of(
        products="LAMP,Lamp,Decor,1,2,0\nSOAP,Soap,Bath,1,2,0\nNEW,Garland,Decor,1,2,0",
        sales="\n".join(
            f"L{d},{d},LAMP,,{get_lamp_units(d)},0,1,\nS{d},{d},SOAP,,30,0,1,"
            for d in days
        ),
        festivals="G1,Past,2026-03-20,2026-03-21\nG2,Next,2026-07-01,\nG3,Undated,,",
    )
    forecast_df = festival_demand_forecast(
        sources.sales, sources.festivals, sources.dim_product
    )
    lamp, new_product, soap = forecast_df.orderBy("product_id").collect()
    assert (lamp.festival_id, lamp.season_days, lamp.normal_units) == ("G2", 8, 240)
    assert lamp.extra_units == pytest.approx(480, rel=0.15)
    assert abs(soap.extra_units) < 0.2 * soap.normal_units
    assert new_product.extra_units == 0 and new_product.uplift > 2


def test_festival_forecast_outperforms_baseline_on_held_out_festival(
    spark, medium_shop
):
    sources = Books.landed(spark, medium_shop)
    train_df = sources.sales.filter("sale_date < DATE '2026-08-01'")
    forecast_df = festival_demand_forecast(
        train_df, sources.festivals, sources.dim_product
    )
    festival = (
        sources.festivals.filter("start_date >= '2026-08-08'")
        .orderBy("start_date")
        .first()
    )
    in_season = col("sale_date").between(
        festival.start_date - timedelta(7), festival.end_date
    )
    actual_df = (
        sources.sales.filter(in_season)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    errors_df = (
        forecast_df.filter(col("festival_seq") == festival.festival_seq)
        .join(actual_df, "product_id", "left")
        .selectExpr("coalesce(sold, 0) - normal_units AS miss", "extra_units")
        .selectExpr("sum(pow(miss - extra_units, 2))", "sum(pow(miss, 2))")
    )
    model_sse, baseline_sse = errors_df.first()
    assert model_sse < 0.9 * baseline_sse


def test_credit_scores_meet_auc_and_calibration_thresholds(
    spark, medium_shop, tmp_path
):
    rows = learning.credit_default_scores(
        spark, medium_shop, target=str(tmp_path)
    ).collect()
    scores = np.array([row.risk for row in rows])
    is_unpaid = np.array([row.unpaid for row in rows])
    auc = (np.sign(scores[is_unpaid][:, None] - scores[~is_unpaid]).mean() + 1) / 2
    assert auc >= 0.65 and abs(scores.mean() - is_unpaid.mean()) <= 0.08
    assert read_report_metrics(tmp_path, "credit_default_scores")[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_credit_scores_have_no_target_leakage(spark, messy_shop):
    sources = Books.landed(spark, messy_shop)
    balance = col("outstanding_amount")
    perturbed_balance = when(col("credit_date") >= APRIL, balance * 0).otherwise(
        balance
    )
    scores, perturbed_scores = (
        dict(
            score_default_risk(credit_df, sources.dim_customer, APRIL)
            .select("credit_id", "risk")
            .collect()
        )
        for credit_df in (
            sources.credit,
            sources.credit.withColumn("outstanding_amount", perturbed_balance),
        )
    )
    assert (
        scores
        and scores == perturbed_scores
        and all(0 <= risk <= 1 for risk in scores.values())
    )


@pytest.mark.parametrize("paid", [(), ("10", "10"), ("0", "10")])
def test_credit_scores_handle_degenerate_training_data(books_of, paid):
    history = [f"U{i},K1,2026-01-01,,10,{amount}" for i, amount in enumerate(paid)]
    sources = books_of(credit="\n".join([*history, "U9,K2,2026-05-01,,10,0"]))
    assert (
        0
        < score_default_risk(sources.credit, sources.dim_customer, APRIL).first().risk
        < 1
    )


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_shop):
    segments_df = learning.customer_segments(spark, medium_shop)
    assert_matches_sql(
        segments_df.drop("segment"),
        get_sql_definition("customer_activity"),
        medium_shop,
    )
    values = np.array([row[1:] for row in segments_df.collect()], dtype=float)
    labels, features = values[:, 3].astype(int) - 1, np.log1p(values[:, :3])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert np.all(
        np.diff([values[labels == label, 2].mean() for label in range(5)]) > 0
    )


def test_segments_do_not_depend_on_partitioning(spark, small_shop):
    sales_df = Books.landed(spark, small_shop).sales
    expected = set(customer_segments(sales_df).collect())
    with large_table_paths(spark):
        assert set(customer_segments(sales_df.repartition(3)).collect()) == expected


def test_identical_customers_share_one_segment(books_of):
    sources = books_of(
        sales="\n".join(f"S{i},2026-01-01,A,K{i},1,0,,CASH" for i in range(7))
    )
    assert [row.segment for row in customer_segments(sources.sales).collect()] == [
        1
    ] * 7


def purchases_by_customer(shop, date_condition):
    query = f"SELECT customer_id, product_id FROM clean_sales WHERE sale_date {date_condition}"
    products_by_customer = defaultdict(set)
    for customer, product in run_sql(inline_dependencies(query), shop)[1]:
        products_by_customer[customer].add(product)
    products_by_customer.pop(None, None)
    return products_by_customer


def get_validated_lists(spark, shop):
    history = purchases_by_customer(shop, "< '2026-07-01'")
    catalogue = set().union(*history.values())
    recs_by_customer = defaultdict(list)
    rows = learning.product_recommendations(spark, shop).collect()
    for customer, position, product in sorted(rows):
        recs_by_customer[customer].append(product)
        assert position == len(recs_by_customer[customer])
    assert recs_by_customer.keys() <= history.keys()
    for customer, purchased in history.items():
        eligible = catalogue - purchased
        recommended = recs_by_customer[customer]
        assert (
            len(eligible & set(recommended))
            == len(recommended)
            == min(10, len(eligible))
        )
    return history, recs_by_customer


def test_recommendations_outperform_popularity_baseline(spark, medium_shop):
    history, recs_by_customer = get_validated_lists(spark, medium_shop)
    holdout = purchases_by_customer(medium_shop, ">= '2026-07-01'")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    model_hits = sum(
        len(holdout[customer] & set(recs_by_customer[customer])) for customer in history
    )
    baseline_hits = sum(
        len(
            holdout[customer]
            & set([p for p in popular_products if p not in purchased][:10])
        )
        for customer, purchased in history.items()
    )
    assert model_hits >= 1.1 * baseline_hits


def test_recommends_all_eligible_products_when_fewer_than_ten_remain(
    spark, messy_shop, as_if_large, monkeypatch
):
    monkeypatch.setattr(recommendations, "RANKS_PER_PAGE", 4)
    history, recs_by_customer = get_validated_lists(spark, messy_shop)
    assert min(len(recs_by_customer[customer]) for customer in history) < 10


def test_categories_are_predicted_from_product_names(spark, medium_shop, tmp_path):
    rows = learning.product_category_fill(spark, medium_shop, str(tmp_path)).collect()
    is_correct = [
        row.category == row.predicted_category for row in rows if row.category
    ]
    assert np.mean(is_correct) >= 0.8 and all(row.predicted_category for row in rows)
    assert read_report_metrics(tmp_path, "product_category_fill")[
        "accuracy"
    ] == pytest.approx(np.mean(is_correct))


def test_held_out_categories_are_excluded_from_training(books_of):
    products = """
        A,Value Lentils,Pulses,,,
        B,Red Lentils,Pulses,,,
        C,Value Soap,Bath,,,
        D,"  VALUE SOAP ",,,,
        E,Lantern,Decor,,,
        F,Lantern,,,,
    """
    assert sorted(
        fill_categories(books_of(products=products).cleaned(PRODUCTS)).collect()
    ) == [("D", None, "Bath"), ("E", "Decor", "Pulses"), ("F", None, "Pulses")]
    untrained_predictions_df = fill_categories(
        books_of(products="A,Lentils,,,,").cleaned(PRODUCTS)
    )
    assert untrained_predictions_df.collect() == [("A", None, None)]
