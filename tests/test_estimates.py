"""Test that sketches and samples stay within their stated error bounds of the exact result."""

from collections import defaultdict
from statistics import mean

import pytest

from tests.compare import run_sql
from tillhouse.operators.audits import draw_audit_sample
from tillhouse.plans.books import Books
from tillhouse.plans.controls import sales_audit_sample
from tillhouse.plans.definitions import inline_dependencies
from tillhouse.plans.revenue import approx_active_customers, approx_sale_quantiles


@pytest.fixture(params=["messy_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def group_sales_values(landing_dir, key_cols, value_col):
    """Return the non-null values of a cleaned sales column, grouped by key."""
    query = f"SELECT {key_cols}, {value_col} FROM categorised_sales WHERE {value_col} IS NOT NULL"
    groups = defaultdict(list)
    for *key, value in run_sql(inline_dependencies(query), landing_dir)[1]:
        groups[tuple(key)].append(value)
    return dict(groups)


def test_audit_sample_depends_on_seed_not_row_order(spark, small_shop):
    sales_df = Books.landed(spark, small_shop).sales
    sample = set(draw_audit_sample(sales_df, 5).collect())
    assert set(draw_audit_sample(sales_df.repartition(7), 5).collect()) == sample
    assert set(draw_audit_sample(sales_df, 5, seed=1).collect()) != sample
