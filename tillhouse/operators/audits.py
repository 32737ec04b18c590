"""Audits of cleaned data: constraints, referential integrity, arrival delays, prices and sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    least,
    length,
    lit,
    struct,
    xxhash64,
)

from tillhouse.datasets import (
    CREDIT,
    CUSTOMERS,
    LOAD_DATE,
    PAYMENTS,
    PRODUCTS,
    PURCHASES,
    SALES,
    SUPPLIERS,
    Dataset,
)
from tillhouse.functions.amounts import VALUE_TYPE, safe_divide
from tillhouse.functions.calendar import month_label
from tillhouse.operators.joins import as_of_join, join_dimension, union_by_name
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.prices import nightly_prices
from tillhouse.operators.reconciliation import TOLERANCE, is_credit_sale

MAX_NAME_LENGTH = 150
PROFIT_TOLERANCE = Decimal("0.001")


def _count_violations(condition: Column) -> Column:
    """Count the rows where ``condition`` is false or null."""
    return count("*") - count_if(condition)


# Each rule is an aggregate that counts the violations in a column.
RULES: Mapping[str, Callable[[Column], Column]] = {
    "unique": lambda column: count(column) - count_distinct(column),
    "not_null": lambda column: count_if(column.isNull()),
    "max_length": lambda column: count_if(length(column) > MAX_NAME_LENGTH),
    "positive": lambda column: _count_violations(column > 0),
    "profit_identity": lambda column: _count_violations(
        F.abs(column - (col("revenue") - col("cogs"))) < PROFIT_TOLERANCE
    ),
}

# Warehouse constraints, as table -> rule -> columns.
CONSTRAINTS: Mapping[str, Mapping[str, Sequence[str]]] = {
    "dim_product": {
        "unique": ["product_id"],
        "not_null": ["product_id", "product_name", "category"],
        "max_length": ["product_name"],
    },
    "dim_customer": {
        "unique": ["customer_id"],
        "not_null": ["customer_id", "customer_name"],
        "max_length": ["customer_name"],
    },
    "dim_supplier": {
        "unique": ["supplier_id"],
        "not_null": ["supplier_id", "supplier_name"],
        "max_length": ["supplier_name"],
    },
    "fact_sales": {
        "unique": ["sale_id"],
        "not_null": ["sale_id", "sale_date", "product_id", "quantity"],
        "positive": ["quantity"],
        "profit_identity": ["gross_profit"],
    },
}

# Maps each ledger to the datasets it references by foreign key.
FOREIGN_KEYS: Mapping[Dataset, Sequence[Dataset]] = {
    SALES: [PRODUCTS, CUSTOMERS],
    PURCHASES: [PRODUCTS, SUPPLIERS],
    CREDIT: [CUSTOMERS],
    PAYMENTS: [SALES],
}


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the violations of every constraint, in one pass over each table."""

    def check_table(table_name: str) -> DataFrame:
        checks = (
            struct(
                lit(column_name).alias("column_name"),
                lit(rule).alias("rule"),
                RULES[rule](col(column_name)).alias("violations"),
            )
            for rule, column_names in CONSTRAINTS[table_name].items()
            for column_name in column_names
        )
        results = tables[table_name].agg(array(*checks).alias("checks"))
        return results.select(lit(table_name).alias("table_name"), inline("checks"))

    return union_by_name(map(check_table, CONSTRAINTS)).withColumn(
        "passed", col("violations") == 0
    )


def find_orphan_references(cleaned: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the orphaned foreign keys in each ledger, with row counts and date ranges."""

    def find_orphans(ledger: Dataset, target: Dataset) -> DataFrame:
        entries = cleaned[ledger].dropna(subset=[target.key])
        unmatched = join_dimension(
            entries, cleaned[target].select(target.key), target.key, "left_anti"
        )
        return unmatched.select(
            lit(ledger.name).alias("dataset"),
            lit(target.key).alias("column_name"),
            col(target.key).alias("missing_id"),
            col(ledger.date_column).alias("date"),
        )

    orphans = union_by_name(
        find_orphans(ledger, target)
        for ledger in FOREIGN_KEYS
        for target in FOREIGN_KEYS[ledger]
    )
    return orphans.groupBy("dataset", "column_name", "missing_id").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def arrival_delays(ledgers: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the entry count and cumulative share for each ledger and arrival delay in days.

    A negative delay means an entry is dated after its load date. Inputs must include ``load_date``.
    """
    delays = union_by_name(
        entries.select(
            lit(ledger.name).alias("dataset"),
            datediff(LOAD_DATE, ledger.date_column).alias("delay_days"),
        )
        for ledger, entries in ledgers.items()
    )
    counts = delays.groupBy("dataset", "delay_days").agg(count("*").alias("entries"))
    dataset_window = Window.partitionBy("dataset")
    running_total = F.sum("entries").over(dataset_window.orderBy("delay_days"))
    return counts.withColumn(
        "share_arrived",
        safe_divide(running_total, F.sum("entries").over(dataset_window)),
    )


def audit_prices(
    sales: DataFrame, raw_products: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return sales whose amount differs from the expected amount by more than ``tolerance``.

    The expected amount is quantity * (list price - discount), using the price as of the sale date.
    """
    price_list = nightly_prices(raw_products).selectExpr(
        "product_id", LOAD_DATE, "selling_price AS list_price"
    )
    expected = col("quantity") * (col("list_price") - col("discount_per_unit"))
    priced_sales = as_of_join(
        sales, price_list, "product_id", "sale_date", LOAD_DATE
    ).select(
        "sale_id",
        "sale_date",
        "product_id",
        "sales_amount",
        "list_price",
        expected.cast(VALUE_TYPE).alias("expected_amount"),
        (col("sales_amount") - expected).cast(VALUE_TYPE).alias("gap"),
    )
    return priced_sales.filter(F.abs("gap") > tolerance)


def draw_audit_sample(
    sales: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a random sample of sales, stratified by month and credit status, with sampling weights.

    The sales with the lowest id hashes are selected, so the sample depends only on the ids and seed.
    """
    strata = ["month", "is_credit"]
    population = sales.select(
        "sale_id",
        month_label("sale_date").alias("month"),
        is_credit_sale().alias("is_credit"),
        "sales_amount",
    )
    sample = top_n_per_group(
        population, strata, [xxhash64(lit(seed), "sale_id"), "sale_id"], per_stratum
    )
    stratum_sizes = population.groupBy(*strata).agg(count("*").alias("stratum_size"))
    size = col("stratum_size")
    return sample.join(stratum_sizes, strata).select(
        *population.columns,
        size,
        (size / least(size, lit(per_stratum))).alias("weight"),
    )
