"""Raw data cleaning: cast, validate and deduplicate, keeping the first valid row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from tillhouse.datasets import FESTIVALS, ROW_SEQ, Dataset
from tillhouse.functions.amounts import VALUE_TYPE, floor_at_zero, zero_if_null
from tillhouse.functions.parsing import may_be_below_one, parse_value
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import keep_first

IS_VALID = "is_valid"


@cache
def _typed_columns(dataset: Dataset) -> dict[str, Column]:
    typed = {
        name: parse_value(col(name), column_type, dataset.day_pattern)
        for name, column_type in dataset.columns.items()
    }
    return typed | {name: zero_if_null(typed[name]) for name in dataset.zero_default}


@cache
def faults(dataset: Dataset) -> dict[str, Column]:
    """Map each validated column, in schema order, to a predicate that flags invalid typed values."""
    violations = {name: col(name).isNull() for name in dataset.required}
    for name in dataset.positive:
        violations[name] = coalesce(col(name) <= 0, lit(name in dataset.required))
    return {name: violations[name] for name in dataset.columns if name in violations}


def has_critical_null(dataset: Dataset) -> Column:
    """Return whether a typed row has a null in any critical column tracked by the quality report."""
    return reduce(or_, (col(name).isNull() for name in dataset.critical), lit(False))


def _flag_validity(typed: DataFrame, dataset: Dataset) -> DataFrame:
    return typed.withColumn(
        IS_VALID, ~reduce(or_, faults(dataset).values(), lit(False))
    )


def cast_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast source columns to their declared types and apply defaults. Other columns are unchanged."""
    return raw.withColumns(_typed_columns(dataset))


def validate(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast all raw rows and add an ``is_valid`` flag. Also supports streaming DataFrames."""
    return _flag_validity(cast_columns(raw, dataset), dataset)


def validate_columns(
    raw: DataFrame, dataset: Dataset, columns: Sequence[str] = ()
) -> DataFrame:
    """Run ``validate`` and return only ``columns`` and ``is_valid``.

    Unselected optional measures only affect validity when non-positive, so most of their values
    skip parsing.
    """
    masked_measures = {
        name: when(may_be_below_one(col(name)), col(name))
        for name in dataset.positive
        if name not in (*columns, *dataset.required, *dataset.zero_default)
    }
    return validate(raw.withColumns(masked_measures), dataset).select(
        *columns, IS_VALID
    )


def clean(raw: DataFrame, dataset: Dataset, last_wins: bool = False) -> DataFrame:
    """Cast and deduplicate, keeping each key's earliest valid row, or its latest if ``last_wins``.

    Parsing and partial deduplication happen map-side, before the shuffle. Invalid rows are ranked
    last and dropped afterwards. Filtering them first would make Spark parse every value twice,
    once in the filter and once in the projection.
    """
    order = [desc(IS_VALID), desc(ROW_SEQ) if last_wins else asc(ROW_SEQ)]
    deduplicated = keep_first(validate(raw, dataset), [dataset.key], order)
    return deduplicated.filter(IS_VALID).drop(IS_VALID)


def clean_festivals(raw: DataFrame) -> DataFrame:
    """Cast the festival calendar. Duplicates are kept, so rows are keyed by position (``festival_seq``)."""
    return cast_columns(raw, FESTIVALS).select(
        col(ROW_SEQ).alias("festival_seq"), *FESTIVALS.columns
    )


def impute_from_lookup(
    df: DataFrame, column: str, dimension: DataFrame, join_key: str, lookup_column: str
) -> DataFrame:
    """Fill nulls in ``column`` from the dimension's ``lookup_column``, joining on ``join_key``."""
    fallback = dimension.select(join_key, col(lookup_column).alias("_fallback"))
    imputed = join_dimension(df, fallback, join_key).withColumn(
        column, coalesce(column, "_fallback")
    )
    return imputed.drop("_fallback")


def impute_purchase_costs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Fill missing unit costs from the product master, and recompute every purchase's amount."""
    imputed = impute_from_lookup(
        purchases, "unit_cost", products, "product_id", "cost_price"
    )
    amount = col("quantity") * col("unit_cost")
    return imputed.withColumn("purchase_amount", amount.cast(VALUE_TYPE))


def add_outstanding_amount(credit: DataFrame) -> DataFrame:
    """Add each entry's outstanding balance, floored at zero and null if the credit amount is null."""
    outstanding = floor_at_zero(col("credit_amount") - col("amount_paid"))
    return credit.withColumn("outstanding_amount", outstanding)
