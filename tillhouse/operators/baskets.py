"""Frequent itemset mining. A basket is the set of products one customer bought on one day.

Itemsets grow one product at a time, as in Zaki's Eclat: two frequent itemsets are joined only when
they occur in the same basket and differ only in their last item. Baskets and products are first
assigned numeric ids, products in ascending order of support, so that a best-seller extends many
itemsets but is a prefix of few. An *occurrence* is a row with a ``basket`` id, its ``width``
(distinct product count), and ``item_1`` to ``item_k`` in ascending order.
"""

from __future__ import annotations

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
)

from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.ordering import add_monotonic_id, top_n_per_group
from tillhouse.runtime.scratch import materialize, releases_intermediates

BASKET_KEYS = ["customer_id", "sale_date"]
# Baskets with more products than this are self-joined only when needed, in salted buckets of about this size.
LARGE_BASKET_THRESHOLD = 64


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _combine(left: DataFrame, right: DataFrame, size: int, *also_on: str) -> DataFrame:
    """Join occurrences with a common prefix to produce occurrences of ``size + 1`` items."""
    *prefix, last_item, new_item = _item_columns(size + 1)
    join_keys = ["basket", "width", *prefix, *also_on]
    # Rename after the join so that Spark can reuse one shuffle for both sides of a self-join.
    joined = left.alias("shorter").join(right.alias("ending").hint("merge"), join_keys)
    item_exprs = (*prefix, f"shorter.{last_item}", f"ending.{last_item} AS {new_item}")
    extended = joined.selectExpr("basket", "width", *item_exprs)
    return extended.filter(f"{last_item} < {new_item}")


def _generate_candidates_skew_aware(
    occurrences: DataFrame, size: int, min_baskets: int, width_threshold: int
) -> DataFrame:
    """Return all occurrences of candidate itemsets of ``size + 1`` items, limiting self-join skew.

    For each itemset, up to ``min_baskets - 1`` of its largest baskets above ``width_threshold``
    are excluded from the self-join. Two itemsets whose union is frequent still match in their
    smallest shared basket, so none is missed. The excluded baskets are then probed only for the
    candidates that were found.
    """
    item_columns = _item_columns(size)
    candidate_columns = _item_columns(size + 1)
    large_basket_rows = occurrences.filter(col("width") > width_threshold)
    largest_baskets = top_n_per_group(
        large_basket_rows, item_columns, [desc("width"), "basket"], min_baskets - 1
    )
    excluded = materialize(largest_baskets.select("basket", "width", *item_columns))

    bucket_count = ceil(col("width") / width_threshold)
    remaining = join_dimension(occurrences, excluded, excluded.columns, "left_anti")
    salted = remaining.withColumn("tile", pmod(F.hash(item_columns[-1]), bucket_count))
    replicated = remaining.withColumn(
        "tile", explode(sequence(lit(0), bucket_count - 1))
    )
    joined = materialize(_combine(salted, replicated, size, "tile"))

    candidates = joined.select(*candidate_columns).distinct()
    parents = (item_columns, [*item_columns[:-1], candidate_columns[-1]])
    probes = union_by_name(
        candidates.join(
            excluded.toDF("basket", "width", *parent_columns), parent_columns
        )
        for parent_columns in parents
    )
    for parent_columns in parents:
        parent_occurrences = large_basket_rows.select("basket", *item_columns).toDF(
            "basket", *parent_columns
        )
        probes = join_dimension(
            probes, parent_occurrences, parent_occurrences.columns, "left_semi"
        )
    return union_by_name([joined, materialize(probes.distinct())])


def _mine_frequent_itemsets(
    singletons: DataFrame, min_baskets: int, max_size: int, width_threshold: int
) -> DataFrame:
    """Grow single items into frequent itemsets of size 2 to ``max_size``, with their ``basket_count``."""
    results, frequent_occurrences = [], singletons
    for size in range(1, max_size):
        if frequent_occurrences.filter(col("width") > width_threshold).isEmpty():
            occurrences = _combine(frequent_occurrences, frequent_occurrences, size)
        else:
            occurrences = _generate_candidates_skew_aware(
                frequent_occurrences, size, min_baskets, width_threshold
            )
        item_columns = _item_columns(size + 1)
        support_counts = occurrences.groupBy(*item_columns).agg(
            count("*").alias("basket_count")
        )
        frequent_itemsets = materialize(
            support_counts.filter(col("basket_count") >= min_baskets)
        )
        results.append(frequent_itemsets)
        if size + 1 < max_size:
            frequent_occurrences = materialize(
                join_dimension(
                    occurrences, frequent_itemsets, item_columns, "left_semi"
                )
            )
    return union_by_name(results)


def _decode_itemsets_with_lift(
    itemsets: DataFrame, products: DataFrame, total_baskets: int
) -> DataFrame:
    """Map numeric item ids back to product ids and compute each itemset's lift."""
    item_columns = itemsets.drop("basket_count").columns
    for item in item_columns:
        product_lookup = products.selectExpr(
            f"item_1 AS {item}", f"(product_id, support) AS of_{item}"
        )
        itemsets = join_dimension(itemsets, product_lookup, item)
    product_ids = sort_array(
        array_compact(array(*(f"of_{item}.product_id" for item in item_columns)))
    )
    support_ratios = (
        safe_divide(f"of_{item}.support", lit(total_baskets)) for item in item_columns
    )
    expected_count = prod(
        (coalesce(ratio, lit(1.0)) for ratio in support_ratios), start=total_baskets
    )
    return itemsets.select(
        array_join(product_ids, ",").alias("product_ids"),
        array_size(product_ids).alias("set_size"),
        "basket_count",
        safe_divide("basket_count", expected_count).alias("lift"),
    )


@releases_intermediates
def frequent_product_sets(
    sales: DataFrame,
    min_baskets: int = 5,
    max_size: int = 4,
    wide_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` products that occur in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of the observed basket count to the count expected under independence.
    """
    customer_sales = sales.dropna(subset=["customer_id"])
    basket_items = materialize(
        customer_sales.select(*BASKET_KEYS, "product_id").distinct()
    )
    baskets = add_monotonic_id(
        basket_items.groupBy(*BASKET_KEYS).agg(count("*").alias("width")), "basket"
    )
    support_counts = basket_items.groupBy("product_id").agg(count("*").alias("support"))
    frequent_products = support_counts.filter(col("support") >= min_baskets)
    products = add_monotonic_id(
        frequent_products.orderBy("support", "product_id"), "item_1"
    )

    singletons = join_dimension(
        join_dimension(basket_items, products, "product_id", "inner"),
        baskets,
        BASKET_KEYS,
        "inner",
    )
    singletons = materialize(
        singletons.filter("width > 1").select("basket", "width", "item_1")
    )
    return _decode_itemsets_with_lift(
        _mine_frequent_itemsets(singletons, min_baskets, max_size, wide_basket),
        products,
        baskets.count(),
    )
