"""Product recommendations based on customer clusters.

Customers are clustered by label propagation over the bipartite customer-product graph; the
``circle`` column holds the cluster label. Each customer is recommended the most popular products
in their cluster that they have not bought. Every step is a join or aggregation on observed
customer-product pairs, so cost scales with those pairs rather than the full cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    xxhash64,
)

from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.ordering import accumulate, keep_first, top_n_per_group
from tillhouse.runtime.scratch import materialize

CLUSTERING_ITERATIONS = 2
RANKS_PER_PAGE = 1000
# Scale votes to integers so that ties do not depend on summation order.
VOTE_SCALE = 100_000


def _reassign_clusters(
    interactions: DataFrame, assignments: DataFrame, total_purchases: int
) -> DataFrame:
    """Label products with their highest-affinity cluster, then reassign customers by weighted vote."""
    clustered = join_dimension(interactions, assignments, "customer_id")
    cluster_products = materialize(
        clustered.groupBy("circle", "product_id", "product_purchases").agg(
            F.sum("purchases").alias("purchases")
        )
    )
    cluster_totals = cluster_products.groupBy("circle").agg(
        F.sum("purchases").alias("size")
    )
    affinity = safe_divide("purchases", "product_purchases") - safe_divide(
        "size", lit(total_purchases)
    )
    affinities = join_dimension(cluster_products, cluster_totals, "circle").select(
        "product_id", "circle", floor(affinity * VOTE_SCALE).alias("favour")
    )
    product_labels = keep_first(affinities, ["product_id"], [desc("favour"), "circle"])
    votes = (
        join_dimension(interactions, product_labels, "product_id")
        .groupBy("customer_id", "circle")
        .agg(expr("sum(purchases * favour) AS votes"))
    )
    return keep_first(votes, ["customer_id"], [desc("votes"), "circle"]).drop("votes")


def _cluster_customers(interactions: DataFrame) -> DataFrame:
    """Assign each customer to a cluster, seeding labels from their highest TF-IDF product."""
    customer_count, total_purchases = interactions.agg(
        count_distinct("customer_id"), sum_or_zero("purchases")
    ).first()
    tf_idf = col("purchases") * log(safe_divide(lit(customer_count), "buyers"))
    seed_products = keep_first(
        interactions, ["customer_id"], [tf_idf.desc(), "product_id"]
    )
    assignments = seed_products.select(
        "customer_id", xxhash64("product_id").alias("circle")
    )
    for _ in range(CLUSTERING_ITERATIONS):
        assignments = _reassign_clusters(interactions, assignments, total_purchases)
    return materialize(assignments)


def recommend(sales: DataFrame, count: int = 10) -> DataFrame:
    """Recommend up to ``count`` unpurchased products for each identified customer in ``sales``.

    Products are ranked by buyer count within the customer's cluster, then by overall buyer count.
    For a customer who has bought n products, only the top n + ``count`` ranks need to be checked.
    The global ranking is used as a fallback when the cluster's ranking is too short.
    """
    purchased = sales.dropna(subset=["customer_id"]).groupBy(
        "customer_id", "product_id"
    )
    purchased = materialize(purchased.agg(F.count("*").alias("purchases")))
    popularity = purchased.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.sum("purchases").alias("product_purchases")
    )
    interactions = materialize(join_dimension(purchased, popularity, "product_id"))
    clustered = join_dimension(
        interactions, _cluster_customers(interactions), "customer_id"
    )

    # Compute the global ranking as an extra cluster with a null label.
    cluster_popularity = clustered.groupBy("circle", "product_id", "buyers").agg(
        F.count("*").alias("fans")
    )
    rankings = accumulate(
        union_by_name([cluster_popularity, popularity.select("product_id", "buyers")]),
        keys=["circle"],
        order=[desc("fans"), desc("buyers"), "product_id"],
        sums={"rank": lit(1)},
    ).select("circle", "rank", "product_id")

    ranking_lengths = rankings.groupBy("circle").agg(F.count("*").alias("length"))
    search_depths = clustered.groupBy("customer_id", "circle").agg(
        (F.count("*") + count).alias("depth")
    )
    clusters_to_search = expr("if(length < depth, array(circle, NULL), array(circle))")
    pages = (
        join_dimension(search_depths, ranking_lengths, "circle")
        .withColumn("circle", explode(clusters_to_search))
        .withColumn("top", expr(f"explode(sequence(1, depth, {RANKS_PER_PAGE}))"))
    )
    candidate_ranks = pages.repartition("customer_id", "top").selectExpr(
        "customer_id",
        "circle",
        f"explode(sequence(top, least(top + {RANKS_PER_PAGE - 1}, depth))) AS rank",
    )
    candidates = (
        join_dimension(
            candidate_ranks, rankings, ["circle", "rank"], "inner", nulls_match=True
        )
        .groupBy("customer_id", "product_id")
        .agg(
            expr("min(rank) FILTER (WHERE circle IS NOT NULL) AS circle_rank"),
            expr("min(rank) AS any_rank"),
        )
        .join(purchased, ["customer_id", "product_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["customer_id"], [asc_nulls_last("circle_rank"), "any_rank"], count
    )
    return recommendations.select("customer_id", "position", "product_id")
