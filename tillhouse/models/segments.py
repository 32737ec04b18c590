"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from tillhouse.operators.customers import customer_activity

RFM_FEATURES = ("recency_days", "visit_days", "revenue")
POINTS_PER_PARTITION = 100_000
MAX_ITERATIONS = 50
# Training stops once no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005
# Round aggregates because their last digits depend on partition aggregation order.
ROUNDING_DIGITS = 9


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed RFM features, or 0 for a constant feature."""
    log_features = [log1p(name) for name in RFM_FEATURES]
    stats = customers.agg(
        *(
            array(
                F.round(avg(feature), ROUNDING_DIGITS),
                F.round(stddev_pop(feature), ROUNDING_DIGITS),
            )
            for feature in log_features
        )
    ).first()
    return [
        (feature - mean) / sd if sd else lit(0.0)
        for feature, (mean, sd) in zip(log_features, stats)
    ]


def _fit_centroids(
    points: DataFrame, point_count: int, k: int, seed: int
) -> list[list[float]]:
    # K-means initialisation samples per partition, so make partitioning and row order deterministic.
    training_data = (
        points.groupBy("point")
        .count()
        .repartition(point_count // POINTS_PER_PARTITION + 4, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        weightCol="count",
        solver="row",
    )
    centroids = k_means.fit(training_data).clusterCenters()
    return sorted(centroid.round(ROUNDING_DIGITS).tolist() for centroid in centroids)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    squared_distances = (
        " + ".join(
            f"pow(point[{axis}] - double({coord}), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    indexed_distances = ", ".join(
        f"struct({distance}, {i})" for i, distance in enumerate(squared_distances)
    )
    return expr(f"array_min(array({indexed_distances})).col2")


def customer_segments(
    sales: DataFrame, segment_count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and spend with k-means.

    Segments are numbered from 1 by ascending mean revenue. Results are deterministic for a given seed.
    """
    customers = customer_activity(sales)
    customer_count = customers.count()
    if not customer_count:
        return customers.withColumn("segment", lit(1))
    points = customers.withColumn("point", array(*_standardise_features(customers)))
    clustered = points.withColumn(
        "cluster",
        _nearest_centroid(_fit_centroids(points, customer_count, segment_count, seed)),
    )
    mean_revenues = (
        clustered.groupBy("cluster").agg(avg("revenue").alias("mean")).collect()
    )
    ranking = [
        row.cluster
        for row in sorted(mean_revenues, key=lambda row: (row.mean, row.cluster))
    ]
    segment = array_position(lit(ranking), col("cluster")).cast("int")
    return clustered.select(*customers.columns, segment.alias("segment"))
