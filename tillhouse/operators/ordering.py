"""Ranking and running aggregates that avoid sending a skewed group to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.functions.amounts import zero_if_null
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import (
    limit_task_size,
    partitions_for,
    shuffle_partitions,
)

Measures = Mapping[str, Column | str]
Accumulate = Callable[..., DataFrame]

_SLICE = "_slice"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``. Null keys form one group."""
    return top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def add_monotonic_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Add a unique id that increases in row order, and materialize. Ids are not consecutive."""
    return materialize(rows.withColumn(id_col, monotonically_increasing_id()))


def single_partition_window(
    order: Sequence[str], keys: Sequence[str] = ()
) -> WindowSpec:
    """Build a single-task window for summaries with one row per day, partition or file split.

    The first order column must be non-null, so partitioning on its null check has no effect. It
    only suppresses Spark's unpartitioned window warning, which is meant for full tables.
    """
    return Window.partitionBy(*keys, col(order[0]).isNull()).orderBy(*order)


def _accumulate_with_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Measures | None = None,
    maxima: Measures | None = None,
) -> DataFrame:
    """Compute ``accumulate`` with a plain window, for groups known to fit in one task."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: zero_if_null(F.sum(measure).over(running_window))
            for name, measure in (sums or {}).items()
        }
        | {
            name: F.max(measure).over(running_window)
            for name, measure in (maxima or {}).items()
        }
    )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Measures | None = None,
    maxima: Measures | None = None,
) -> DataFrame:
    """Add running sums and running maxima per group, each including the current row.

    A plain window would put a whole group in one task. Instead, rows are range-partitioned on the
    sort order and each partition is accumulated independently. Groups that span partitions carry
    over one summary row per partition. Without ``keys``, all rows form one group.

    ``order`` must be unique within a group. The partitions are materialized because range
    boundaries are sampled and both passes must see the same partitioning.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_fns = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    measures = {**sums, **maxima}
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(_SLICE, spark_partition_id())
    )

    preceding_window = single_partition_window([_SLICE], keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy(*keys, _SLICE)
        .agg(*(agg_fn(measures[name]).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *keys,
            _SLICE,
            count("*").over(preceding_window).alias("_earlier"),
            *(
                agg_fn(name).over(preceding_window).alias(f"_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
        .filter("_earlier > 0")
        .drop("_earlier")
    )

    partial_aggs = _accumulate_with_window(
        partitioned, [*keys, _SLICE], order, sums, maxima
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast has at most
    # one row per partition.
    joined = join_dimension(
        partial_aggs, broadcast(carryover), [*keys, _SLICE], nulls_match=True
    )
    return joined.withColumns(
        {name: col(name) + zero_if_null(f"_{name}") for name in sums}
        | {name: greatest(name, f"_{name}") for name in maxima}
    ).drop(_SLICE, *(f"_{name}" for name in agg_fns))


def accumulate_skew_aware(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Accumulate], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that uses running aggregates, range-partitioning only skewed groups.

    A group is skewed if it has more rows than an average partition. Other groups are shuffled once
    for the whole transform, which receives a plain window implementation instead of ``accumulate``.
    The partition count scales with the row count, so partition size is bounded.
    """
    rows = materialize(rows)
    spark, row_count = rows.sparkSession, rows.count()
    min_partitions = partitions_for(row_count)
    is_skewed = (
        col("count") * max(min_partitions, shuffle_partitions(spark)) > row_count
    )

    with limit_task_size(spark, [rows]):
        skewed_keys = materialize(
            rows.groupBy(*keys).count().filter(is_skewed).drop("count")
        )
        # Safe to broadcast: there are fewer skewed keys than partitions.
        skewed, non_skewed = (
            join_dimension(rows, broadcast(skewed_keys), keys, how, nulls_match=True)
            for how in ("left_semi", "left_anti")
        )
        # An explicit partition count prevents AQE from coalescing the partitions.
        repartitioned = non_skewed.repartition(
            max(min_partitions, spark.sparkContext.defaultParallelism), *keys
        )
        results = [transform(repartitioned, _accumulate_with_window)]
        if not skewed_keys.isEmpty():
            results.append(materialize(transform(skewed, accumulate)))
    return union_by_name(results)
