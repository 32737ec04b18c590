"""Join and union helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, last, lit, pmod, sequence, struct

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import estimated_bytes

# Report periods are broadcast up to this size, and salted across this many buckets above it.
BROADCAST_PERIODS_BYTES = 1024 * 1024
GRID_BUCKETS = 1024


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a dimension with one row per key, preserving the left column order.

    No join hint is applied: Spark broadcasts the dimension if it is small enough, and otherwise
    shuffles both sides and splits skewed partitions. AQE silently skips that split if either side
    is already partitioned by the join key, or if a downstream step relies on the join's output
    partitioning. Joining on ``greatest(key, key)``, a copy of the key that is opaque to the
    planner, prevents both cases.
    """
    keys = [keys] if isinstance(keys, str) else keys

    def add_key_copies(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr("*", *(f"greatest({k}, {k}) AS {prefix}{k}" for k in keys))

    equality_op = "<=>" if nulls_match else "="
    condition = expr(
        " AND ".join(f"_left_{key} {equality_op} _right_{key}" for key in keys)
    )
    left = add_key_copies(rows, "_left_")
    right = add_key_copies(dimension, "_right_").drop(*keys)
    key_copies = (f"{prefix}{key}" for prefix in ("_left_", "_right_") for key in keys)
    return left.join(right, condition, how).drop(*key_copies)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a large table to ``keys_df``, which must contain only key columns.

    The keys are materialized first so that Spark knows their actual size when planning the join and
    can avoid shuffling the large table when they are few. A range filter on the first key is pushed
    down to the scan, which then skips most of a table sorted by that key.
    """
    keys = materialize(keys_df.distinct())
    first_key = col(keys_df.columns[0])
    min_key, max_key = keys.agg(F.min(first_key), F.max(first_key)).first()
    return join_dimension(
        rows.filter(first_key.between(min_key, max_key)),
        keys,
        keys_df.columns,
        "left_semi",
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_date_col: str,
    version_date_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key on or before the event date.

    ``versions`` must have at most one row per key and date. The window runs over distinct dates, so
    its size is bounded by the date range however many events a key has. Null keys match.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, version_date_col)
    ]
    timeline = union_by_name(
        [
            versions.select(
                key,
                col(version_date_col).alias(event_date_col),
                struct(*value_cols).alias("_new"),
            ),
            events.select(key, event_date_col).distinct(),
        ]
    )
    is_event = col("_new").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(event_date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        timeline.withColumn(
            "_version", last("_new", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(key, event_date_col, "_version.*")
    )
    return join_dimension(
        events, effective_versions, [key, event_date_col], nulls_match=True
    )


def build_report_grid(entities: DataFrame, key: str, periods: DataFrame) -> DataFrame:
    """Cross join entities and periods to build the grid for a dense report.

    Entities are hashed into buckets and periods are replicated to every bucket. A small periods
    table is broadcast with one bucket; a large one is shuffled across many to spread the work.
    """
    can_broadcast = estimated_bytes(periods) <= BROADCAST_PERIODS_BYTES
    num_buckets, strategy = (
        (1, "broadcast") if can_broadcast else (GRID_BUCKETS, "merge")
    )
    salted_entities = entities.withColumn("_tile", pmod(F.hash(key), lit(num_buckets)))
    salted_periods = periods.withColumn(
        "_tile", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted_entities.join(salted_periods.hint(strategy), "_tile").drop("_tile")
