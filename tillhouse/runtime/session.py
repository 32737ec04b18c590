"""Utilities for Spark session setup, partition sizing and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings do not affect results; they tune the handling of skewed keys and small partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share cleaning steps, so a larger cache avoids recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each job uses one session, so a per-session class loader only slows codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Delete an action's shuffle files as soon as it finishes to free executor disk space.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark sizes tasks by compressed bytes, but ledger rows expand about 10x when sorted.
# By default, it also only splits a skewed join partition (e.g. a best-seller's sales) above 256 MB.
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
ROWS_PER_PARTITION = 250_000

MAX_CONCURRENT_ACTIONS = 16


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def defaulting(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(row_count: int) -> int:
    """Return the number of evenly sized partitions needed to sort the rows with low memory use."""
    return ceil(row_count / ROWS_PER_PARTITION)


def limit_task_size(
    spark: SparkSession, inputs: Iterable[DataFrame]
) -> AbstractContextManager:
    """Return a context manager that keeps tasks small by scaling partition count with input size.

    Runs a count on each input, so ``inputs`` should be stored tables. User settings take precedence.
    """
    row_count = max(run_concurrently(spark, [df.count for df in inputs]), default=0)
    num_partitions = max(shuffle_partitions(spark), partitions_for(row_count))
    partition_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    return defaulting(spark, SMALL_TASKS | partition_settings)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files. Does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions before returning or raising, so a retry never races a running action.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
