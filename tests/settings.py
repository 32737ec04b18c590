"""Context managers that temporarily override the test session's Spark configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tillhouse.operators import joins


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables: shuffle joins and multiple partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_PERIODS_BYTES", -1)
        yield
