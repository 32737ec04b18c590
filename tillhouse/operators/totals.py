"""Incremental updates to stored totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from tillhouse.functions.amounts import sum_or_zero
from tillhouse.operators.joins import union_by_name


def updated_totals(
    stored: DataFrame, additions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return updated totals for only the keys in ``additions``, cast to the stored column types.

    ``additions`` has the keys and a subset of the stored measures, with any number of rows per key.
    """
    measures = additions.drop(*keys).columns
    combined = union_by_name([additions.withColumn("is_touched", lit(True)), stored])
    totals = combined.groupBy(*keys).agg(
        *(
            sum_or_zero(name).cast(stored.schema[name].dataType).alias(name)
            for name in measures
        ),
        bool_or("is_touched").alias("is_touched"),
    )
    return totals.filter("is_touched").drop("is_touched")
