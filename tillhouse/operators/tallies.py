"""Per-column control totals for verifying that a transfer did not lose or alter data."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit
from pyspark.sql.types import DataType, IntegralType, NumericType

from tillhouse.datasets import Dataset
from tillhouse.functions.names import quoted
from tillhouse.operators.joins import union_by_name

# Maps a column's quoted name and data type to its SQL aggregate expressions.
Measures = Callable[[str, DataType], str]


def _profile_columns(
    tables: Mapping[str, DataFrame], label_col: str, build_metrics: Measures
) -> DataFrame:
    """Return one row of metrics per table and column, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        metrics_sql = ", ".join(
            f"struct({build_metrics(quoted(field.name), field.dataType)})"
            for field in table.schema
        )
        return (
            table.selectExpr(f"array({metrics_sql}) AS columns")
            .selectExpr("posexplode(columns) AS (place, figures)")
            .select(
                lit(name).alias(label_col),
                get(lit(table.columns), "place").alias("column_name"),
                expr("place + 1 AS position"),
                "figures.*",
            )
        )

    return union_by_name(profile_table(name, table) for name, table in tables.items())


def text_volumes(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count records, non-null values and characters in each declared column of the CSV sources."""

    def build_metrics(column: str, _: DataType) -> str:
        return (
            f"count(*) AS record_count, count({column}) AS value_count,"
            f" coalesce(sum(length({column})), 0) AS char_count"
        )

    tables = {
        dataset.name: raw.select(*dataset.columns) for dataset, raw in sources.items()
    }
    return _profile_columns(tables, "dataset", build_metrics).drop("position")


def report_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Count records and nulls in each column of each report, and sum the numeric columns."""

    def build_metrics(column: str, data_type: DataType) -> str:
        value_sql = (
            f"CAST({column} AS DECIMAL(19))"
            if isinstance(data_type, IntegralType)
            else column
        )
        is_numeric = isinstance(data_type, NumericType)
        total_sql = f"coalesce(sum({value_sql}), 0)" if is_numeric else "NULL"
        return (
            f"count(*) AS record_count, count(*) - count({column}) AS empty_count,"
            f" double({total_sql}) AS total"
        )

    return _profile_columns(reports, "report", build_metrics)
