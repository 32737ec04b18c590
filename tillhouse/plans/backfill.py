"""Backfill the open months of a month-partitioned sales fact table; closed months are final."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from tillhouse.datasets import SALES
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.calendar import month_label
from tillhouse.operators import cleaning, star_schema
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.books import Books
from tillhouse.plans.incremental import LAST_CLOSE
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import materialize, create_scratch_folder, write_table
from tillhouse.sources.landing import filter_by_load_date


class MonthlySalesTable:
    """The ``fact_sales_by_month`` table in ``target``, partitioned by sale month."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.path = join_path(target, "fact_sales_by_month")

    def _write(self, fact_sales: DataFrame, overwrite_mode: str) -> None:
        with_month = fact_sales.withColumn("month", month_label("sale_date"))
        # Rebalance to even out file sizes within each month and split oversized partitions.
        writer = with_month.hint("rebalance", "month").write.partitionBy("month")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode="overwrite"
        )

    def create(self, fact_sales: DataFrame) -> None:
        """Write the full table, replacing all existing partitions."""
        self._write(fact_sales, "static")

    def backfill(self, fact_sales: DataFrame, first_open_month: str) -> None:
        """Overwrite the partitions from ``first_open_month`` (yyyy-MM) onwards.

        ``fact_sales`` should already be materialized. Earlier partitions are left untouched.
        """
        first_open_day = date.fromisoformat(f"{first_open_month}-01")
        open_month_sales = fact_sales.filter(col("sale_date") >= first_open_day)
        self._write(open_month_sales, "dynamic")

        # Dynamic partition overwrite skips open months that no longer have sales, so clear them.
        months = open_month_sales.select(month_label("sale_date")).distinct().collect()
        overwritten = {f"month={month}" for (month,) in months}
        for partition in FileSystem(self.spark).entries(self.path):
            if (
                partition.name >= f"month={first_open_month}"
                and partition.name not in overwritten
            ):
                write_table(open_month_sales.limit(0), self.path, partition.name)

    def read(self) -> DataFrame:
        schema = f"{star_schema.SALES_FACT_SCHEMA}, month string"
        return self.spark.read.schema(schema).parquet(self.path)

    def compare_with(self, fact_sales: DataFrame) -> DataFrame:
        """Return each month's stored totals and how many more rows the full fact table has."""
        combined = union_by_name(
            [
                self.read().selectExpr(
                    "month", "revenue", "gross_profit", "1 AS stored"
                ),
                fact_sales.select(
                    month_label("sale_date").alias("month"), expr("1 AS complete")
                ),
            ]
        )
        return combined.groupBy("month").agg(
            count("stored").alias("sale_count"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("gross_profit").alias("gross_profit"),
            (count("complete") - count("stored")).alias("pending_sales"),
        )


def sales_month_backfill(
    spark: SparkSession,
    source_dir: str,
    last_close: date = LAST_CLOSE,
    first_open_month: str = "2026-08",
    target: str | None = None,
) -> DataFrame:
    """Write the fact table as of ``last_close``, backfill open months and report pending sales."""
    tables = Books.landed(spark, source_dir)
    monthly_table = MonthlySalesTable(
        spark, target or create_scratch_folder(spark, "monthly-sales")
    )
    sales_at_close = cleaning.clean(
        filter_by_load_date(tables.raw(SALES), through=last_close), SALES
    )
    monthly_table.create(
        star_schema.build_sales_fact(sales_at_close, tables.dim_product)
    )
    full_fact_sales = materialize(tables.fact_sales)
    monthly_table.backfill(full_fact_sales, first_open_month)
    return monthly_table.compare_with(full_fact_sales)
