"""Landing tables: raw source data stored as strings, one ``raw_<dataset>.parquet`` per dataset."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import ALL_DATASETS, FESTIVALS, LOAD_DATE, ROW_SEQ, Dataset
from tillhouse.operators.joins import join_dimension
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import materialize, write_table
from tillhouse.runtime.session import run_concurrently

UPLOADS_SCHEMA = "upload_id bigint, load_date date, file_name string, file_text string"

# Each load date gets its own sequence range, so later loads have higher sequence numbers.
ROW_SEQ_STRIDE = 10**12


def landing_schema(dataset: Dataset) -> str:
    """Return the DDL schema: ingestion metadata columns, then all source columns as strings."""
    source_columns = ", ".join(f"{name} string" for name in dataset.columns)
    return f"{ROW_SEQ} bigint, {LOAD_DATE} date, {source_columns}"


def landing_path(source_dir: str, dataset: Dataset) -> str:
    return join_path(source_dir, f"raw_{dataset.name}.parquet")


def read_landed(spark: SparkSession, source_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's landing table using its declared schema."""
    return spark.read.schema(landing_schema(dataset)).parquet(
        landing_path(source_dir, dataset)
    )


def read_landed_in_full(
    spark: SparkSession, source_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a dataset's landing table, merging file schemas to include any extra columns."""
    return spark.read.parquet(landing_path(source_dir, dataset), mergeSchema=True)


def write_landing_tables(
    spark: SparkSession,
    raw_dfs: Mapping[Dataset, DataFrame],
    source_dir: str,
    night: date,
) -> None:
    """Write raw rows, numbered from 1, to each landing table's partition for load date ``night``.

    Reruns overwrite the partition, and a load may omit datasets. Festivals are not deduplicated
    downstream, so calendar entries already present in an earlier load are skipped.
    """
    fs = FileSystem(spark)

    def write_dataset(dataset: Dataset) -> None:
        path = landing_path(source_dir, dataset)
        raw_df = raw_dfs.get(dataset)
        if raw_df is None and fs.exists(path):
            return
        if raw_df is None:
            raw_df = spark.createDataFrame([], landing_schema(dataset))
        elif dataset is FESTIVALS and fs.exists(path):
            prior_loads_df = read_landed(spark, source_dir, dataset).filter(
                col(LOAD_DATE) < night
            )
            existing_df = materialize(prior_loads_df.select(*dataset.columns))
            raw_df = join_dimension(
                raw_df, existing_df, existing_df.columns, "left_anti", nulls_match=True
            )
        sequenced_df = raw_df.withColumn(
            ROW_SEQ, col(ROW_SEQ) + night.toordinal() * ROW_SEQ_STRIDE
        )
        write_table(sequenced_df.drop(LOAD_DATE), path, f"{LOAD_DATE}={night}")

    run_concurrently(
        spark, [partial(write_dataset, dataset) for dataset in ALL_DATASETS]
    )


def read_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read branch point-of-sale uploads. Each row holds the full text of one CSV file."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        join_path(source_dir, "sales_uploads.parquet")
    )


def filter_by_load_date(
    raw_df: DataFrame, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Keep rows where ``after < load_date <= through``. A bound of None is not applied."""
    if after is not None:
        raw_df = raw_df.filter(col(LOAD_DATE) > after)
    if through is not None:
        raw_df = raw_df.filter(col(LOAD_DATE) <= through)
    return raw_df
