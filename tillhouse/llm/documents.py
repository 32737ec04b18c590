"""Helpers for the ``doc_id`` and ``text`` columns, and for joining results back to input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from tillhouse.runtime.filesystem import join_path


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect."""
    return docs.select(doc_id(), valid_utf8_text().alias("text"))


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, since IDs may be null or duplicated."""
    return struct(doc_id(), xxhash64(valid_utf8_text()).alias("text_hash")).alias(
        "row_key"
    )


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column, preserving nulls and updating ``n_chars`` if present."""
    updated_df = docs.withColumn("text", when(col("text").isNotNull(), text))
    if "n_chars" not in docs.columns:
        return updated_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", coalesce(length, "n_chars"))
