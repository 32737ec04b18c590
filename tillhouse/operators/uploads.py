"""Parse and validate branch sales uploads, which vary in column layout and may be malformed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tillhouse.datasets import ROW_SEQ, SALES
from tillhouse.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
    strip_byte_order_mark,
)
from tillhouse.functions.parsing import read_text
from tillhouse.operators.cleaning import IS_VALID, clean, validate

UPLOAD_COLUMNS = (*SALES.columns, "note")
OPTIONAL_COLUMNS = ("customer_id", "note")
ACCEPTED = "ACCEPTED"
_FILE_METADATA_COLUMNS = ("upload_id", "file_name", "deliveries", "status")


def _files(uploads: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``upload_id`` and add each file's status, header and records."""
    text = col("text")
    files = (
        uploads.groupBy("upload_id")
        .agg(
            first("file_name").alias("file_name"),
            count("*").alias("deliveries"),
            strip_byte_order_mark(first("file_text")).alias("text"),
        )
        .withColumn("records", split_records(text))
        .withColumn("header", split_fields(get("records", 0)))
    )
    required_cols = [name for name in UPLOAD_COLUMNS if name not in OPTIONAL_COLUMNS]
    status = (
        when(has_unclosed_quote(text), "OPEN_QUOTE")
        .when(col("header").isNull(), "EMPTY")
        .when(array_size(array_except(lit(required_cols), "header")) > 0, "BAD_HEADER")
        .otherwise(ACCEPTED)
    )
    return files.withColumn("status", status)


def parse_upload_records(uploads: DataFrame) -> DataFrame:
    """Return one row per data record of each accepted upload, and one per upload that yields none.

    ``surplus`` is the record's field count minus the header's, negative if fields are missing.
    ``rejected_text`` retains a rejected file or a record with too many fields for review.
    """
    is_accepted = col("status") == ACCEPTED
    column_indices = transform(
        lit(list(UPLOAD_COLUMNS)),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    files = _files(uploads).select(
        *_FILE_METADATA_COLUMNS,
        column_indices.alias("places"),
        array_size("header").alias("width"),
        when(~is_accepted, col("text")).alias("refused_text"),
        when(is_accepted, F.slice("records", 2, array_size("records"))).alias("data"),
    )
    records = files.select("*", posexplode_outer("data").alias("index", "record"))
    field_count_diff = array_size("fields") - col("width")
    return records.withColumn("fields", split_fields(col("record"))).select(
        *_FILE_METADATA_COLUMNS,
        (col("index") + 1).alias("record_no"),
        field_count_diff.alias("surplus"),
        coalesce(when(field_count_diff > 0, col("record")), "refused_text").alias(
            "rejected_text"
        ),
        *(
            read_text(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(UPLOAD_COLUMNS)
        ),
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return usable ``parse_upload_records`` rows as raw strings, not validated or deduplicated."""
    return records.filter("surplus <= 0").select(
        "upload_id", "record_no", *UPLOAD_COLUMNS
    )


def clean_uploaded_sales(accepted: DataFrame, existing_sales: DataFrame) -> DataFrame:
    """Clean the output of ``accepted_records`` and exclude sale IDs already in ``existing_sales``.

    Valid records are deduplicated by sale ID, keeping the lowest ``(upload_id, record_no)``.
    """
    with_row_seq = accepted.withColumn(ROW_SEQ, struct("upload_id", "record_no"))
    sales = clean(with_row_seq, SALES).select(*SALES.columns, "upload_id", "record_no")
    return sales.join(existing_sales.select("sale_id"), "sale_id", "left_anti")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected files and records from ``parse_upload_records``, each with its reason."""
    has_extra_fields = col("surplus") > 0
    return records.filter(has_extra_fields | (col("status") != ACCEPTED)).select(
        "upload_id",
        "file_name",
        "record_no",
        when(has_extra_fields, "TOO_MANY_FIELDS")
        .otherwise(col("status"))
        .alias("reason"),
        "rejected_text",
    )


def upload_manifest(records: DataFrame) -> DataFrame:
    """Return one row per upload with its status and, if accepted, its record counts."""

    def count_if_accepted(condition: Column) -> Column:
        return when(col("status") == ACCEPTED, count_if(condition))

    field_count_diff = col("surplus")
    return (
        validate(records, SALES)
        .groupBy(*_FILE_METADATA_COLUMNS)
        .agg(
            count_if_accepted(field_count_diff.isNotNull()).alias("record_count"),
            count_if_accepted(field_count_diff > 0).alias("long_records"),
            count_if_accepted(field_count_diff < 0).alias("short_records"),
            count_if_accepted((field_count_diff <= 0) & col(IS_VALID)).alias(
                "valid_records"
            ),
        )
    )
