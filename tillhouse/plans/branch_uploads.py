"""Jobs that ingest the sales files uploaded by branch point-of-sale systems.

Output tables are written to ``target``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import star_schema, uploads
from tillhouse.plans.books import Books
from tillhouse.runtime.scratch import materialize, create_scratch_folder, write_table
from tillhouse.sources.landing import read_uploads


def parse_sales_uploads(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write accepted upload records to one table, and quarantine malformed files and records."""
    target = target or create_scratch_folder(spark, "uploads")
    records = materialize(uploads.parse_upload_records(read_uploads(spark, source_dir)))
    write_table(uploads.rejected_records(records), target, "upload_quarantine")
    return write_table(uploads.accepted_records(records), target, "uploaded_sales")


def sales_upload_manifest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write a manifest with each upload's status and record counts."""
    manifest = uploads.upload_manifest(
        uploads.parse_upload_records(read_uploads(spark, source_dir))
    )
    return write_table(
        manifest, target or create_scratch_folder(spark, "uploads"), "upload_manifest"
    )


def uploaded_sales_fact(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build sales fact rows for the cleaned sales that appear only in branch uploads."""
    tables = Books.landed(spark, source_dir)
    accepted = parse_sales_uploads(spark, source_dir, target)
    new_sales = uploads.clean_uploaded_sales(accepted, tables.sales)
    return star_schema.build_sales_fact(new_sales, tables.dim_product)
