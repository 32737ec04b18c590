"""Streaming version of the data quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.datasets import LEDGER_DATASETS, LOAD_DATE
from tillhouse.operators.cleaning import IS_VALID, has_critical_null
from tillhouse.operators.quality import grade
from tillhouse.operators.totals import updated_totals
from tillhouse.runtime.filesystem import join_path
from tillhouse.sources.batch_tables import KeyedTable
from tillhouse.streaming.ledger_stream import MicroBatch, LedgerStream


class QualityMonitor(LedgerStream):
    """Maintains a log of data quality counts per ledger and load date."""

    columns = {ledger: ledger.critical for ledger in LEDGER_DATASETS}
    SCHEMA = (
        "dataset string, load_date date, input_rows bigint, output_rows bigint, "
        "duplicates_removed bigint, invalid_rows bigint, missing_critical_values bigint, "
        "status string"
    )

    def __init__(self, spark: SparkSession, inbox: str, target: str):
        super().__init__(spark, inbox, target)
        path = join_path(target, "quality_log")
        self.nights = KeyedTable(spark, path, self.SCHEMA, ["dataset", LOAD_DATE])

    def absorb(self, batch: MicroBatch) -> None:
        is_incomplete = coalesce(
            *(
                when(col("dataset") == ledger.name, has_critical_null(ledger))
                for ledger in LEDGER_DATASETS
            )
        )
        counts_df = batch.judged(*LEDGER_DATASETS).select(
            *self.nights.keys,
            lit(1).alias("input_rows"),
            (~col(IS_VALID)).cast("int").alias("invalid_rows"),
            col("is_new").cast("int").alias("output_rows"),
            (col("is_new") & is_incomplete)
            .cast("int")
            .alias("missing_critical_values"),
        )
        existing_df = self.nights.read(before=batch.number)
        totals_df = updated_totals(existing_df, counts_df, self.nights.keys)
        self.nights.upsert(batch.number, grade(totals_df, *self.nights.keys))

    def result(self) -> DataFrame:
        return self.nights.read()
