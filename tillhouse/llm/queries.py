"""Predefined corpus reports, each a function of ``(spark, corpus_dir)``.

The directory contains ``documents.parquet`` and, for decontamination, ``benchmark.parquet``.
Reports return digests instead of long outputs so that runs can be compared.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import (
    byte_bpe,
    decontamination,
    identifiers,
    language_id,
    licenses,
    sanitisation,
    secret_scan,
    simhash,
    suffix_dedup,
    token_files,
)
from tillhouse.llm.documents import read_table
from tillhouse.llm.pieces import read_vocabulary
from tillhouse.runtime.scratch import create_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _span_summary(column: str, base_kinds: Collection[str]) -> list[Column]:
    """Return a count per rule-based span kind, a digest of those spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(column, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(column)).alias("spans"),
    ]


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each matching document and benchmark item pair. Clean documents are omitted."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).drop("text_hash")


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licences in each document and the positions of the three base phrases."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    base_notices = F.filter("notices", lambda notice: notice["kind"] == "base")
    return licenses.scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        "score",
        "terms",
    )


def secret_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's credentials, found by strict rules and a corpus-trained network."""
    docs = read_table(spark, corpus_dir, "documents")
    detector = secret_scan.train_detector(secret_scan.extract_rule_findings(docs))
    return secret_scan.scan_secrets(docs, detector).select(
        "doc_id",
        *_span_summary("findings", secret_scan.RULES),
        F.round(array_max("findings.score"), 4).alias("top_score"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = language_id.train_language_model(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's identifiers, disclosing terms and sanitised text digest."""
    return sanitisation.sanitise(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *_span_summary("spans", identifiers.IDENTIFIER_KINDS),
        sha2("text", 256).alias("sanitised_sha256"),
    )


def token_id_files(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to bit-plane files, then read them back and summarise each document."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, corpus_dir, "documents")
    tokenizer = read_vocabulary(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(docs, folder, tokenizer, end_id=0)
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def byte_bpe_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's BPE token count, with digests of its token ids and decoded text."""
    docs = read_table(spark, corpus_dir, "documents")
    return byte_bpe.encode_documents(
        docs, read_vocabulary(RANK_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash.group_near_duplicates(
        read_table(spark, corpus_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, keeping the first occurrence.

    Reports how much was removed from each document and a digest of the remaining text.
    """
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, corpus_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
