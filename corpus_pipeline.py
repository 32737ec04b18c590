"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing
``documents.parquet`` and ``benchmark.parquet``, and processes the full output of the previous
stage. All stages except the last preserve the input schema.

Null ids, duplicate rows, extra columns and empty tables are handled as documented by each stage's
operator in ``tillhouse.llm``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from tillhouse.llm import byte_bpe, decontamination, language_id, secret_scan, simhash
from tillhouse.llm.documents import read_table
from tillhouse.llm.pieces import read_vocabulary
from tillhouse.llm.queries import RANK_FILE
from tillhouse.runtime.scratch import materialize, releases_intermediates
from tillhouse.runtime.session import build_session


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are ambiguous between labelled languages."""
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with different numbers, names or units."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars``."""
    detector = secret_scan.train_detector(secret_scan.extract_rule_findings(docs))
    return secret_scan.redact_secrets(docs, detector)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded bytes."""
    encoded_df = byte_bpe.encode_documents(docs, read_vocabulary(RANK_FILE))
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


@releases_intermediates
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, encode = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus_dir", help="the folder of the documents and the benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
