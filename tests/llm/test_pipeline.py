"""Tests for the corpus pipeline and built-in reports. The password and question are synthetic."""

import hashlib
import zlib

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import create_docs_df, sort_rows, generate_text
from tillhouse.llm import queries
from tillhouse.llm.byte_bpe import decode_documents
from tillhouse.llm.documents import read_table
from tillhouse.llm.pieces import read_vocabulary
from tillhouse.runtime.scratch import materialize

QUESTION = generate_text("question", 30)


def write_corpus(spark, corpus_dir, rows):
    docs = create_docs_df(spark, rows, "lang", "source").withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 50, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 15)
    ]
    clean_rows += [
        (None, generate_text("no id", 50), None),
        (40, generate_text("long", 100_000), "en"),
    ]
    rows = clean_rows + [
        (50, None, "en"),
        (51, "", None),
        (52, "1 2 3", "fr"),
        clean_rows[0],
        (60, clean_rows[1][1].upper().lower(), "fr"),
        (61, clean_rows[-1][1] + " more", "en"),
        (70, f"{generate_text(70, 40)} {QUESTION}", "en"),
        (80, f"{generate_text(80, 40)} password=0f3a9c77e1", "en"),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = read_table(spark, corpus_dir, "documents")
    extra_row_counts = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        extra_row_counts.append(docs.count() - len(clean_rows))
    assert extra_row_counts == [5, 2, 1, 1, 1]
    decoded_rows = decode_documents(docs, read_vocabulary(queries.RANK_FILE)).collect()
    assert sort_rows(decoded_rows) == sort_rows(
        [
            *(row[:2] for row in clean_rows),
            (80, f"{generate_text(80, 40)} password=<SECRET>"),
        ]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("report", "found", "nothing"),
    [
        (
            queries.license_notices,
            (13, 1, 1, 1, "cc-by", "cc-by,cc-by-sa"),
            (0, 0, None, None, "", ""),
        ),
        (
            queries.secret_findings,
            (1, 0, 0, sha256("assign:11:24"), "assign:11:24"),
            (0, 0, 0, sha256(""), ""),
        ),
        (
            queries.personal_data,
            (1, 1, 0, 0, sha256("email:34:40,ip:25:33")),
            (0, 0, 0, 0, sha256("")),
        ),
    ],
)
def test_reports_return_finding_counts_and_digests(
    spark, tmp_path, report, found, nothing
):
    rows = [(1, "é CC BY-SA secret=abcdef 10.0.0.1 a@b.co"), (2, None)]
    results = sorted(report(spark, write_corpus(spark, tmp_path, rows)).collect())
    assert [row[1 : len(found) + 1] for row in results] == [found, nothing]


def test_language_id_accuracy_on_held_out_documents(spark, medium_shop):
    labels = dict(
        read_table(spark, medium_shop, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, medium_shop).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct)
