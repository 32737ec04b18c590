"""Tests for I-Match fingerprints, using term sets computed in plain Python as the reference."""

import math
import re
from collections import Counter
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import avg, col

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm import imatch

TEST_IDF_BAND = (math.log(3), math.log(40))


def extract_terms(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.mark.parametrize("broadcast_terms", [imatch.BROADCAST_TERMS, 0])
def test_primary_signatures_match_iff_idf_band_terms_match(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(imatch, "BROADCAST_TERMS", broadcast_terms)
    texts = [f"the {generate_text(n, 60)}" for n in range(80)]
    reordered_text = ", ".join(sorted(texts[0].upper().split()[1:] * 2)) + " unheardof"
    rows = (
        list(enumerate([*texts, reordered_text, texts[1], "the", "the the"]))
        + EDGE_CASE_ROWS
    )
    doc_freqs = Counter(term for _, text in rows for term in extract_terms(text))
    band_terms = {
        term
        for term, n in doc_freqs.items()
        if TEST_IDF_BAND[0] <= math.log(len(rows) / n) <= TEST_IDF_BAND[1]
    }

    def get_signature_terms(text):
        return (
            extract_terms(text) & band_terms
            if len(extract_terms(text) & band_terms) >= 5
            else extract_terms(text)
        )

    docs = create_docs_df(
        spark, [(*row, str(rows.index(row))) for row in rows], "place"
    )
    lexicon = imatch.build_lexicon(docs, TEST_IDF_BAND)
    fingerprints_df = imatch.fingerprint_documents(docs, lexicon, ["doc_id", "place"])
    results = fingerprints_df.collect()
    assert lexicon.size == len(band_terms)
    assert sort_rows(row[:1] for row in results) == sort_rows(row[:1] for row in rows)
    terms_and_signatures = [
        (get_signature_terms(rows[int(row.place)][1]), row.signatures)
        for row in results
    ]
    assert all(
        (a == b) == (x[0] == y[0]) == (x == y)
        for (a, x), (b, y) in combinations(terms_and_signatures, 2)
    )
    assert get_signature_terms(reordered_text) == get_signature_terms(texts[0])
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
    assert ("Broadcast" in plan) == bool(broadcast_terms)


def test_duplicates_with_too_few_idf_band_terms_match_ignoring_case_and_whitespace(
    spark,
):
    common_text = generate_text("common", 60)
    duplicate_groups = [
        ["Green tea", "GREEN  tea\n", "green, tea"],
        ["black tea"],
        [common_text, common_text.upper(), common_text.replace(" ", "\n")] * 4,
        ["? !", "?!"],
        ["+++"],
    ]
    rows = [
        (group_id, text)
        for group_id, texts in enumerate(duplicate_groups)
        for text in texts
    ]
    results = imatch.fingerprint_documents(create_docs_df(spark, rows)).collect()
    assert len(results) == len(rows)
    assert all(
        (a == b) == (x[0] == y[0]) for (a, x), (b, y) in combinations(results, 2)
    )


def test_similarity_decreases_with_edit_size(spark):
    edit_sizes = (0, 2, 20, 100, 200)
    rows = [
        (
            doc_id,
            " ".join(f"w{doc_id}x{n + 200 * (n < edit_size)}" for n in range(200)),
            str(edit_size),
        )
        for doc_id in range(20)
        for edit_size in edit_sizes
    ]
    docs = create_docs_df(spark, rows, "change")
    fingerprints_df = imatch.fingerprint_documents(docs, keys=["doc_id", "change"])
    originals_df = fingerprints_df.where("change = '0'").selectExpr(
        "doc_id", "signatures AS original"
    )
    avg_similarity = avg(
        imatch.signature_similarity(col("original"), col("signatures"))
    )
    means = dict(
        fingerprints_df.join(originals_df, "doc_id")
        .groupBy("change")
        .agg(avg_similarity)
        .collect()
    )
    assert (
        1
        == means["0"]
        > means["2"]
        > 0.5
        > means["20"]
        > means["100"]
        > means["200"]
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert imatch.fingerprint_documents(create_docs_df(spark, [])).collect() == []
