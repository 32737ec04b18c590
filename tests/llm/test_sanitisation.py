"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm.sanitisation import SanitisationPolicy, measure_disclosure, sanitise

FRAGMENTS = [
    *"@.+- (é0a",
    "a@b",
    "x.org",
    "1.2",
    "255.",
    "256.",
    "0001.",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "0199",
    "4222222222222",
]


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for n, d in enumerate(digits[::-1])
            for c in str(int(d) * (1 + n % 2))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda _, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=14).map("".join))
def test_detected_identifiers_match_reference_rules(text):
    mentions = dict(SanitisationPolicy().mentions(pa.array([text]))).get(0, [])
    assert [mention[:3] for mention in mentions] == find_reference_spans(text)


def test_disclosure_matches_document_frequency_formula(spark):
    texts = [
        f"{generate_text(n % 9, 4)} {generate_text(n, 3)}"
        + f" 10.0.0.{n % 4}" * (n % 3 > 0)
        for n in range(60)
    ]
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        words = set(re.findall("[a-z]+", text))
        words |= {word[:2] + "*" for word in words}
        doc_entities = [f"ip:{address}" for address in re.findall(r"[0-9.]+", text)]
        term_counts.update(words)
        entity_counts.update(doc_entities)
        pair_counts.update((entity, word) for entity in doc_entities for word in words)
    expected = [
        (
            c,
            t,
            math.log(n * 60 / (entity_counts[c] * term_counts[t]))
            / -math.log(entity_counts[c] / 60),
        )
        for (c, t), n in pair_counts.items()
    ]
    disclosure_df = measure_disclosure(create_docs_df(spark, enumerate(texts)))
    assert_same_rows(
        disclosure_df.select("entity", "term", "disclosure").collect(), expected
    )


def test_generalises_or_removes_quasi_identifiers_and_preserves_clean_texts(spark):
    background_rows = [
        (100 + n, f"write to the doctor about a town in {1950 + n}") for n in range(30)
    ]
    clean_rows = (
        background_rows
        + EDGE_CASE_ROWS
        + [(50, "9" * 20_000 + "@" + "a" * 20_000 + " 1.2.3.999")]
    )
    rows = [
        (1, "Write to Quibbé, kq@example.org, in 1987"),
        (1, "Write to Quibbé, kq@example.org, in 1987"),
        (None, "KQ@example.org in 1987 to QUIBBÉ about Unicorns"),
        (3, "the doctor in Zedvale about Lupus"),
        (4, "about lupus write to Zedvale"),
    ]
    policy = SanitisationPolicy(
        protected=["lupus"], taxonomy={"zedvale": "place", "town": "place"}
    )
    results = sanitise(create_docs_df(spark, rows + clean_rows), policy).collect()
    assert sort_rows((row.doc_id, row.text) for row in results if row.spans) == [
        (1, "Write to , <EMAIL>, in 19*"),
        (1, "Write to , <EMAIL>, in 19*"),
        (3, "the doctor in [place] about <PROTECTED>"),
        (4, "about <PROTECTED> write to [place]"),
        (None, "<EMAIL> in 19* to  about "),
    ]
    assert next(row.spans for row in results if row.doc_id == 1) == [
        ("email", 17, 31, "<EMAIL>"),
        ("term", 9, 15, ""),
        ("term", 36, 40, "19*"),
    ]
    unredacted_rows = sort_rows(
        (row.doc_id, row.text) for row in results if not row.spans
    )
    assert unredacted_rows == sort_rows(
        (doc_id, text or "") for doc_id, text in clean_rows
    )


def test_removes_quasi_identifier_regardless_of_distance_from_mention(spark):
    filler = "and so on " * 10
    background_rows = [(100 + n, f"{filler}{n}") for n in range(1000)]
    rows = [(n, f"Quibbé kq@example.org {filler}") for n in range(1, 7)] + [
        (7, f"Quibbé kq@example.org {filler}QUIBBÉ."),
        (8, f"kq@example.org {filler}Quibbé."),
        (9, f"other@example.org {filler}Quibbé."),
    ]
    texts = dict(
        sanitise(create_docs_df(spark, rows + background_rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts[7] == f" <EMAIL> {filler}."
    assert texts[8] == f"<EMAIL> {filler}."
    assert texts[9] == f"<EMAIL> {filler}Quibbé."


def test_removes_quasi_identifier_for_single_document_entity(spark):
    rows = [(n, "write to the doctor") for n in range(1, 30)]
    docs = create_docs_df(spark, [(0, "write to Quibbé, kq@example.org"), *rows])
    texts = dict(sanitise(docs).select("doc_id", "text").collect())
    assert texts == {0: "write to , <EMAIL>", **dict(rows)}


def test_counts_term_entity_cooccurrence_at_any_position(spark):
    filler = "and so on " * 10
    rows = [
        *((n, f"Dear Quibbé, {filler}kq@example.org") for n in range(3)),
        *((n, f"{filler}Zedvale 10.0.0.1") for n in range(10, 13)),
        *((n, f"Zedvale {filler}10.0.0.1") for n in range(13, 20)),
        *((n, "xylo@example.org") for n in range(20, 29)),
        (29, "Dear Xylo, xylo@example.org"),
        *((n, f"Dear {filler}") for n in range(100, 300)),
    ]
    texts = dict(
        sanitise(create_docs_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts[0] == f"Dear , {filler}<EMAIL>"
    assert texts[10] == f"{filler} <IP>"
    assert texts[13] == f" {filler}<IP>"
    assert texts[29] == "Dear , <EMAIL>"


def test_masks_entity_present_in_all_documents_without_removing_terms(spark):
    result_df = sanitise(
        create_docs_df(spark, [(1, "at 10.0.0.1"), (2, "at 10.0.0.1"), (3, "10.0.0.1")])
    )
    assert sorted(row.text for row in result_df.collect()) == [
        "<IP>",
        "at <IP>",
        "at <IP>",
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_docs_df(spark, [])).collect() == []
