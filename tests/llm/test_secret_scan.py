"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import re

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm.secret_examples import generate_training_examples
from tillhouse.llm.secret_network import CharacterNetwork, calibrate, to_frames
from tillhouse.llm.secret_scan import (
    extract_rule_findings,
    redact_secrets,
    scan_secrets,
    train_detector,
)

RULE_MATCH_TEXTS = [
    "é PassWord = 'hunter2hunter' and API_KEY:\"abc\" and apikey=abcdef",
    f"token={'ab12' * 8} AKIA{'Q7' * 8} AKIA{'Q7' * 7}Q {'f' * 24} {'f' * 23}",
    "token=token:abcdefgh and ſecret=abcdefgh",
]
TOKEN_WITHOUT_RULE = "ghp_Zq8LmT3vXk0RbW7yNc5HdJ2sPf9GaU4eKo6i"
NON_SECRET_TEXT = (
    "see src/main/java/utf8/FileReader.java, parseConfigurationFile"
    " and release-2.10.1-x86_64.tar.gz"
)


@pytest.fixture(scope="module")
def detector(spark):
    findings_df = extract_rule_findings(
        create_docs_df(spark, list(enumerate(RULE_MATCH_TEXTS)) + EDGE_CASE_ROWS)
    )
    rows_with_nulls = [
        (None, "Xy7Kq2Lm9Zp4Rt6W", None, True),
        ("a", None, "b", True),
        ("a", "value", "b", None),
    ]
    return train_detector(
        findings_df.union(
            spark.createDataFrame(
                rows_with_nulls * 2, findings_df.schema.simpleString()
            )
        )
    )


def find_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_findings_are_preserved_and_model_adds_only_likely_secrets(
    spark, detector
):
    long_text = (
        f"{generate_text(1, 50_000)} {TOKEN_WITHOUT_RULE}. The end{'.' * 500_000}"
    )
    rows = [
        *enumerate(RULE_MATCH_TEXTS),
        (10, long_text),
        (11, NON_SECRET_TEXT),
        *EDGE_CASE_ROWS,
    ]
    results = scan_secrets(create_docs_df(spark, rows), detector).collect()
    assert sort_rows(
        (row.doc_id, [span[:3] for span in row.findings if span.kind != "learned"])
        for row in results
    ) == sort_rows((doc_id, find_reference_spans(text or "")) for doc_id, text in rows)
    other_doc_spans = (
        span for row in results if row.doc_id not in (0, 1, 2) for span in row.findings
    )
    model_spans = [span for span in other_doc_spans if span.kind == "learned"]
    assert [long_text[span.start : span.end] for span in model_spans] == [
        TOKEN_WITHOUT_RULE
    ]


def test_detector_meets_recall_and_is_calibrated_on_unseen_examples(detector):
    candidates, labels = zip(*generate_training_examples(3000, seed=99))
    labels = np.array(labels)
    scores = detector.calibration.probabilities(detector.network.logits(candidates))
    flagged = scores >= detector.calibration.threshold
    assert flagged[labels].mean() >= 0.97 and flagged[~labels].mean() <= 0.03
    assert np.mean((scores - labels) ** 2) < 0.02


def test_calibration_lowers_threshold_to_meet_target_recall():
    labels = np.arange(20_000) % 2 == 0
    # For these two Gaussians, the true log-odds are twice the logit.
    logits = np.random.default_rng(0).normal(np.where(labels, 1, -1))
    low_recall, high_recall = (
        calibrate(logits, labels, np.ones(len(labels)), recall)
        for recall in (0.5, 0.99)
    )
    assert low_recall.threshold == 0.5 > high_recall.threshold
    assert high_recall.recall == pytest.approx(0.99, abs=1e-3)
    assert (high_recall.slope, high_recall.intercept) == pytest.approx((2, 0), abs=0.1)


def test_gradients_match_finite_differences():
    network = CharacterNetwork()
    network.parameters = [
        param.astype(np.float64) + 0.01 for param in network.parameters
    ]
    frames, candidate_indices = to_frames(
        [candidate for candidate, _ in generate_training_examples(6, seed=3)]
    )
    labels = candidate_indices % 2 == 0

    def compute_loss():
        return np.logaddexp(
            0, network.forward(frames)[0] * np.where(labels, -1, 1)
        ).mean()

    for param, gradient in zip(network.parameters, network.gradients(frames, labels)):
        loss_before = compute_loss()
        step = np.random.default_rng(0).normal(0, 1e-8, param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


def test_redaction_replaces_values_and_preserves_rows_and_schema(spark, detector):
    rows = [
        (1, f'a token = "{"ab12" * 8}" b {TOKEN_WITHOUT_RULE} c'),
        (2, NON_SECRET_TEXT),
        (None, None),
        (3, ""),
    ]
    docs = create_docs_df(spark, rows * 2).selectExpr("*", "-1L AS n_chars")
    redacted_df = redact_secrets(docs, detector)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (1, 'a token = "<SECRET>" b <SECRET> c', 33),
        (2, NON_SECRET_TEXT, len(NON_SECRET_TEXT)),
    ]
    assert sort_rows(
        redacted_df.select("doc_id", "text", "n_chars").collect()
    ) == sort_rows([*expected, (None, None, -1), (3, "", 0)] * 2)


def test_empty_input_returns_no_rows(spark, detector):
    assert scan_secrets(create_docs_df(spark, []), detector).collect() == []
