"""Credential detection and redaction.

Matches of three strict rules are always reported. Much looser patterns produce extra candidates,
and a character-level CNN (see ``secret_network``) scores both types of match in context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, pmod, xxhash64

from tillhouse.llm.batches import Batches, map_batches, to_python_strings, make_text_udf
from tillhouse.llm.documents import doc_id, valid_utf8_text, with_text
from tillhouse.llm.secret_examples import generate_training_examples
from tillhouse.llm.secret_network import (
    AFTER_CHARS,
    BEFORE_CHARS,
    Calibration,
    Candidate,
    CharacterNetwork,
    calibrate,
)
from tillhouse.llm.spans import SPAN_FIELDS, replace_spans, iter_matching_texts
from tillhouse.operators.joins import union_by_name
from tillhouse.runtime.scratch import materialize

# Rule name -> (regex whose capture group is the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
KINDS = (*RULES, LEARNED)
REDACTED = "<SECRET>"
MIN_RECALL = 0.98
MAX_TRAINING_FINDINGS = 1000

_GENERATED_FOR_TRAINING = 5000
_GENERATED_FOR_CALIBRATION = 1500
_TRAINING_STEPS = 600
_TOKEN_CHAR = "[A-Za-z0-9+/_.-]"
# Values after a credential-like name, after "Bearer", and in the userinfo part of a URL.
_NAMED_VALUE_PATTERNS = (
    r"""(?i:pass|pwd|secret|token|key|auth|credential)\w{0,6}["']? *[:=] *["']?([^\s"',;]{6,})""",
    r"(?i:bearer) ([A-Za-z0-9+/_.=-]{16,})",
    r"://[^\s:/@]+:([^\s/@]{4,})@",
)
# Long tokens are also candidates, unless they are plain words or plain numbers.
_LONG_TOKEN = re.compile(rf"{_TOKEN_CHAR}{{16,}}={{0,2}}")
_MIXED_CHARS_PATTERN = "[a-z][A-Z]|[A-Za-z][0-9]|[0-9][A-Za-z]"
_HAS_MIXED_CHARS = re.compile(_MIXED_CHARS_PATTERN).search
_PREFILTER_PATTERN = "|".join(
    (
        *(pattern for pattern, _ in RULES.values()),
        *_NAMED_VALUE_PATTERNS,
        f"{_TOKEN_CHAR}{{7}}(?:{_MIXED_CHARS_PATTERN})|(?:{_MIXED_CHARS_PATTERN}){_TOKEN_CHAR}{{7}}",
    )
)
_FINDINGS_TYPE = pa.list_(pa.struct(SPAN_FIELDS | {"score": pa.float64()}))
_CANDIDATES_TYPE = pa.list_(pa.struct(dict.fromkeys(Candidate._fields, pa.string())))


class _MatchSpan(NamedTuple):
    """Offsets of a match and of the value within it. Spans sort in reporting order."""

    start: int
    kind: int
    end: int
    value_start: int

    def candidate(self, text: str) -> Candidate:
        before = text[max(0, self.value_start - BEFORE_CHARS) : self.value_start]
        after = text[self.end : self.end + AFTER_CHARS]
        return Candidate(before, text[self.value_start : self.end], after)


def _find_rule_spans(text: str) -> list[_MatchSpan]:
    return [
        _MatchSpan(match.start(), kind, match.end(), match.start(1))
        for kind, (pattern, min_length) in enumerate(RULES.values())
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _find_heuristic_spans(text: str) -> set[_MatchSpan]:
    token_matches = (
        match for match in _LONG_TOKEN.finditer(text) if _HAS_MIXED_CHARS(match[0])
    )
    spans = [
        (match.start(), match.start() + len(match[0].rstrip(".")))
        for match in token_matches
    ]
    for pattern in _NAMED_VALUE_PATTERNS:
        spans += [match.span(1) for match in re.finditer(pattern, text, re.ASCII)]
    return {_MatchSpan(start, KINDS.index(LEARNED), end, start) for start, end in spans}


@dataclass(frozen=True)
class SecretDetector:
    network: CharacterNetwork
    calibration: Calibration

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[_MatchSpan, float]]]]:
        """Yield (row index, text, scored findings) for each text that passes the prefilter."""
        for row_idx, text in iter_matching_texts(texts, _PREFILTER_PATTERN):
            spans = [*_find_rule_spans(text), *_find_heuristic_spans(text)]
            spans.sort(key=lambda span: (span.start, -span.end, span.kind))
            logits = self.network.logits([span.candidate(text) for span in spans])
            findings, covered_end = [], 0
            for span, score in zip(
                spans, self.calibration.probabilities(logits).tolist()
            ):
                is_new_secret = (
                    score >= self.calibration.threshold and span.end > covered_end
                )
                if is_new_secret or KINDS[span.kind] != LEARNED:
                    findings.append((span, score))
                    covered_end = max(covered_end, span.end)
            yield row_idx, text, sorted(findings)


def extract_rule_findings(docs: DataFrame) -> DataFrame:
    """Return the strict rule matches in a corpus as labelled findings for ``train_detector``."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates_by_row = [[]] * len(texts)
        for row_idx, text in iter_matching_texts(
            texts, "|".join(pattern for pattern, _ in RULES.values())
        ):
            candidates_by_row[row_idx] = [
                span.candidate(text) for span in _find_rule_spans(text)
            ]
        return pa.array(candidates_by_row, _CANDIDATES_TYPE)

    candidates_col = make_text_udf(
        docs.sparkSession, extract_candidates, _CANDIDATES_TYPE
    )(valid_utf8_text())
    return docs.select(inline(candidates_col)).withColumn("is_secret", lit(True))


def _compute_logit_histogram(
    findings: DataFrame, network: CharacterNetwork
) -> list[tuple[float, bool, int]]:
    """Compute a histogram of the findings' logits, with at most 4,001 bins per label."""
    schema = pa.schema({"logit": pa.float64(), "is_secret": pa.bool_()})

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            candidates = list(
                zip(*(to_python_strings(batch[field]) for field in Candidate._fields))
            )
            bins = np.floor(network.logits(candidates).clip(-100, 100) * 20) / 20
            yield pa.record_batch([bins, batch["is_secret"]], schema)

    return sorted(
        map_batches(findings, score_batches, schema)
        .groupBy(*schema.names)
        .count()
        .collect()
    )


def train_detector(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    max_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretDetector:
    """Train and calibrate a detector on labelled findings plus synthetic examples.

    ``findings`` has the columns ``before``, ``value``, ``after`` and ``is_secret``. A quarter of the
    values are held out, all of which are used for calibration and threshold selection. At most
    ``max_findings`` of the remaining rows are used for training. Rows are deduplicated, and those
    with a null value or label are dropped. If there are no rows, only synthetic examples are used.
    """
    labelled_df = findings.select(*Candidate._fields, "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    labelled_df = materialize(labelled_df.fillna("").distinct())
    is_held_out = pmod(xxhash64("value"), lit(4)) == 0
    train_df = union_by_name(
        labelled_df.filter(~is_held_out & (col("is_secret") == label))
        .orderBy(xxhash64(*Candidate._fields))
        .limit(max_findings // 2)
        for label in (False, True)
    )
    examples = generate_training_examples(_GENERATED_FOR_TRAINING, seed=1)
    examples += [
        (Candidate(*fields), label) for *fields, label in sorted(train_df.collect())
    ]
    candidates, labels = zip(*examples)
    network = CharacterNetwork()
    network.fit(candidates, np.array(labels), _TRAINING_STEPS)

    candidates, labels = zip(
        *generate_training_examples(_GENERATED_FOR_CALIBRATION, seed=2)
    )
    held_out = [
        (logit, label, 1) for logit, label in zip(network.logits(candidates), labels)
    ]
    held_out += _compute_logit_histogram(labelled_df.filter(is_held_out), network)
    return SecretDetector(
        network, calibrate(*map(np.array, zip(*held_out)), min_recall)
    )


def scan_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Return ``doc_id`` and its ``findings`` (``kind``, ``start``, ``end`` and model ``score``).

    Findings are sorted by start offset, then in ``KINDS`` order. A learned finding contained in
    another finding is omitted. Null and empty texts have no findings. Duplicate rows and null ids
    are scanned as usual, other columns are ignored, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings_by_row = [[]] * len(texts)
        for row_idx, _, findings in detector.scan(texts):
            findings_by_row[row_idx] = [
                (KINDS[span.kind], span.start, span.end, score)
                for span, score in findings
            ]
        return pa.array(findings_by_row, _FINDINGS_TYPE)

    findings_col = make_text_udf(docs.sparkSession, scan_batch, _FINDINGS_TYPE)(
        valid_utf8_text()
    )
    return docs.select(doc_id(), findings_col.alias("findings"))


def redact_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Replace each detected secret value with ``REDACTED``, preserving all rows and columns."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, text, findings in detector.scan(texts):
            if findings:
                redacted_texts[row_idx] = replace_spans(
                    text,
                    [(span.value_start, span.end, REDACTED) for span, _ in findings],
                )
        return pa.array(redacted_texts, pa.string())

    redacted_col = make_text_udf(docs.sparkSession, redact_batch, pa.string())(
        valid_utf8_text()
    )
    return with_text(docs, coalesce(redacted_col, "text"))
