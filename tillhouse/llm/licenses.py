"""Detect licence notices and identifier tags in a single Aho-Corasick pass.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching
runs on the word sequence, so punctuation and line breaks within a phrase are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cache, reduce
from operator import and_

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import to_python_strings, make_text_udf
from tillhouse.llm.documents import doc_id, valid_utf8_text
from tillhouse.llm.license_expressions import (
    ExpressionError,
    Obligation,
    evaluate,
    extract_leading_expression,
)

# Phrases whose counts and positions are reported, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Additional phrases for each licence family. "license" also matches the spelling "licence".
NOTICES = {
    "agpl": ("affero general public license", "gnu agpl", "agplv3"),
    "apache": ("apache license", "apache software license", "apache org licenses"),
    "bsd": (
        "bsd license",
        "clause bsd",
        "redistribution and use in source and binary forms",
    ),
    "bsl": ("boost software license",),
    "cc-by": ("creative commons attribution", "creativecommons org licenses by"),
    "cc-by-nc": (
        "cc by nc",
        "attribution noncommercial",
        "creativecommons org licenses by nc",
    ),
    "cc-by-nc-nd": ("cc by nc nd",),
    "cc-by-nc-sa": ("cc by nc sa",),
    "cc-by-nd": (
        "cc by nd",
        "attribution noderivatives",
        "creativecommons org licenses by nd",
    ),
    "cc-by-sa": (
        "cc by sa",
        "attribution sharealike",
        "creativecommons org licenses by sa",
    ),
    "cc0": ("cc0 1 0", "creative commons zero"),
    "epl": ("eclipse public license",),
    "gfdl": ("gnu free documentation license",),
    "gpl": ("gnu general public license", "gnu gpl", "gplv2", "gplv3"),
    "isc": ("isc license",),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "gnu lgpl",
    ),
    "mit": ("mit license", "permission is hereby granted free of charge to any person"),
    "mpl": ("mozilla public license",),
    "proprietary": (
        "proprietary and confidential",
        "unauthorized copying of this file",
    ),
    "public-domain": (
        "released into the public domain",
        "dedicated to the public domain",
    ),
    "unlicense": ("this is free and unencumbered software",),
}
# Tags that are followed by a colon and a licence expression.
TAGS = ("spdx license identifier", "license expression", "packagelicensedeclared")
# Confidence that a text declares a licence, by kind of evidence.
CONFIDENCE = {"base": 0.6, "notice": 0.9, "tag": 0.99, "broken tag": 0.5}

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()
_TAG_VALUE = re.compile(rb"[ \t]*:((?:[ \t()]|[A-Za-z0-9][A-Za-z0-9.+-]*)*)")
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "kind": pa.string(), "label": pa.string()})
        ),
        "terms": pa.string(),
        "binding": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


@cache
def _build_automaton() -> ahocorasick.Automaton:
    phrase_metadata = dict.fromkeys(TAGS, ("tag", ""))
    for label, phrases in NOTICES.items():
        for phrase in phrases:
            phrase_metadata[phrase] = phrase_metadata[
                phrase.replace("license", "licence")
            ] = ("notice", label)
    phrase_metadata |= {
        phrase: ("base", label) for phrase, label in BASE_PHRASES.items()
    }
    automaton = ahocorasick.Automaton()
    for phrase, metadata in phrase_metadata.items():
        automaton.add_word(f" {phrase} ", (len(phrase.split()), *metadata))
    automaton.make_automaton()
    return automaton


def _find_phrases(words: list[bytes]) -> Iterator[tuple[int, int, str, str]]:
    """Yield the start word index, exclusive end word index, kind and label of each match."""
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    prev_end = word_count = 0
    for end, (length, kind, label) in _build_automaton().iter(line):
        word_count += line.count(" ", prev_end, end)
        prev_end = end
        yield word_count - length, word_count, kind, label


def _parse_tag(line: str) -> tuple[Obligation, str, list[str]]:
    try:
        obligation, families = evaluate(extract_leading_expression(line))
    except ExpressionError:
        return Obligation.of("unknown"), "broken tag", ["unknown"]
    return obligation, "tag", sorted(families)


def _scan_text(text: bytes) -> tuple:
    words = text.translate(_NORMALISATION_TABLE).split()
    notices, obligations, word_ends, max_end = [], [], None, 0
    for start, end, kind, label in sorted(
        _find_phrases(words), key=lambda hit: (hit[0], -hit[1])
    ):
        if kind != "tag":
            notices.append((start, kind, label))
            # A match nested in a longer one ("lesser general public license") adds no obligation.
            if end > max_end:
                obligations.append(Obligation.of(label))
                max_end = end
            continue
        word_ends = word_ends or [word.end() for word in _WORD.finditer(text)]
        if tag_match := _TAG_VALUE.match(text, word_ends[end - 1]):
            obligation, kind, labels = _parse_tag(tag_match[1].decode())
            obligations.append(obligation)
            notices += [(start, kind, label) for label in labels]
    if not notices:
        return len(words), [], None, [], 0.0
    combined = reduce(and_, obligations)
    uncertainty = math.prod(
        1 - CONFIDENCE[kind] for kind in sorted({kind for _, kind, _ in notices})
    )
    return len(words), notices, combined.terms, combined.families, 1 - uncertainty


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each document for licence notices and tags.

    Returns ``doc_id``, ``n_words`` and ``notices``, each with a zero-based starting ``word`` index,
    a ``kind`` and a ``label``. All declarations in a text apply together, and each expression
    resolves to its least restrictive option: ``binding`` lists the applicable licence families and
    ``terms`` is the category of the most restrictive. ``score`` is the confidence (0 to 1) that the
    text declares any licence.

    Texts without a notice, including null or empty ones, get null terms and a score of 0. Prose
    after a tag's expression is ignored, and an unparseable tag counts as an unknown licence.
    Duplicate rows and null ids are processed normally, extra columns are ignored, and empty input
    returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_scan_text, to_python_strings(texts.cast(pa.binary()))), _REPORT_TYPE
        )

    report = make_text_udf(docs.sparkSession, scan_batch, _REPORT_TYPE)(
        valid_utf8_text()
    )
    return docs.select(doc_id(), report.alias("report")).select("doc_id", "report.*")
