"""Test licence scans against a naive word search and SPDX expressions against known results."""

import re

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows
from tillhouse.llm.license_expressions import ExpressionError, evaluate, to_postfix
from tillhouse.llm.licenses import BASE_PHRASES, scan_licenses

LICENSE_CASES = {
    "CC-BY\ncc_by, cc cc by by": ("permissive", ["cc-by"]),
    "Licensed under CC BY-NC 4.0.": ("restricted", ["cc-by-nc"]),
    "the GNU Lesser General Public License": ("weak-copyleft", ["lgpl"]),
    "© MIT Licence. ALL RIGHTS\n * RESERVED": ("proprietary", ["mit", "reserved"]),
    "/* é SPDX-License-Identifier: (GPL-2.0+ OR MIT) AND Zlib */": (
        "permissive",
        ["mit", "zlib"],
    ),
    "<!-- SPDX-License-Identifier: Apache-2.0 -->": ("permissive", ["apache"]),
    "SPDX-License-Identifier: MIT OR\nApache-2.0": ("unknown", ["unknown"]),
    "SPDX-License-Identifier: ISC Copyright (c) the authors": ("permissive", ["isc"]),
    "(see SPDX-License-Identifier: (MPL-2.0 OR GPL-3.0)) below": (
        "weak-copyleft",
        ["mpl"],
    ),
    "SPDX-License-Identifier: Zlib. And now the text": ("permissive", ["zlib"]),
    "SPDX-License-Identifier: Apache 2.0 AND GPL-3.0": ("unknown", ["unknown"]),
    "acc by, cc bye, cc\xa0by, écc by, a license expression, submit license": (
        None,
        [],
    ),
}


def find_base_phrases(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in BASE_PHRASES.items()]
    return len(words), [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_finds_all_occurrences_and_combines_notices(spark):
    rows = list(enumerate(LICENSE_CASES)) + EDGE_CASE_ROWS + [(100, "cc by " * 5000)]
    reports = scan_licenses(create_docs_df(spark, rows)).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_words,
            [
                (notice.word, notice.label)
                for notice in row.notices
                if notice.kind == "base"
            ],
        )
        for row in reports
    ) == sort_rows((doc_id, *find_base_phrases(text)) for doc_id, text in rows)
    licenses_by_id = {row.doc_id: (row.terms, row.binding) for row in reports}
    assert [licenses_by_id[case_id] for case_id in range(len(LICENSE_CASES))] == list(
        LICENSE_CASES.values()
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.notices) for row in reports
    )


def test_to_postfix_respects_operator_precedence():
    assert (
        " ".join(to_postfix("a OR b AND c WITH d OR e")) == "a b c d with and or e or"
    )
    assert " ".join(to_postfix("(a or b) and c")) == "a b or c and"


@pytest.mark.parametrize(
    ("expression", "terms", "families"),
    [
        ("MIT OR GPL-3.0-only AND MPL-2.0", "permissive", ("mit",)),
        ("(MIT OR GPL-3.0-only) AND MPL-2.0", "weak-copyleft", ("mit", "mpl")),
        ("GPL-2.0 WITH Classpath-exception-2.0", "weak-copyleft", ("gpl",)),
        ("GPL-2.0 WITH Font-exception-2.0", "strong-copyleft", ("gpl",)),
        ("CC-BY-NC-SA-4.0 OR LicenseRef-own", "restricted", ("cc-by-nc-sa",)),
        ("MITRE", "unknown", ("unknown",)),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000, "permissive", ("isc",), id="deeply nested"
        ),
    ],
)
def test_expression_evaluates_to_least_restrictive_option(expression, terms, families):
    obligation, _ = evaluate(expression)
    assert (obligation.terms, obligation.families) == (terms, families)


@pytest.mark.parametrize(
    "text", ["", "MIT ISC", "AND MIT", "(MIT", "MIT)", "()", "(a OR b) WITH c"]
)
def test_rejects_malformed_expression(text):
    with pytest.raises(ExpressionError):
        evaluate(text)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_docs_df(spark, [])).collect() == []
