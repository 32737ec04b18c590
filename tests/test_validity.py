"""Test fast-path row validation, which skips parsing measures that are clearly positive."""

from datetime import date

from tillhouse.datasets import SALES
from tillhouse.operators.cleaning import IS_VALID, validate, validate_columns

# Synthetic input strings, some deliberately malformed.
PASSING_VALUES = [
    "1",
    "9.5",
    "1e2",
    "1e99",
    " 3",
    "+3",
    "0.5",
    ".5",
    "9e-1",
    "1-2",
    "1x",
    ":",
    "",
    None,
]
FAILING_VALUES = [
    "0",
    "-1",
    " -1",
    "+0",
    "0.0004",
    ".0001",
    "4e-4",
    "1E-99",
    "00",
    "0e5",
]


def raw_sales(books_of):
    day = date(2026, 3, 1)
    sales = [
        (n, day, f"S{n}", str(day), "A", None, text, "", text, "CASH")
        for n, text in enumerate(PASSING_VALUES + FAILING_VALUES)
    ]
    return books_of(sales=sales).raw(SALES)


def test_fast_path_validation_matches_full_parsing(books_of):
    raw_df = raw_sales(books_of)
    expected = [
        (n, n < len(PASSING_VALUES))
        for n in range(len(PASSING_VALUES + FAILING_VALUES))
    ]
    assert (
        sorted(validate(raw_df, SALES).select("row_seq", IS_VALID).collect())
        == expected
    )
    assert sorted(validate_columns(raw_df, SALES, ["row_seq"]).collect()) == expected
