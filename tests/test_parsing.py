"""Test parsing of raw source strings. The malformed values are synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tillhouse.datasets import SALES, ColumnKind
from tillhouse.functions.amounts import floor_at_zero, percent_change
from tillhouse.functions.calendar import date_id, explode_date_range, year_week
from tillhouse.functions.parsing import NULL_MARKERS, parse_value
from tillhouse.operators.cleaning import clean

CASES = {
    ColumnKind.MONEY: {
        "12": Decimal("12"),
        " +12.345 ": Decimal("12.35"),
        "-0.005": Decimal("-0.01"),
        ".5": Decimal("0.5"),
        "7.": Decimal("7"),
        "1.5E2": Decimal("150"),
        "0" * 60 + "1": Decimal("1"),
        "0." + "3" * 80: Decimal("0.33"),
        "0e99": Decimal("0"),
        "1e-999999999": Decimal("0"),
        "9999999999.99": Decimal("9999999999.99"),
        **dict.fromkeys(
            [
                "9999999999.995",
                "1e999999999",
                "1e99999999999",
                "1,250.00",
                "Rs 40",
                "१२",
                "1 2",
                "\t1",
                "1\n",
                ".",
                "-",
                "1e",
                "1d",
                "0x10",
                "Infinity",
                "NaN",
                "1.#IND",
                "",
                None,
            ]
        ),
    },
    ColumnKind.QUANTITY: {
        "0.0005": Decimal("0.001"),
        "0.0004": Decimal("0"),
        "8901234567890": None,
    },
    ColumnKind.WHOLE: {
        "8.0": 8,
        "2.5": 3,
        "-2.5": -3,
        "2147483647": 2**31 - 1,
        "2147483647.5": None,
    },
    ColumnKind.DAY: {
        **dict.fromkeys(
            [
                "2026-01-05",
                "  2026-01-05",
                "2026-01-05T23:59:59-12:00",
                "2026-01-05 noon\nor so",
            ],
            date(2026, 1, 5),
        ),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2026-02-30",
                "2026-03",
                "2026",
                "2026-1-5",
                "05/01/2026",
                "0000-01-01",
                "2026-01-05x",
                "\t2026-01-05",
                "2026-01-05\n",
                "+2026-01-05",
                "12026-01-05",
                "",
                None,
            ]
        ),
    },
    ColumnKind.TEXT: {
        " NA": " NA",
        "na": "na",
        " ": " ",
        "007": "007",
        **dict.fromkeys(NULL_MARKERS),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_parses_strings_by_column_kind(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    raw_df = spark.createDataFrame([(text,) for text in CASES[kind]], "text string")
    assert (
        dict(raw_df.select("text", parse_value(col("text"), kind)).collect())
        == CASES[kind]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exponent_overflow_returns_null_without_raising(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    raw_df = spark.createDataFrame(
        ["1e2147483647", "12e2147483646", "-1e99999999999"], "string"
    )
    parsed_cols = (
        parse_value(col("value"), kind)
        for kind in (ColumnKind.MONEY, ColumnKind.QUANTITY, ColumnKind.WHOLE)
    )
    assert raw_df.select(*parsed_cols).collect() == [(None, None, None)] * 3


def test_dataset_supports_custom_date_pattern(books_of):
    raw_df = books_of(
        sales="S1,05/01/2026,A,,1,0,1,CASH\nS2,2026-01-05,A,,1,0,1,CASH"
    ).raw(SALES)
    valid_df = clean(raw_df, replace(SALES, day_pattern="dd/MM/yyyy")).select(
        "sale_id", "sale_date"
    )
    assert valid_df.collect() == [("S1", date(2026, 1, 5))]


def test_week_labels_and_date_ids_match_strftime(spark):
    start_date = date(1999, 12, 20)
    end_date = date(2029, 1, 10)
    dates_df = spark.range(1).select(
        explode_date_range(lit(start_date), lit(end_date)).alias("day")
    )
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    expected = [(day, f"{day:%Y-%W}", int(f"{day:%Y%m%d}")) for day in dates]
    assert (
        dates_df.select("day", year_week("day"), date_id("day")).collect() == expected
    )


def test_percent_change_is_exact_with_half_even_rounding(spark):
    pairs = [
        (Decimal(before), Decimal(after))
        for before in range(161)
        for after in range(70)
    ]
    pairs += [
        (Decimal("4000"), Decimal("4107")),
        (Decimal("0.001"), Decimal("999999999.999")),
        (Decimal("3200000000000000"), Decimal("3300000000000000.001")),
    ]
    df = spark.createDataFrame(pairs, "before decimal(22,3), after decimal(22,3)")
    changes_df = df.select("*", percent_change(df.before, df.after))
    for before, after, change in changes_df.collect():
        exact_change = (
            Fraction(after - before) / Fraction(before) * 100 if before else None
        )
        assert change == (
            None if exact_change is None else float(round(exact_change, 2))
        ), (before, after)


def test_floor_at_zero_preserves_nulls(spark):
    amounts_df = spark.createDataFrame([(-1,), (2,), (None,)], "amount int")
    assert amounts_df.select(floor_at_zero(amounts_df.amount)).collect() == [
        (0,),
        (2,),
        (None,),
    ]
