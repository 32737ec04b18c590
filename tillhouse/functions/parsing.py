"""Parse source strings into typed values. Invalid input yields null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, try_to_date, when

from tillhouse.datasets import ColumnKind
from tillhouse.functions.amounts import MONEY, QUANTITY

# Placeholders that spreadsheets and data tools write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are more lenient than the source format (they accept non-ASCII digits, tabs and
# dates without a day), so values are validated against these patterns before casting.
_DIGITS = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_DIGITS} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_DIGITS}[eE][+-]?+[0-9]++ *+\z"
_ISO_DATE = r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"

# Magnitudes outside these bounds round to zero or overflow in every type parsed here. Checking them
# first stops the cast from expanding an exponent such as e999999999, which can fail the job.
_NEGLIGIBLE, _ENORMOUS = 1e-9, 1e13


def read_text(text: Column) -> Column:
    """Replace null markers with null, leaving other text unchanged."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    number = text.try_cast(decimal_type)
    abs_value = F.abs(text.try_cast("double"))
    return when(text.rlike(_PLAIN_NUMBER), number).when(
        text.rlike(_SCIENTIFIC_NUMBER),
        when(abs_value < _NEGLIGIBLE, lit(0).cast(decimal_type)).when(
            abs_value < _ENORMOUS, number
        ),
    )


def may_be_below_one(text: Column) -> Column:
    """Check, without parsing, whether the text could be a number less than 1.

    Text that starts with 1-9 and has no minus sign is either at least 1 or invalid.
    """
    return (text < "1") | (text >= ":") | text.contains("-")


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date, in ISO format by default. A time after an ISO date never shifts the day."""
    if date_format:
        return try_to_date(trim(text), date_format)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_value(
    text: Column, kind: ColumnKind, date_format: str | None = None
) -> Column:
    """Parse text into the data type of the given column kind."""
    if kind is ColumnKind.DAY:
        return parse_date(text, date_format)
    if kind is ColumnKind.MONEY:
        return parse_decimal(text, MONEY)
    if kind is ColumnKind.QUANTITY:
        return parse_decimal(text, QUANTITY)
    if kind is ColumnKind.WHOLE:
        return parse_decimal(text, "decimal(10,0)").try_cast("int")
    return read_text(text)
