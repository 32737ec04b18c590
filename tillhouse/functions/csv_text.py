"""Column functions for splitting CSV text into records and fields.

A field that starts with a double quote may contain commas, line breaks and escaped (doubled)
quotes. Other quotes, backslashes and lone carriage returns are treated as literals. All quantifiers
are possessive, so matching runs in linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?>"{_INSIDE_QUOTES}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the text contains an unterminated quoted field."""
    return text.contains('"') & ~text.rlike(rf"\A(?:{_RECORD}\r?\n)*+{_RECORD}\z")


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    records = regexp_extract_all(text, lit(rf"\G({_RECORD})(?:\r?\n|\z)"), 1)
    return array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, preserving whitespace."""
    quoted_pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'

    def unquote(field: Column) -> Column:
        content = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
        unquoted = concat(content, regexp_extract(field, quoted_pattern, 2))
        return when(field.startswith('"'), unquoted).otherwise(field)

    fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"), 1)
    has_quotes = record.contains('"')
    return when(has_quotes, transform(fields, unquote)).otherwise(split(record, ","))
