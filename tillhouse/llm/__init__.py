"""Operators for preparing text corpora for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. The following
rules apply unless an operator documents otherwise:

- Null text is treated as an empty string, and invalid UTF-8 is replaced with U+FFFD. Text is never
  truncated, regardless of length.
- Reports return one row per input row. Duplicate rows and null ``doc_id`` values are preserved,
  and empty input produces an empty result with the usual schema.
- Reports ignore all other input columns, regardless of name. Filters pass them through unchanged.
"""
