"""Test the NumPy word splitter against a reference regular expression."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.batches import MAX_BATCH_ROWS, iter_batch_slices
from tillhouse.llm.templates import NAME, NUMBER, UNIT, WORD, canonicalise
from tillhouse.llm.words import split_words


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("1.,a é\u0301٣"), min_size=2, max_size=5))
def test_split_words_matches_regex_and_respects_text_boundaries(texts):
    words = split_words(pa.array(texts)[1:])
    actual = words.distinct.take(words.codes).to_pylist()
    offsets = words.text_offsets
    pattern = r"[\p{L}\p{M}]+|\p{N}+(?:[.,:/]\p{N}+)*"
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == [
        regex.findall(pattern, text) for text in texts[1:]
    ]
    assert len(canonicalise(pa.array(texts)[1:]).canonical) == len(actual)


def test_abbreviation_is_unit_only_after_number_in_same_text():
    kinds = canonicalise(
        pa.array(["The Smiths ran 5km in m Hours, or two", "km"])
    ).kinds
    assert list(kinds) == [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        UNIT,
        WORD,
        NUMBER,
        WORD,
    ]


def test_batch_slices_respect_byte_and_row_limits_and_cover_all_texts():
    texts = pa.array(["ab", "cd", "too long", "e"] + [""] * MAX_BATCH_ROWS)
    assert [
        len(texts[batch_slice]) for batch_slice in iter_batch_slices(texts, max_bytes=4)
    ] == [2, 1, MAX_BATCH_ROWS, 1]
