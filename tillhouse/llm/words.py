"""Vectorized character classification and word splitting for batches of UTF-8 texts."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tillhouse.llm.batches import to_flat_bytes, lengths_to_offsets, from_flat_bytes

OTHER, LETTER, MARK, DIGIT = range(4)

_NUMBER_PUNCTUATION = np.frombuffer(b".,:/", np.uint8)


@cache
def _build_char_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(all_chars), np.uint8)
    for match in regex.finditer(r"(\p{L}+)|(\p{M}+)|(\p{N}+)", all_chars):
        classes[match.start() : match.end()] = match.lastindex
    return classes


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. ``data`` must be valid UTF-8."""
    table = _build_char_class_table()
    classes = np.frombuffer(bytearray(data).translate(table[:256].tobytes()), np.uint8)
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
    for size in (2, 3, 4):
        starts = multibyte_starts[sizes == size]
        code_points = data[starts].astype(np.int32) & (0x7F >> size)
        for offset in range(1, size):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        for offset in range(size):
            classes[starts + offset] = table[code_points]
    return classes


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words in a batch of texts. Word ``i`` is ``distinct[codes[i]]``."""

    distinct: pa.Array
    codes: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray
    text_offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters and marks, and numbers (``1,250.50``, ``3/4``, ``9:30``)."""
    data, offsets = to_flat_bytes(texts)
    classes = classify_bytes(data)
    classes[classes == MARK] = LETTER
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    between_digits = (
        np.flatnonzero((classes[:-2] == DIGIT) & (classes[2:] == DIGIT)) + 1
    )
    within_text = between_digits[
        ~is_boundary[between_digits] & ~is_boundary[between_digits + 1]
    ]
    classes[within_text[np.isin(data[within_text], _NUMBER_PUNCTUATION)]] = DIGIT

    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    in_word = classes != OTHER
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    encoded = from_flat_bytes(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Words(
        encoded.dictionary, codes, starts, ends, np.searchsorted(starts, offsets)
    )
