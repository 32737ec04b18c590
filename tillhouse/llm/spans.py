"""Text span helpers for scanners: prefiltering texts and replacing matched spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Span offsets are in code points, and the end is exclusive.
SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for texts matching ``pattern``, using Arrow's linear-time regex."""
    matches = pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    for row_idx in np.flatnonzero(matches).tolist():
        yield row_idx, texts[row_idx].as_py()


def replace_spans(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits. Overlapping spans merge and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
