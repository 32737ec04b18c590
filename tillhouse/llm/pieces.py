"""Cache token ids per distinct piece of text for byte-level tokenizers.

These tokenizers pre-tokenize text with ``SPLIT_PATTERN`` and encode each match independently. Most
matches are common words, so caching their ids avoids nearly all of the encoding work.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    to_flat_bytes,
    to_list_array,
    to_python_strings,
    from_flat_bytes,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_LIST_TYPE = pa.list_(pa.int32())
# Each batch rebuilds the cache's hash table, so batches are larger here than elsewhere.
PIECE_BATCH_BYTES = 3 << 20
REMEMBERED_PIECES = 400_000
LONGEST_REMEMBERED_BYTES = 48

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_LETTER
# Leading bytes of all UTF-8 whitespace characters.
_MAY_START_SPACE = (_BYTES <= 0x20) | np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file on the driver. Relative names are resolved against ``folder``, which
    defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without changing ``SPLIT_PATTERN`` matches.

    A match always ends between a letter and a non-letter ASCII character, and always starts at a
    space followed by a non-whitespace character.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _IS_LETTER[data[:-1]] & _IS_OTHER_ASCII[data[1:]]
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_split[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
    is_split[offsets] = True
    return np.flatnonzero(is_split)


class PieceCache:
    """Text encoder that calls ``encode_pieces`` only for cache misses.

    Only short pieces are cached. Entries are never evicted, since the pieces seen first tend to be
    the most frequent.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        capacity: int = REMEMBERED_PIECES,
    ):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(texts)
        split_points = find_safe_split_points(data, offsets)
        n_cached = len(self._pieces)
        encoded = pa.concat_arrays(
            [self._pieces, from_flat_bytes(data, split_points)]
        ).dictionary_encode()
        misses = encoded.dictionary[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._encode_pieces(to_python_strings(misses))]
        )
        cacheable = np.flatnonzero(
            pc.binary_length(misses).to_numpy() <= LONGEST_REMEMBERED_BYTES
        )
        if len(to_cache := cacheable[: self._capacity - n_cached]):
            self._pieces = pa.concat_arrays([self._pieces, misses.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(n_cached + to_cache)])
        ids_by_piece = ids.take(encoded.indices[n_cached:])
        text_offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ]
        return to_list_array(ids_by_piece.values.to_numpy(), text_offsets)
