"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that it re-encodes to the same pair in isolation. Each prefix therefore has exactly one
valid last token: the one compatible with the last token of the prefix that precedes it. A prefix
table stores these tokens, so any prefix can be encoded by backtracking. Later bytes never change
existing entries, so appends are exact and edits only recompute the table from the edit onwards.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Mapping
from functools import lru_cache
from os.path import commonprefix

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tillhouse.llm.batches import (
    Batches,
    to_flat_bytes,
    map_batches,
    split_batches,
    from_flat_bytes,
    make_text_udf,
)
from tillhouse.llm.documents import doc_id, valid_utf8_text
from tillhouse.llm.pieces import (
    ID_LIST_TYPE,
    PIECE_BATCH_BYTES,
    SPLIT_PATTERN,
    PieceCache,
)

_SPLITTER = regex.compile(SPLIT_PATTERN)
_PAIR_CACHE_SIZE = 1 << 18
_ENCODED_TYPE = pa.struct({"ids": pa.binary(), "decoded": pa.binary()})
_REVISIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "revision": pa.int32(), "ids": pa.binary()}
)


class Vocabulary:
    """A ranked BPE vocabulary of all 256 bytes plus merges of two lower-ranked tokens.

    Bytes are stored as Latin-1 strings because the Aho-Corasick automaton searches strings.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens_by_rank.get, range(self._size)), pa.binary())
        self._longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        self._verdicts: dict[int, bool] = {}
        self._endings = ahocorasick.Automaton()
        for token in sorted(self._ranks, key=self._ranks.get):
            if len(token) > 1:
                self._learn_merge(token)
            self._endings.add_word(token, (self._ranks[token], len(token)))
        self._endings.make_automaton()

    @classmethod
    def parse(cls, rank_file: bytes) -> Vocabulary:
        """Parse a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def _learn_merge(self, token: str) -> None:
        """Find and record the pair that merges into ``token``, given the merges learned so far."""
        rank = self._ranks[token]
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            pair = self._ranks.get(parts[0]), self._ranks.get(parts[1])
            parts_known = all(
                len(part) == 1 or part_rank in self._halves
                for part, part_rank in zip(parts, pair)
            )
            if parts_known and self._stay_apart(*pair):
                self._halves[rank], self._merges[pair] = pair, rank
                return
        raise ValueError(f"Token {rank} is not a merge of two tokens of lower rank")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge crosses their boundary.

        Merges next to the boundary are undone in reverse order. The newly adjacent tokens must not
        merge earlier than the merge just undone. On equal ranks, the leftmost merge applies first.
        """
        rank_limit = self._size
        while self._merges.get((left, right), rank_limit) >= rank_limit:
            left_merge_rank = left if left in self._halves else -1
            right_merge_rank = right if right in self._halves else -1
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def extend(
        self, prefix_table: list[tuple[int, int]], piece: str
    ) -> list[tuple[int, int]]:
        """Extend ``prefix_table`` in place with the rank and length of each prefix's last token."""
        pair_cache = self._verdicts
        vocab_size = self._size
        n_filled = len(prefix_table)
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        scan_start = max(0, n_filled - self._longest) if n_filled else 0
        for end, token in self._endings.iter(piece, scan_start):
            if end < n_filled:
                continue
            rank, length = token
            if length <= end:
                prev_rank = prefix_table[end - length][0]
                is_compatible = pair_cache.get(prev_rank * vocab_size + rank)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_rank * vocab_size + rank] = (
                        self._stay_apart(prev_rank, rank)
                    )
                if not is_compatible:
                    continue
            prefix_table.append(token)
            n_filled += 1
        return prefix_table

    def encode(self, text: str) -> list[int]:
        """Return the token IDs of ``text``, encoding each split pattern match independently."""
        ids = []
        for piece in _SPLITTER.findall(text):
            ids += _backtrack_token_ids(self.extend([], _to_byte_string(piece)))
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs, delimited by ``offsets``, to bytes."""
        if (
            ids.max(initial=0) >= self._size
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        data, token_offsets = to_flat_bytes(tokens)
        return from_flat_bytes(data, token_offsets[offsets]).view(pa.binary())


def _to_byte_string(piece: str) -> str:
    return piece if piece.isascii() else piece.encode().decode("latin-1")


def _backtrack_token_ids(prefix_table: list[tuple[int, int]]) -> list[int]:
    ids, end = [], len(prefix_table)
    while end:
        rank, length = prefix_table[end - 1]
        ids.append(rank)
        end -= length
    ids.reverse()
    return ids


class EditableEncoding:
    """An incremental encoding that stays exact across edits, using one prefix table per piece."""

    # The split pattern looks ahead at most two characters past the end of a match.
    _LOOKAHEAD = 2

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self._vocabulary, self.text = vocabulary, ""
        self._ends = np.empty(0, np.int64)
        self._tables: list[list[tuple[int, int]]] = []
        self.append(text)

    @property
    def ids(self) -> list[int]:
        return [rank for table in self._tables for rank in _backtrack_token_ids(table)]

    def append(self, suffix: str) -> None:
        self.replace(len(self.text), len(self.text), suffix)

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Replace ``text[start:end]``, re-encoding only until the piece boundaries realign."""
        old_text = self.text
        shift = len(replacement) - (end - start)
        self.text = old_text[:start] + replacement + old_text[end:]
        start_idx = int(np.searchsorted(self._ends, start - self._LOOKAHEAD, "right"))
        stop_idx, ends, tables = len(self._ends), [], []
        for match in _SPLITTER.finditer(self.text, self._start_of(start_idx)):
            idx = start_idx + len(ends)
            piece = _to_byte_string(match[0])
            prefix_table = []
            if idx < len(self._ends):
                old_piece = _to_byte_string(
                    old_text[self._start_of(idx) : self._ends[idx]]
                )
                prefix_table = self._tables[idx][
                    : len(commonprefix((old_piece, piece)))
                ]
            ends.append(match.end())
            tables.append(self._vocabulary.extend(prefix_table, piece))
            old_idx = int(np.searchsorted(self._ends, match.end() - shift))
            if (
                old_idx < len(self._ends)
                and end <= self._ends[old_idx] == match.end() - shift
            ):
                stop_idx = old_idx + 1
                break
        self._tables[start_idx:stop_idx] = tables
        parts = (
            self._ends[:start_idx],
            np.array(ends, np.int64),
            self._ends[stop_idx:] + shift,
        )
        self._ends = np.concatenate(parts)

    def _start_of(self, piece_idx: int) -> int:
        return int(self._ends[piece_idx - 1]) if piece_idx else 0


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> tuple[Vocabulary, PieceCache]:
    """Return the worker's vocabulary and piece cache, which are reused across tasks."""
    vocabulary = Vocabulary.parse(rank_file)

    def encode_pieces(pieces: Iterable[str]) -> pa.ListArray:
        return pa.array([vocabulary.encode(piece) for piece in pieces], ID_LIST_TYPE)

    return vocabulary, PieceCache(encode_pieces)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode each document without special tokens, then decode the token IDs back to bytes.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (packed little-endian uint32) and the ``decoded``
    bytes. Null or empty text has no tokens. Runtime is linear in text length, even for a single
    very long word. Duplicate rows and null document IDs are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode_batch(texts: pa.Array) -> pa.Array:
        vocabulary, piece_cache = _get_codec(ranks_broadcast.value)
        id_lists = piece_cache(texts)
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_numpy()
        packed_ids = from_flat_bytes(ids, offsets * ids.itemsize).view(pa.binary())
        return pa.StructArray.from_arrays(
            [packed_ids, vocabulary.decode(ids, offsets)], type=_ENCODED_TYPE
        )

    encoded = make_text_udf(
        docs.sparkSession, encode_batch, _ENCODED_TYPE, PIECE_BATCH_BYTES
    )(valid_utf8_text())
    return docs.select(doc_id(), encoded.alias("encoded")).selectExpr(
        "doc_id", "length(encoded.ids) div 4 AS n_tokens", "encoded.*"
    )


def encode_revisions(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Return token ``ids`` for each original text (``revision`` 0) and after each successive edit.

    ``edits`` is an array of structs, each replacing the code points from ``start`` to ``end`` with
    ``new``. Only the text around an edit is re-encoded. Positions that are null or past the end
    resolve to the end of the text, allowing appends. A null edit is a no-op. Rows are handled as in
    ``encode_documents``.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(rank_file)

    def apply_edits(batches: Batches) -> Batches:
        for row in (
            row for batch in split_batches(batches) for row in batch.to_pylist()
        ):
            encoding = EditableEncoding(
                _get_codec(ranks_broadcast.value)[0], row["text"]
            )
            for revision, edit in enumerate([None, *(row["edits"] or ())]):
                if edit:
                    length, bounds = len(encoding.text), (edit["start"], edit["end"])
                    start, end = sorted(
                        length if p is None else min(max(p, 0), length) for p in bounds
                    )
                    encoding.replace(start, end, edit["new"] or "")
                ids = np.array(encoding.ids, "<u4").tobytes()
                yield pa.record_batch(
                    [[row["doc_id"]], [revision], [ids]], _REVISIONS_SCHEMA
                )

    input_df = docs.select(doc_id(), valid_utf8_text().alias("text"), "edits")
    return map_batches(input_df, apply_edits, _REVISIONS_SCHEMA)


def decode_documents(encoded_df: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode the ``ids`` produced by ``encode_documents``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string, and incomplete UTF-8 sequences decode to U+FFFD.
    Out-of-vocabulary token IDs raise an error.
    """
    ranks_broadcast = encoded_df.sparkSession.sparkContext.broadcast(rank_file)

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(packed_ids)
        return _get_codec(ranks_broadcast.value)[0].decode(
            data.copy().view("<u4"), offsets // 4
        )

    ids = coalesce("ids", lit(b""))
    decoded = make_text_udf(encoded_df.sparkSession, decode_batch, pa.binary())(ids)
    return encoded_df.select(
        doc_id(), make_valid_utf8(decoded.cast("string")).alias("text")
    )
