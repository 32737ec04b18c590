"""Sparse suffix arrays for one shard of a corpus, stored in size-tiered levels.

A *window* is a substring of the minimum length that counts as a duplicate. Each window selects one
of its positions as its *anchor*, based only on its content, so equal windows select the same one.
Only suffixes that start at anchors are indexed, each truncated to the window length and stored with
its preceding bytes. Adjacent windows usually share an anchor, which makes the arrays about 40 times
smaller than full suffix arrays without missing a match. Matches are verified byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.batches import concat_ranges

# Columns of ``Suffixes.places``: document, variant, anchor offset, and the number of bytes its
# windows cover before and from the anchor. Span columns are document, variant, start and end.
DOC, VARIANT, AT, BEFORE, AFTER = range(5)
START, END = 2, 3


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous; -1 for the first."""
    differs = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[:, :-1])
    return np.concatenate(([-1], differs.argmax(axis=1)))


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, START], spans[:, VARIANT], spans[:, DOC]))]
    is_new_doc = np.append(True, (spans[1:, :START] != spans[:-1, :START]).any(axis=1))
    doc_offset = np.cumsum(is_new_doc) << 32
    max_end = np.maximum.accumulate(spans[:, END] + doc_offset) - doc_offset
    is_new_span = is_new_doc | np.append(True, spans[1:, START] > max_end[:-1])
    merged = spans[is_new_span]
    merged[:, END] = max_end[np.append(is_new_span[1:], True)]
    return merged


@dataclass(frozen=True)
class WindowConfig:
    """The window length and the derived length of the anchor string contained in each window."""

    window: int

    @property
    def anchor(self) -> int:
        return max(1, self.window // 5)

    @property
    def reach(self) -> int:
        """The maximum lookback: the number of bytes in a window that can precede its anchor."""
        return self.window - self.anchor


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchored suffixes. Each row of ``contexts`` has its anchor at column ``reach``
    and is zero-padded outside the anchor's windows."""

    geometry: WindowConfig
    contexts: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray | slice) -> Suffixes:
        return Suffixes(self.geometry, self.contexts[rows], self.places[rows])

    @staticmethod
    def concat(parts: Sequence[Suffixes]) -> Suffixes:
        return Suffixes(
            parts[0].geometry,
            np.concatenate([part.contexts for part in parts]),
            np.concatenate([part.places for part in parts]),
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Compress ``contexts`` and ``places``, the latter as mostly constant byte planes."""
        planes = self.places.view(np.uint8).T
        return zstandard.compress(self.contexts.tobytes()), zstandard.compress(
            planes.tobytes()
        )

    @staticmethod
    def unpack(config: WindowConfig, contexts: bytes, locations: bytes) -> Suffixes:
        rows = np.frombuffer(zstandard.decompress(contexts), np.uint8)
        rows = rows.reshape(-1, config.reach + config.window)
        planes = np.frombuffer(zstandard.decompress(locations), np.uint8).reshape(
            -1, len(rows)
        )
        return Suffixes(config, rows, planes.T.copy().view(np.int64))

    def prefixes(self, length: int) -> np.ndarray:
        """Return each suffix's first ``length`` bytes as a string NumPy can sort and search."""
        return _as_strings(
            self.contexts[:, self.geometry.reach : self.geometry.reach + length]
        )

    def sorted(self) -> Suffixes:
        """Return the suffix array. The sort merges runs, so two sorted arrays take linear time."""
        return self[np.argsort(self.prefixes(self.geometry.window), kind="stable")]

    def corpus_order(self) -> np.ndarray:
        return np.lexsort(
            (self.places[:, AT], self.places[:, VARIANT], self.places[:, DOC])
        )

    def copies(self) -> np.ndarray:
        """Return a mask of the suffixes whose windows exactly match those of an earlier suffix."""
        width = self.contexts.shape[1]
        buffers = [None, pa.py_buffer(self.contexts)]
        rows = pa.Array.from_buffers(pa.binary(width), len(self), buffers)
        context_ids = rows.dictionary_encode().indices.to_numpy().astype(np.int64)
        dedup_keys = (
            context_ids * width + self.places[:, BEFORE]
        ) * width + self.places[:, AFTER]
        order = self.corpus_order()
        is_duplicate = np.ones(len(self), bool)
        is_duplicate[order[np.unique(dedup_keys[order], return_index=True)[1]]] = False
        return is_duplicate


def covered_spans(locations: np.ndarray) -> np.ndarray:
    """Return the merged byte spans covered by the windows at ``locations``."""
    doc, variant, offset, before, after = locations.T
    return merge_spans(np.column_stack((doc, variant, offset - before, offset + after)))


def _flag_duplicate_windows(suffixes: Suffixes, is_new: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate windows, indexed by lookback (bytes before the anchor) and suffix.

    Two windows with the same lookback are equal if they share an LCP interval in both the suffix
    array and the equivalent array over the reversed bytes before the anchors. Duplicates among
    previously indexed suffixes have already been reported and are excluded.
    """
    window = suffixes.geometry.window
    max_lookback = suffixes.geometry.reach
    count = len(suffixes)
    ranks_and_lcps = []
    for rows in (
        suffixes.contexts[:, max_lookback:],
        suffixes.contexts[:, max_lookback - 1 :: -1],
    ):
        order = np.argsort(_as_strings(rows), kind="stable")
        ranks_and_lcps.append((np.argsort(order), _common_prefix_lengths(rows[order])))
    (rank_after, lcp_after), (rank_before, lcp_before) = ranks_and_lcps

    corpus_order = suffixes.corpus_order()
    longest_lookback = suffixes.places[corpus_order, BEFORE]
    shortest_lookback = window - suffixes.places[corpus_order, AFTER]
    is_duplicate = np.zeros((max_lookback + 1, count), bool)
    for lookback in range(max_lookback + 1):
        indices = corpus_order[
            (shortest_lookback <= lookback) & (lookback <= longest_lookback)
        ]
        after = np.cumsum(lcp_after < window - lookback)[rank_after[indices]]
        before = np.cumsum(lcp_before < lookback)[rank_before[indices]]
        window_ids = (
            pa.array(after * (count + 1) + before)
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Ids are assigned in order of appearance, so a first occurrence raises the running maximum.
        is_first = np.diff(np.maximum.accumulate(window_ids), prepend=-1) > 0
        earliest = indices[is_first][window_ids]
        is_duplicate[lookback, indices] = ~is_first & (
            is_new[indices] | is_new[earliest]
        )
    return is_duplicate


class TieredSuffixIndex:
    """An LSM-style index of suffix arrays, each level at most about half the size of the previous.

    Each suffix takes part in a logarithmic number of merges, and a batch is scanned against a
    logarithmic number of levels. Batches may arrive in any document order.
    """

    def __init__(self) -> None:
        self.levels: list[Suffixes] = []

    def add(self, batch: Suffixes) -> np.ndarray:
        """Index a batch and return the newly found duplicate spans, in it or in earlier batches."""
        batch = batch.sorted()
        candidates, level_matches = self._merge_scan(batch)
        spans = np.empty((0, 4), np.int64)
        should_index = np.ones(len(batch), bool)
        if len(candidates):
            combined = Suffixes.concat([batch[candidates], *level_matches])
            is_duplicate = _flag_duplicate_windows(
                combined, np.arange(len(combined)) < len(candidates)
            )
            window = batch.geometry.window
            max_lookback = batch.geometry.reach
            locations = combined.places.copy()
            duplicate_counts = is_duplicate.sum(axis=0)
            has_first_occurrence = (
                duplicate_counts <= locations[:, BEFORE] + locations[:, AFTER] - window
            )
            should_index[candidates] = has_first_occurrence[: len(candidates)]
            # Every window of a suffix contains its anchor, so the duplicates form a single span.
            locations[:, BEFORE] = max_lookback - is_duplicate[::-1].argmax(axis=0)
            locations[:, AFTER] = window - is_duplicate.argmax(axis=0)
            spans = covered_spans(locations[duplicate_counts > 0])
        self._push(batch[should_index])
        return spans

    def _merge_scan(self, batch: Suffixes) -> tuple[np.ndarray, list[Suffixes]]:
        """Return the indices of a sorted batch's rows whose anchor string occurs elsewhere, and
        the matching rows from each level."""
        anchors = batch.prefixes(batch.geometry.anchor)
        run_starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        distinct = anchors[run_starts]
        counts = np.diff(run_starts, append=len(batch))
        is_candidate, level_matches = counts > 1, []
        for level in self.levels:
            level_anchors = level.prefixes(batch.geometry.anchor)
            low = np.searchsorted(level_anchors, distinct)
            in_level = (
                level_anchors[np.minimum(low, len(level_anchors) - 1)] == distinct
            )
            high = np.searchsorted(level_anchors, distinct[in_level], "right")
            level_matches.append(
                level[concat_ranges(low[in_level], high - low[in_level])]
            )
            is_candidate |= in_level
        return np.flatnonzero(np.repeat(is_candidate, counts)), level_matches

    def _push(self, level: Suffixes) -> None:
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(level).bit_length()
        ):
            level = Suffixes.concat([self.levels.pop(), level]).sorted()
        if len(level):
            self.levels.append(level)
