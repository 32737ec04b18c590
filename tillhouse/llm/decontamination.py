"""Detect benchmark questions in a corpus, even when their numbers, names or units have changed.

Documents and benchmark items are split into sliding windows, both verbatim and as templates in
which each value, however many words it spans, becomes one slot. Windows are joined on their hash.
Matches with the same offset between document and item form an alignment, which is accepted only if
its substitutions are consistent: item values should map one-to-one to document values.

A window that is mostly slots would cause false positives, so it is extended until it has enough
literal words. An item with too few literal words overall is matched on its entire template.

A Bloom filter of the benchmark windows eliminates nearly all corpus windows before the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.documents import pack_with_row_key, row_key, valid_utf8_text
from tillhouse.llm.templates import Tokens, canonicalise
from tillhouse.operators.joins import join_dimension
from tillhouse.runtime.scratch import materialize

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_TOKEN_TYPE = pa.struct(
    {"fill": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64()}
)
# ``at`` is the window's token offset. ``head`` hashes its prefix of up to ``rule.window`` tokens.
_WINDOWS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_words": pa.int64(),
        "at": pa.int64(),
        "window": pa.int64(),
        "head": pa.int64(),
        "tokens": pa.list_(_TOKEN_TYPE),
    }
)
# Takes tokens and yields (window size, start indices) for the windows to extract.
_WindowSelector = Callable[[Tokens], Iterator[tuple[int, np.ndarray]]]


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matches must cover at least ``min_words`` words or a ``min_coverage`` fraction of the item.
    Items shorter than ``window`` are matched in full. Items shorter than ``shortest_item`` are
    skipped to avoid chance matches. Template windows are extended until their literal word count
    reaches half of ``window``. Items with no literal words are only matched verbatim, since any
    list of similar values would fit their template.
    """

    window: int = 8
    shortest_item: int = 4
    min_words: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.8


def _hash_windows(tokens: Tokens, token_indices: np.ndarray) -> np.ndarray:
    """Compute the polynomial rolling hash of each window (one row of ``token_indices``).

    Equivalent to applying ``h = (h + token_hash) * _HASH_MULTIPLIER`` for each token.
    """
    powers = np.cumprod(np.full(token_indices.shape[1], _HASH_MULTIPLIER, np.uint64))
    return (tokens.hashes[token_indices] @ powers[::-1]).view(np.int64)


def _build_window_batch(
    batch: pa.RecordBatch, tokens: Tokens, token_indices: np.ndarray, rule: MatchRule
) -> pa.RecordBatch:
    """Build a record batch with one row per window in ``token_indices``."""
    n_windows, window_size = token_indices.shape
    row_indices = np.searchsorted(tokens.text_offsets, token_indices[:, 0], "right") - 1
    word_offsets = tokens.bounds[tokens.text_offsets]
    fields = (
        tokens.fills[token_indices].view(np.int64),
        tokens.bounds[token_indices] - word_offsets[row_indices, None],
        tokens.bounds[token_indices + 1] - word_offsets[row_indices, None] - 1,
    )
    token_structs = pa.StructArray.from_arrays(
        [field.ravel() for field in fields], type=_TOKEN_TYPE
    )
    columns = [
        batch["doc_id"].take(row_indices),
        batch["text_hash"].take(row_indices),
        np.diff(word_offsets)[row_indices],
        token_indices[:, 0] - tokens.text_offsets[row_indices],
        _hash_windows(tokens, token_indices),
        _hash_windows(tokens, token_indices[:, : rule.window]),
        to_list_array(token_structs, np.arange(n_windows + 1) * window_size),
    ]
    return pa.record_batch(columns, _WINDOWS_SCHEMA)


def _extract_windows(
    docs: DataFrame, select_windows: _WindowSelector, rule: MatchRule
) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Batches:
        template = canonicalise(batch["text"])
        for tokens, is_template in (
            (template.as_written(), False),
            (template.with_slots(), True),
        ):
            offsets = tokens.text_offsets
            for size, starts in select_windows(tokens):
                token_indices = starts[:, None] + np.arange(size)
                # A template window with no slots would duplicate the verbatim window.
                is_valid = (
                    np.count_nonzero(tokens.fills[token_indices], axis=1) >= is_template
                )
                is_valid &= (
                    starts + size <= offsets[np.searchsorted(offsets, starts, "right")]
                )
                if is_valid.any():
                    yield _build_window_batch(
                        batch, tokens, token_indices[is_valid], rule
                    )

    def process_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield from process_batch(batch)

    keyed_df = docs.select(row_key(), valid_utf8_text().alias("text")).select(
        "row_key.*", "text"
    )
    return map_batches(keyed_df, process_partition, _WINDOWS_SCHEMA)


def _compute_item_spans(tokens: Tokens, rule: MatchRule) -> np.ndarray:
    """Return the start and stop indices of the benchmark items' windows.

    A window with too few literal words is extended separately to the right and to the left, so
    that a partial copy of an item is covered up to both ends.
    """
    min_literals = (rule.window + 1) // 2
    literal_cumsum = lengths_to_offsets(tokens.fills == 0)
    item_starts = tokens.text_offsets[:-1]
    item_stops = tokens.text_offsets[1:]
    lengths = item_stops - item_starts
    n_literals = literal_cumsum[item_stops] - literal_cumsum[item_starts]
    is_eligible = (lengths >= rule.shortest_item) & (n_literals > 0)
    needs_full_match = (lengths < rule.window) | (n_literals < min_literals)

    n_windows = np.where(is_eligible & ~needs_full_match, lengths - rule.window + 1, 0)
    starts = concat_ranges(item_starts, n_windows)
    stops = starts + rule.window
    right = np.searchsorted(literal_cumsum, literal_cumsum[starts] + min_literals)
    left = (
        np.searchsorted(literal_cumsum, literal_cumsum[stops] - min_literals, "right")
        - 1
    )
    spans = (
        np.stack([item_starts, item_stops])[:, is_eligible & needs_full_match],
        np.stack([starts, np.maximum(stops, right)])[
            :, right <= np.repeat(item_stops, n_windows)
        ],
        np.stack([np.minimum(starts, left), stops])[
            :, left >= np.repeat(item_starts, n_windows)
        ],
    )
    return np.unique(np.hstack(spans), axis=1)


def _extract_item_windows(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        starts, stops = _compute_item_spans(tokens, rule)
        for size in np.unique(stops - starts).tolist():
            yield size, starts[stops - starts == size]

    items_df = benchmark.selectExpr("item_id AS doc_id", "text").distinct()
    return _extract_windows(items_df, select_windows, rule).toDF(
        "item_id",
        "item_hash",
        "item_words",
        "item_at",
        "window",
        "item_head",
        "item_tokens",
    )


def _find_candidate_windows(
    docs: DataFrame, item_windows_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of the benchmark windows.

    Extended windows are only checked where their prefix hash passes a second Bloom filter.
    """
    window_sizes = set(
        item_windows_df.agg(collect_set(F.size("item_tokens"))).first()[0]
    )
    max_size = max(window_sizes, default=0)
    window_filter = BloomFilter(item_windows_df, "window")
    extended_df = item_windows_df.filter(F.size("item_tokens") > rule.window)
    prefix_filter = (
        BloomFilter(extended_df, "item_head") if max_size > rule.window else None
    )

    def select_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray]]:
        hashes = np.zeros(len(tokens.hashes) + 1, np.uint64)
        for size in range(1, min(max_size, rule.window) + 1):
            hashes = (hashes[:-1] + tokens.hashes[size - 1 :]) * _HASH_MULTIPLIER
            if size in window_sizes:
                yield size, window_filter.passing(hashes.view(np.int64))
        if prefix_filter is None:
            return
        starts = prefix_filter.passing(hashes.view(np.int64))
        hashes = hashes[starts]
        for size in range(rule.window + 1, max_size + 1):
            starts = starts[starts + size <= len(tokens.hashes)]
            hashes = (
                hashes[: len(starts)] + tokens.hashes[starts + size - 1]
            ) * _HASH_MULTIPLIER
            if size in window_sizes:
                yield size, starts[window_filter.passing(hashes.view(np.int64))]

    return _extract_windows(docs, select_windows, rule)


def _substitution_consistency(substitutions: Column) -> Column:
    """Score distinct (old, new) value pairs: 1 if one-to-one, lower for each conflicting pair."""
    distinct_counts = (
        F.size(array_distinct(substitutions[side])) for side in ("old", "new")
    )
    return coalesce(
        try_divide(least(*distinct_counts), F.size(substitutions)), lit(1.0)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    Reports the item's ``matched_words`` and their fraction of the item (``coverage``); the match's
    zero-based ``first_word`` and ``last_word`` in the document; the minimum ``slot_consistency`` of
    the accepted alignments; and whether the item was ``reparameterised``. Matching ignores case and
    punctuation.

    Null and empty texts never match. Rows are deduplicated by ID and text, and null IDs are
    preserved. Other columns are ignored. If either input is empty, the result is empty.
    """
    item_windows_df = materialize(_extract_item_windows(benchmark, rule))
    pair_cols = ["doc_id", "text_hash", "item_id", "item_hash", "item_words"]
    token_pairs_df = (
        _find_candidate_windows(docs, item_windows_df, rule)
        .join(item_windows_df, "window")
        .selectExpr(
            *pair_cols,
            "at - item_at AS shift",
            "forall(tokens.fill, fill -> fill = 0) AS verbatim",
            "inline(arrays_zip(item_tokens, tokens)) AS (old, new)",
        )
    )
    # A slot value at either end of an item may have merged with adjacent words in the document.
    is_ambiguous = expr(
        "(old.first_word = 0 OR old.last_word = item_words - 1) AND new.first_word < new.last_word"
    )
    substitution = struct(col("old.fill").alias("old"), col("new.fill").alias("new"))
    alignments_df = token_pairs_df.groupBy(*pair_cols, "shift", "verbatim").agg(
        expr("flatten(collect_set(sequence(old.first_word, old.last_word))) AS words"),
        collect_set(when((col("old.fill") != 0) & ~is_ambiguous, substitution)).alias(
            "fills"
        ),
        expr("min(new.first_word) AS first_word"),
        expr("max(new.last_word) AS last_word"),
    )
    accepted_df = alignments_df.withColumns(
        {
            "consistency": _substitution_consistency(col("fills")),
            "refilled": exists("fills", lambda pair: pair["old"] != pair["new"]),
        }
    ).filter(col("consistency") >= rule.min_consistency)

    meets_min_words = col("matched_words") >= rule.min_words
    return (
        accepted_df.withColumn("word", explode("words"))
        .groupBy(*pair_cols)
        .agg(
            expr("bigint(size(collect_set(word))) AS matched_words"),
            expr("min(first_word) AS first_word"),
            expr("max(last_word) AS last_word"),
            expr("min(consistency) AS slot_consistency"),
            expr("bool_or(refilled) AS reparameterised"),
        )
        .withColumn("coverage", col("matched_words") / col("item_words"))
        .filter(meets_min_words | (col("coverage") >= rule.min_coverage))
        .drop("item_hash", "item_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all input columns."""
    matches_df = find_contamination(docs, benchmark, rule)
    # Materialize the keys so Spark knows how few there are and can avoid shuffling the documents.
    keys_df = materialize(
        matches_df.select(struct("doc_id", "text_hash").alias("row_key"))
    )
    return join_dimension(
        pack_with_row_key(docs), keys_df, "row_key", "left_anti"
    ).select("row.*")
