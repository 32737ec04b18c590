"""Test suffix-array deduplication against a brute-force sliding-window implementation."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm import suffix_dedup
from tillhouse.llm.suffix_dedup import (
    ShardPartitioner,
    extend_index,
    plan_partitioning,
    remove_duplicate_substrings,
)
from tillhouse.llm.suffix_levels import TieredSuffixIndex, Suffixes, merge_spans


def brute_force_dedup(rows, min_length=100):
    """Return each row's ID, size in bytes, removed spans and retained bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [m.span() for m in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return sort_rows(results[row] for row in rows)


def collect_results(result_df):
    rows = result_df.collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def generate_suffixes(texts, partitioner):
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.record_batch(
        {"doc": ids, "variant": ids, "text": pa.array(texts, pa.string())}
    )
    return list(suffix_dedup._extract_suffixes([batch], partitioner))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0é", max_size=60), max_size=8),
    st.integers(2, 12),
    st.integers(1, 9),
)
def test_tiered_index_finds_all_duplicates_in_any_batch_order(
    texts, min_length, batch_size
):
    index = TieredSuffixIndex()
    spans = [np.empty((0, 4), np.int64)]
    for suffixes, _ in generate_suffixes(texts, ShardPartitioner(min_length, 1, [])):
        order = np.random.default_rng(min_length).permutation(len(suffixes))
        for start in range(0, len(order), batch_size):
            batch = suffixes[order[start : start + batch_size]]
            spans.append(index.add(Suffixes.unpack(batch.geometry, *batch.pack())))
    expected = brute_force_dedup(list(enumerate(texts)), min_length)
    actual = merge_spans(np.concatenate(spans))[:, 1:].tolist()
    assert actual == sorted(
        [doc_id, *span] for doc_id, _, removed, _ in expected for span in removed
    )
    size_classes = [len(level).bit_length() for level in index.levels]
    assert size_classes == sorted(set(size_classes), reverse=True)


def test_dedup_matches_brute_force_at_length_threshold_and_on_edge_cases(spark):
    passage = generate_text("passage", 60)
    accents = "é" * 60
    rows = EDGE_CASE_ROWS + [
        (5, f"<{passage}>"),
        (6, f"[{passage[:99]}]"),
        (7, f"({passage[:100]})"),
        (8, passage[:60]),
        (9, passage[60:120]),
        (10, generate_text("own", 30) * 3),
        (11, f"{accents}à"),
        (12, f"{accents}è"),
        (None, passage),
        (2, generate_text("long", 200_000)[65_400:65_700]),
    ]
    result_df = remove_duplicate_substrings(
        create_docs_df(spark, rows), batch_suffixes=500
    )
    assert collect_results(result_df) == brute_force_dedup(rows)


def test_hot_anchor_is_spread_across_shards_without_changing_results(spark):
    line = generate_text("line", 13)[:90]
    passage = generate_text("passage", 40)
    texts = [
        f"{generate_text(n, 12)} {line} {generate_text(-n, 12)}"
        + passage * (n % 3 == 0)
        for n in range(600)
    ]
    docs_df = create_docs_df(spark, enumerate(texts))
    partitioner = plan_partitioning(docs_df, shard_bytes=4000)

    def get_max_shard_fraction(hot_anchors):
        (suffixes, routing_keys), *_ = generate_suffixes(
            texts, ShardPartitioner(100, partitioner.shards, hot_anchors)
        )
        shard_ids = routing_keys[~suffixes.copies()] % partitioner.shards
        return np.bincount(shard_ids).max() / len(shard_ids)

    assert (
        get_max_shard_fraction(partitioner.crowded_anchors)
        < get_max_shard_fraction([]) / 3
    )
    assert collect_results(
        remove_duplicate_substrings(docs_df, partitioner)
    ) == brute_force_dedup(list(enumerate(texts)))


def test_incremental_batches_are_deduplicated_against_persisted_index(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, " ".join(generate_text(rng.randrange(25), 25) for _ in range(3)))
        for n in range(30)
    ]
    base_index = ShardPartitioner(100, 4, [])
    actual = []
    for offset in range(0, 30, 10):
        output_path = str(tmp_path / str(offset))
        actual += collect_results(
            extend_index(
                create_docs_df(spark, rows[offset : offset + 10]),
                output_path,
                base_index,
            )
        )
        base_index = output_path
    assert sort_rows(actual) == brute_force_dedup(rows)
    with pytest.raises(FileNotFoundError):
        extend_index(
            create_docs_df(spark, rows),
            str(tmp_path / "next"),
            str(tmp_path / "absent"),
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []
