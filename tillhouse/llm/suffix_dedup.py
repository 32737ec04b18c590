"""Exact substring deduplication using sharded, tiered suffix arrays.

Tasks extract anchored suffixes from their documents (see ``suffix_levels``) and Spark partitions
them by anchor string, so all occurrences of a window land in the same shard. Each shard processes
them in batches: it builds the batch's suffix array, merge-scans it against the existing levels, and
merges levels of equal size. Duplicates are joined back to their documents as byte spans.

Two measures limit shard skew. Identical suffixes are deduplicated map-side, so a passage found in a
third of all documents is shuffled only once per batch. Hot anchors, which occur in many distinct
contexts, are not used as partition keys: each of their windows is partitioned by its full content.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    shiftleft,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    to_flat_bytes,
    map_batches,
    concat_ranges,
    mix64,
    split_batches,
)
from tillhouse.llm.documents import select_corpus_columns
from tillhouse.llm.suffix_levels import (
    DOC,
    WindowConfig,
    TieredSuffixIndex,
    Suffixes,
    covered_spans,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    defaulting,
    shuffle_partitions,
)

MIN_LENGTH = 100
SHARD_BYTES = 6 << 20
BATCH_SUFFIXES = 1 << 14

# The number of windows a task anchors at once, and of suffixes it buffers before flushing.
_CHUNK_BYTES = 1 << 16
_SHUFFLE_BUFFER_SUFFIXES = 1 << 17
# Hot-anchor threshold. The sample is sized so that a full shard yields about this many suffixes.
_HOT_ANCHOR_SAMPLE_COUNT = 32
_MAX_DOC_ID = 2**63 - 1

# A block holds new suffixes, a stored ``level``, or duplicate spans found map-side (``settled``).
_SUFFIX_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "level": pa.int32(),
        "contexts": pa.binary(),
        "places": pa.binary(),
        "settled": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys(("doc", "variant", "start", "end"), pa.int64()))
_SCAN_OUTPUT_SCHEMA = pa.unify_schemas([_SPAN_SCHEMA, _SUFFIX_BLOCK_SCHEMA])
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


@dataclass(frozen=True)
class ShardPartitioner:
    """Settings for assigning windows to shards. Assignment affects load balance, not results."""

    min_length: int
    shards: int
    crowded_anchors: list[int]


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    weights = mix64(np.arange(1, length + 1, dtype=np.uint64))
    return mix64(sliding_window_view(data, length)[starts] @ weights).view(np.int64)


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _minimizer_positions(data: np.ndarray, config: WindowConfig) -> np.ndarray:
    """Return the position of each window's minimizer: its leftmost lowest-hashing anchor string."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ (left >> 15)) * 0x85EBCA6B + right) * 0x9E3779B1

    hashes = _sliding_reduce(data.astype(np.uint32), config.anchor, combine_hashes)
    sort_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    return _sliding_reduce(sort_keys, config.reach + 1, np.minimum) & (2**31 - 1)


def _anchor_windows(
    data: np.ndarray, starts: np.ndarray, config: WindowConfig, hot_anchors: np.ndarray
) -> np.ndarray:
    """Return a 4 x N array of each suffix's anchor, first window, last window and partition key."""
    anchors = _minimizer_positions(data, config)[starts]
    is_new = np.append(True, anchors[1:] != anchors[:-1])
    positions = anchors[is_new]
    first = starts[is_new]
    last = starts[np.append(is_new[1:], True)]
    keys = _hash_at(data, positions, config.anchor)
    is_hot = np.searchsorted(hot_anchors, keys, "right") > np.searchsorted(
        hot_anchors, keys
    )
    hot_starts = concat_ranges(first[is_hot], (last - first + 1)[is_hot])
    return np.hstack(
        (
            np.stack((positions, first, last, keys))[:, ~is_hot],
            np.stack(
                (
                    hot_starts,
                    hot_starts,
                    hot_starts,
                    _hash_at(data, hot_starts, config.window),
                )
            ),
        )
    )


def _extract_suffixes(
    batches: Batches, partitioner: ShardPartitioner
) -> Iterator[tuple[Suffixes, np.ndarray]]:
    """Yield suffixes that together cover every window exactly once, with their partition keys."""
    config = WindowConfig(partitioner.min_length)
    window, max_lookback = config.window, config.reach
    hot_anchors = np.sort(np.array(partitioner.crowded_anchors, np.int64))
    columns = np.arange(-max_lookback, window)
    start_masks = columns >= -np.arange(max_lookback + 1)[:, None]
    end_masks = columns < np.arange(window + 1)[:, None]
    for batch in split_batches(batches):
        text, offsets = to_flat_bytes(batch["text"])
        docs = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        for base in range(0, len(text) - window + 1, _CHUNK_BYTES):
            data = text[base : base + _CHUNK_BYTES + window - 1]
            low = np.clip(offsets[:-1] - base, 0, _CHUNK_BYTES)
            high = np.clip(offsets[1:] - base - window + 1, low, _CHUNK_BYTES)
            starts = concat_ranges(low, high - low)
            if not len(starts):
                continue
            anchors, first, last, keys = _anchor_windows(
                data, starts, config, hot_anchors
            )
            before = anchors - first
            after = last + window - anchors
            contexts = sliding_window_view(
                np.pad(data, (max_lookback, window)), len(columns)
            )[anchors]
            contexts *= start_masks[before] & end_masks[after]
            row = np.searchsorted(offsets, base + anchors, "right") - 1
            locations = (
                docs[row],
                variants[row],
                base + anchors - offsets[row],
                before,
                after,
            )
            yield Suffixes(config, contexts, np.column_stack(locations)), keys


def _batch_by_size(items: Iterable, size_of, limit: int) -> Iterator[list]:
    """Group consecutive items into lists, flushing each once its total size reaches ``limit``."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_of(item)
        if size >= limit:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _partition_suffixes(batches: Batches, partitioner: ShardPartitioner) -> Batches:
    chunks = _extract_suffixes(batches, partitioner)
    for buffer in _batch_by_size(
        chunks, lambda chunk: len(chunk[0]), _SHUFFLE_BUFFER_SUFFIXES
    ):
        suffixes = Suffixes.concat([part for part, _ in buffer])
        shards = np.concatenate([keys for _, keys in buffer]) % partitioner.shards
        buffer.clear()
        is_duplicate = suffixes.copies()
        blocks = [
            {
                "shard": suffixes.places[0, DOC] % partitioner.shards,
                "settled": covered_spans(suffixes.places[is_duplicate]).tobytes(),
            }
        ]
        rows = np.flatnonzero(~is_duplicate)
        rows = rows[np.argsort(shards[rows], kind="stable")]
        for part in np.split(rows, np.flatnonzero(np.diff(shards[rows])) + 1):
            contexts, locations = suffixes[part].pack()
            blocks.append(
                {"shard": shards[part[0]], "contexts": contexts, "places": locations}
            )
        yield pa.RecordBatch.from_pylist(blocks, _SUFFIX_BLOCK_SCHEMA)


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    null_columns = [pa.nulls(len(spans), field.type) for field in _SUFFIX_BLOCK_SCHEMA]
    return pa.record_batch(
        [*map(pa.array, spans.T), *null_columns], _SCAN_OUTPUT_SCHEMA
    )


def _scan_shard(
    blocks: Iterable[dict],
    index: TieredSuffixIndex,
    config: WindowConfig,
    batch_suffixes: int,
) -> Iterator[np.ndarray]:
    """Index a shard's blocks and yield duplicate spans. Stored levels must come first."""
    batch, size = [], 0
    for block in blocks:
        if block["settled"] is not None:
            yield np.frombuffer(block["settled"], np.int64).reshape(
                -1, len(_SPAN_SCHEMA)
            )
            continue
        suffixes = Suffixes.unpack(config, block["contexts"], block["places"])
        if block["level"] is not None:
            index.levels.append(suffixes)
            continue
        batch.append(suffixes)
        size += len(suffixes)
        if size >= batch_suffixes:
            yield index.add(Suffixes.concat(batch))
            batch, size = [], 0
    if batch:
        yield index.add(Suffixes.concat(batch))


def _find_duplicate_spans(
    corpus: DataFrame,
    partitioner: ShardPartitioner,
    batch_suffixes: int,
    levels: DataFrame | None = None,
    keep_levels: bool = False,
) -> DataFrame:
    """Return a row per duplicate span, plus a row per index level if ``keep_levels`` is set."""
    config = WindowConfig(partitioner.min_length)

    def scan_partition(batches: Batches) -> Batches:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for shard, blocks in groupby(rows, itemgetter("shard")):
            index = TieredSuffixIndex()
            yield from map(
                _spans_to_batch, _scan_shard(blocks, index, config, batch_suffixes)
            )
            for level_id, level in enumerate(index.levels if keep_levels else ()):
                row = dict(
                    zip(_SUFFIX_BLOCK_SCHEMA.names, (shard, level_id, *level.pack()))
                )
                yield pa.RecordBatch.from_pylist([row], _SCAN_OUTPUT_SCHEMA)

    # Deduplicate identical rows so that a document is not flagged as a duplicate of itself.
    distinct_docs = corpus.filter("shared IS NULL").union(
        corpus.filter("shared").distinct()
    )
    blocks = map_batches(
        distinct_docs,
        lambda batches: _partition_suffixes(batches, partitioner),
        _SUFFIX_BLOCK_SCHEMA,
    )
    if levels is not None:
        blocks = blocks.unionByName(levels)
    num_partitions = min(partitioner.shards, shuffle_partitions(corpus.sparkSession))
    partitioned = blocks.repartitionById(num_partitions, col("shard"))
    sorted_blocks = partitioned.sortWithinPartitions("shard", asc_nulls_last("level"))
    return map_batches(sorted_blocks, scan_partition, _SCAN_OUTPUT_SCHEMA)


def _add_sort_keys(docs: DataFrame) -> DataFrame:
    """Add the ``doc`` and ``variant`` sort keys, which order the distinct rows of the corpus."""
    corpus = select_corpus_columns(docs).withColumn(
        "doc", coalesce("doc_id", lit(_MAX_DOC_ID))
    )
    duplicate_counts = corpus.groupBy("doc").count().filter("count > 1")
    duplicate_ids = materialize(duplicate_counts.selectExpr("doc", "true AS shared"))
    variant = when(col("shared"), xxhash64("text")).otherwise(0)
    return join_dimension(corpus, duplicate_ids, "doc").withColumn("variant", variant)


def plan_partitioning(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    growth: float = 1,
) -> ShardPartitioner:
    """Plan shards of about ``shard_bytes`` for a corpus ``growth`` times the size of ``docs``.

    Hot anchors are detected by sampling. Each fills roughly one shard, so their number is roughly
    bounded by the shard count. Missing one affects performance, not correctness.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    corpus = select_corpus_columns(docs).withColumns(
        dict.fromkeys(("doc", "variant"), lit(0).cast("long"))
    )
    total_bytes = corpus.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_shards = num_partitions * max(
        1, math.ceil(total_bytes * growth / shard_bytes / num_partitions)
    )
    partitioner = ShardPartitioner(min_length, num_shards, [])
    schema = pa.schema({"route": pa.int64(), "context": pa.binary()})

    def extract_contexts(batches: Batches) -> Batches:
        for suffixes, keys in _extract_suffixes(batches, partitioner):
            yield pa.record_batch([keys, list(map(bytes, suffixes.contexts))], schema)

    suffixes_per_shard = 2 * shard_bytes / WindowConfig(min_length).reach / growth
    sample = corpus.sample(
        min(1.0, _HOT_ANCHOR_SAMPLE_COUNT / suffixes_per_shard), seed=0
    )
    hot_anchors = (
        map_batches(sample, extract_contexts, schema)
        .groupBy("route")
        .agg(count_distinct(xxhash64("context")).alias("surroundings"))
        .filter(col("surroundings") >= _HOT_ANCHOR_SAMPLE_COUNT)
    )
    return replace(
        partitioner, crowded_anchors=[row.route for row in hot_anchors.collect()]
    )


def _remove_spans(corpus: DataFrame, spans: DataFrame) -> DataFrame:
    def strip_spans(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            results = []
            for row in batch.to_pylist():
                text, bounds = row["text"], [0]
                for span in sorted(row["spans"] or ()):
                    start, end = divmod(span, 1 << 32)
                    if len(bounds) > 1 and start <= bounds[-1]:
                        bounds[-1] = max(bounds[-1], end)
                    else:
                        bounds += start, end
                bounds.append(len(text))
                results.append(
                    {
                        "doc_id": row["doc_id"],
                        "n_bytes": len(text),
                        "removed": list(zip(bounds[1::2], bounds[2::2])),
                        "kept": b"".join(
                            text[a:b] for a, b in zip(bounds[::2], bounds[1::2])
                        ),
                    }
                )
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    packed_span = shiftleft("start", 32) + col("end")
    spans_by_doc = spans.groupBy("doc", "variant").agg(
        collect_list(packed_span).alias("spans")
    )
    docs_with_spans = join_dimension(corpus, spans_by_doc, ["doc", "variant"])
    rows = docs_with_spans.select("doc_id", col("text").cast("binary"), "spans")
    return map_batches(rows, strip_spans, _RESULT_SCHEMA).withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    partitioner: ShardPartitioner | None = None,
    batch_suffixes: int = BATCH_SUFFIXES,
) -> DataFrame:
    """Remove every byte covered by a 100-byte substring that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings never cross document boundaries and are matched against the original input. Pass
    ``plan_partitioning(docs, min_length)`` to use another length. Returns, for each row,
    ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, the ``kept`` bytes, and those bytes
    decoded as ``text``, with partially removed characters replaced by U+FFFD.

    Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    corpus = _add_sort_keys(docs)
    scan_output = _find_duplicate_spans(
        corpus, partitioner or plan_partitioning(docs), batch_suffixes
    )
    # Clean up the suffix shuffle files before the texts are shuffled for the join with their spans.
    with defaulting(docs.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        spans = materialize(scan_output.select(*_SPAN_SCHEMA.names))
    return _remove_spans(corpus, spans)


def extend_index(
    docs: DataFrame,
    output_dir: str,
    base: ShardPartitioner | str,
    batch_suffixes: int = BATCH_SUFFIXES,
) -> DataFrame:
    """Incremental ``remove_duplicate_substrings`` for a corpus loaded in increasing id order.

    ``base`` is the previous load's ``output_dir`` or, for the first load, a partitioner planned
    with room for growth. The updated index levels are written to the new directory ``output_dir``.
    Documents from earlier loads are not read again.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark)
    partitioner = base
    levels = None
    if not isinstance(base, ShardPartitioner):
        settings = fs.read_json(join_path(base, "routing.json"))
        if settings is None:
            raise FileNotFoundError(f"{base} holds no complete suffix index")
        partitioner = ShardPartitioner(**settings)
        previous_output = spark.read.parquet(join_path(base, "findings"))
        levels = previous_output.filter("level IS NOT NULL").select(
            *_SUFFIX_BLOCK_SCHEMA.names
        )
    corpus = _add_sort_keys(docs)
    path = join_path(output_dir, "findings")
    _find_duplicate_spans(
        corpus, partitioner, batch_suffixes, levels, keep_levels=True
    ).write.parquet(path)
    fs.write_json(join_path(output_dir, "routing.json"), asdict(partitioner))
    return _remove_spans(corpus, spark.read.parquet(path).filter("level IS NULL"))
