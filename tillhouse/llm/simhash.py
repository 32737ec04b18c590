"""Near-duplicate detection using SimHash and an exact, tiled Hamming distance search.

The Hamming distance between two fingerprints is at least the difference of their popcounts.
Distinct fingerprints are therefore bucketed into tiles by popcount, tile pairs whose popcounts
differ by more than the radius are pruned, and the rest are compared exhaustively with XOR and
popcount. The bound also holds when summed over segments of a fingerprint, so a corpus large enough
to fill finer tiles uses up to eight segments, which prunes far more pairs with no false negatives.
Each task applies the bound again: it splits its two tiles into sub-tiles by the popcounts of up to
four interleaved bit groups (strands), which are only weakly correlated with the segment popcounts.

Exact duplicates share a fingerprint and are compared once. Each tile pair emits only a spanning
forest of its edges, so a large cluster of near duplicates never expands into all of its pairs.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    Batches,
    map_batches,
    to_python_strings,
    concat_ranges,
    make_text_udf,
)
from tillhouse.llm.documents import pack_with_row_key, row_key, valid_utf8_text
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import keep_first
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_SIZE = 1 << 14

_SEED = 42
_MAX_SEGMENTS = 8
# Break-even numbers of fingerprint pairs for adding a second, third and fourth strand.
_PAIRS_FOR_STRANDS = (10**6, 10**7, 10**8)
# A tile's cell id encodes its segment popcounts as digits in this base.
_BASE = 128
_VOTES_AT_ONCE = 1 << 15
_COMPARISONS_AT_ONCE = 1 << 16
_EDGES_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _segment_widths(num_segments: int) -> list[int]:
    return [len(bits) for bits in np.array_split(range(64), num_segments)]


def _segments_for(count: int, tile_size: int) -> int:
    """Return the most segments for which a typical fingerprint's cell still fills half a tile."""

    def collision_probability(num_segments: int) -> float:
        return math.prod(
            math.comb(2 * bits, bits) / 4**bits
            for bits in _segment_widths(num_segments)
        )

    valid_counts = (
        k
        for k in range(2, _MAX_SEGMENTS + 1)
        if count * collision_probability(k) >= tile_size / 2
    )
    return max(valid_counts, default=1)


def _cell_id(num_segments: int) -> Column:
    cell, bit_offset = lit(0).cast("long"), 0
    for width in _segment_widths(num_segments):
        bits = shiftrightunsigned(shiftleft("fingerprint", bit_offset), 64 - width)
        cell = cell * _BASE + bit_count(bits)
        bit_offset = bit_offset + width
    return cell


def _neighbour_cell_offsets(radius: int, num_segments: int) -> list[int]:
    """Return the offsets from a cell to itself and to each higher cell within ``radius``."""
    states = [(0, radius)]
    for _ in range(num_segments):
        states = [
            (offset * _BASE + delta, remaining - abs(delta))
            for offset, remaining in states
            for delta in range(-remaining, remaining + 1)
        ]
    return sorted({offset for offset, _ in states if offset >= 0})


def _build_tile_pairs(distinct_df: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Build the tile pairs to compare. ``right`` is null when a tile is paired with itself."""
    num_segments = _segments_for(distinct_df.count(), tile_size)
    bucketed_df = distinct_df.select(
        "fingerprint", _cell_id(num_segments).alias("cell")
    )
    tile_counts_df = bucketed_df.groupBy("cell").agg(
        ceil(F.count("*") / tile_size).alias("parts")
    )
    tiles_df = materialize(
        join_dimension(bucketed_df, tile_counts_df, "cell")
        .groupBy("cell", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )
    offsets = expr(
        f"array({', '.join(f'{offset}L' for offset in _neighbour_cell_offsets(radius, num_segments))})"
    )
    left_tiles_df = tiles_df.withColumn("step", explode(offsets)).selectExpr(
        "cell + step AS cell", "step", "part AS left_part", "members AS left"
    )
    pairs_df = left_tiles_df.join(tiles_df, "cell").filter(
        "step > 0 OR left_part <= part"
    )
    num_partitions = shuffle_partitions(distinct_df.sparkSession)
    return pairs_df.repartition(
        num_partitions, "cell", "step", "left_part", "part"
    ).selectExpr("left", "if(step = 0 AND left_part = part, NULL, members) AS right")


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the union-find sets of each (src, dst) pair in place, with full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


class _SubTiles(NamedTuple):
    """A tile's ``members`` grouped into contiguous runs by per-strand popcount (``counts``)."""

    members: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, tile: np.ndarray, num_strands: int) -> _SubTiles:
        masks = (
            sum(1 << bit for bit in range(offset, 64, num_strands))
            for offset in range(num_strands)
        )
        bits = tile.view(np.uint64)
        counts = np.array([np.bitwise_count(bits & mask) for mask in masks], np.int8)
        cells = np.ravel_multi_index(counts, (_BASE,) * num_strands)
        order = np.argsort(cells, kind="stable")
        _, starts, sizes = np.unique(
            cells[order], return_index=True, return_counts=True
        )
        return cls(tile[order], starts, sizes, counts.take(order[starts], axis=1))


def _iter_candidate_blocks(
    left: _SubTiles, right: _SubTiles, radius: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``left``, each with the indices in ``right`` that pass the popcount bound."""
    is_candidate = (
        sum(np.abs(a[:, None] - b) for a, b in zip(left.counts, right.counts)) <= radius
    )
    if left is right:
        is_candidate = np.triu(is_candidate)
    for start, size, right_mask in zip(
        left.starts.tolist(), left.sizes.tolist(), is_candidate
    ):
        if right_mask.any():
            right_indices = concat_ranges(
                right.starts[right_mask], right.sizes[right_mask]
            )
            block_size = max(1, _COMPARISONS_AT_ONCE // len(right_indices))
            for block_start in range(start, start + size, block_size):
                yield slice(
                    block_start, min(block_start + block_size, start + size)
                ), right_indices


def compare_tiles(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> np.ndarray:
    """Return a spanning forest of the tiles' matches as a (2, num_edges) array of fingerprints."""
    num_strands = 1 + bisect(
        _PAIRS_FOR_STRANDS, len(left) * len(left if right is None else right)
    )
    left_subtiles = _SubTiles.of(left, num_strands)
    right_subtiles = (
        left_subtiles if right is None else _SubTiles.of(right, num_strands)
    )
    members = (
        left_subtiles.members
        if right is None
        else np.concatenate((right_subtiles.members, left_subtiles.members))
    )
    roots = np.arange(len(members))
    left_offset = len(members) - len(left)
    for left_slice, right_indices in _iter_candidate_blocks(
        left_subtiles, right_subtiles, radius
    ):
        diff_bits = (
            left_subtiles.members[left_slice, None]
            ^ right_subtiles.members[right_indices]
        )
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        if len(matches):
            rows, columns = np.divmod(matches, len(right_indices))
            _union_roots(
                roots, left_offset + left_slice.start + rows, right_indices[columns]
            )
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    return np.stack((members[non_roots], members[roots[non_roots]]))


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add a ``root`` column: the smallest ``fingerprint`` in each row's connected component."""

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                right_tile = right.values.to_numpy() if right.is_valid else None
                edges = compare_tiles(left.values.to_numpy(), right_tile, radius)
                yield pa.record_batch(
                    [edges.max(axis=0), edges.min(axis=0)], _EDGES_SCHEMA
                )

    pairs_df = _build_tile_pairs(
        materialize(fingerprints_df.select("fingerprint").distinct()), radius, tile_size
    )
    roots_df = connected_components(map_batches(pairs_df, find_edges, _EDGES_SCHEMA))
    components_df = join_dimension(
        fingerprints_df,
        roots_df.selectExpr("high AS fingerprint", "low AS root"),
        "fingerprint",
    )
    return components_df.withColumn("root", coalesce("root", "fingerprint"))


def _assign_component_roots(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = to_python_strings(texts.cast(pa.binary()))
        return pa.array(
            [fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_col = make_text_udf(
        docs.sparkSession, compute_fingerprints, pa.int64()
    )(valid_utf8_text())
    fingerprints_df = materialize(
        docs.select(row_key(), fingerprint_col.alias("fingerprint"))
    )
    return link_fingerprints(fingerprints_df, radius, tile_size)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and empty texts
    have fingerprint 0 and are matched as usual. Each row is fingerprinted from its own text, even
    if its id is duplicated or null; a component with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    components_df = _assign_component_roots(docs, shingle_words, radius, tile_size)
    members_df = materialize(
        components_df.select("row_key.doc_id", "fingerprint", "root")
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_dimension(members_df, component_ids_df, "root").drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns.

    Null ids sort last, ties on id are broken by text hash, and remaining ties are broken
    arbitrarily. Rows are selected by key alone. The set of keys to drop grows with the corpus, so
    it is never broadcast: the texts are shuffled once, without sorting, for a shuffle hash join.
    """
    components_df = _assign_component_roots(docs, shingle_words, radius, tile_size)
    members_df = materialize(
        components_df.groupBy("row_key", "root").agg(F.count("*").alias("rows"))
    )
    sort_key = struct(col("row_key.doc_id").isNull(), "row_key")
    canonical_keys_df = members_df.groupBy("root").agg(
        F.min(sort_key)["row_key"].alias("keeper")
    )
    flagged_df = join_dimension(members_df, canonical_keys_df, "root").withColumn(
        "stays", expr("row_key = keeper")
    )
    drop_keys_df = materialize(
        flagged_df.filter("rows > 1 OR NOT stays").select("row_key", "stays")
    )

    keyed_df = pack_with_row_key(docs)
    deduped_df = join_dimension(
        keyed_df, drop_keys_df.hint("shuffle_hash"), "row_key", "left_anti"
    )
    # Copies of a canonical row share its key, so the anti join drops them all. Add one back.
    restore_keys_df = drop_keys_df.filter("stays")
    if not restore_keys_df.isEmpty():
        duplicates_df = join_dimension(
            keyed_df, materialize(restore_keys_df), "row_key", "left_semi"
        )
        deduped_df = deduped_df.union(
            keep_first(duplicates_df, ["row_key"], ["row_key"])
        )
    return deduped_df.select("row.*")
