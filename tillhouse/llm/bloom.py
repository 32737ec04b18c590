"""A Bloom filter of 64-bit hashes, built with Spark and queried in Python tasks.

It drops rows that cannot match before a join. Its size is capped to bound the data collected and
broadcast; a saturated filter only lets more false positives through to the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

MAX_FILTER_BITS = 1 << 28

_BITS_PER_HASH = 128
# Right shifts applied to a hash to derive the bit index for each of the two probes.
_PROBE_SHIFTS = (36, 8)


class BloomFilter:
    """A broadcast Bloom filter over a hash column of ``rows``. Building it scans ``rows`` twice."""

    def __init__(self, rows: DataFrame, hash_col: str):
        n_bits = min(
            1 << ((rows.count() + 1) * _BITS_PER_HASH).bit_length(), MAX_FILTER_BITS
        )
        probes = (
            shiftright(hash_col, shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
        bitmap_words = (
            rows.select(explode(array(*probes)).alias("bit"))
            .groupBy(expr("bit div 64 AS cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, np.int64)
        bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
        self._bits = n_bits
        self._bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of signed hashes that may be present, with no false negatives."""
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bit_indices = hashes >> shift & (self._bits - 1)
            hits = np.flatnonzero(
                self._bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            indices, hashes = indices[hits], hashes[hits]
        return indices
