"""Utilities for processing Arrow text batches with NumPy in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tillhouse.runtime.shipping import ship_package

MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 4096

Batches = Iterable[pa.RecordBatch]


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = int(np.clip(max_stop, start + 1, start + MAX_BATCH_ROWS))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Batches, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of the ``text`` column."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column with no nulls."""
    ship_package(spark)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts, max_bytes):
                yield func(texts[row_slice])

    return arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship this package to the executors and apply ``mapInArrow`` with an Arrow output schema."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, along with their offsets."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offset_buffer, data_buffer = texts.buffers()
    n_offsets = texts.offset + len(texts) + 1
    offsets = np.frombuffer(
        offset_buffer, np.int64 if is_large else np.int32, n_offsets
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets (the inverse of ``to_flat_bytes``).

    Offsets must fall on character boundaries.
    """
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
