"""Read and write token ids as compact binary files, with bit-plane shuffling and a chunk index.

The ids of all documents, ordered by ``doc_id``, form one stream. It is stored in a directory as:

- ``shards/*.planes``: contiguous ranges of the stream, split into chunks of a fixed number of ids
  (only a shard's last chunk is shorter). A chunk is transposed into planes, one per bit or byte of
  an id, and each plane is a zstandard frame. The chunk header holds little-endian 32-bit integers:
  the id count, the bits per plane, the plane count, and the size of each frame.
- ``index``: a Parquet row per chunk with its ``file`` and ``offset``, its ``start`` in the stream,
  its ``n_ids``, and the ``documents`` that begin in it.

Each task attempt writes a uniquely named file, and readers only follow the index, which Spark
commits. A lost executor can therefore leave an orphaned file, but cannot corrupt the output.
"""

from __future__ import annotations

import struct
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    to_python_strings,
    split_batches,
)
from tillhouse.llm.documents import select_corpus_columns
from tillhouse.llm.pieces import ID_LIST_TYPE, PIECE_BATCH_BYTES, PieceCache
from tillhouse.operators.ordering import single_partition_window
from tillhouse.runtime.filesystem import FileSystem, join_path
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import shuffle_partitions

CHUNK_IDS = 1 << 16
BIT_PLANES, BYTE_PLANES = 1, 8

_HEADER = struct.Struct("<III")
_PIECES_PER_CALL = 512
_CHUNKS_PER_READ = 8
_DOCUMENT_TYPE = pa.struct(dict.fromkeys(("doc_id", "skip", "n_tokens"), pa.int64()))
_CHUNK_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_TOKENS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def pack_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Serialize a chunk, omitting high-order planes that the largest id does not need."""
    num_planes = -(-max(1, int(ids.max()).bit_length()) // plane_bits)
    byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if plane_bits == BYTE_PLANES:
        planes = byte_planes[:num_planes]
    else:
        planes = [
            np.packbits(byte_planes[bit // 8] & (1 << bit % 8))
            for bit in range(num_planes)
        ]
    frames = [zstandard.compress(plane.tobytes(), 1) for plane in planes]
    sizes = np.array([len(frame) for frame in frames], "<u4")
    return b"".join(
        [_HEADER.pack(len(ids), plane_bits, num_planes), sizes.tobytes(), *frames]
    )


def read_chunk(file) -> np.ndarray:
    """Read the ids of the chunk at a binary file's current position, advancing to the next one."""
    num_ids, plane_bits, num_planes = _HEADER.unpack(file.read(_HEADER.size))
    ids = np.zeros(num_ids, "<u4")
    for plane_index, size in enumerate(
        np.frombuffer(file.read(4 * num_planes), "<u4").tolist()
    ):
        plane = np.frombuffer(zstandard.decompress(file.read(size)), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=num_ids)
        ids |= plane.astype("<u4") << plane_index * plane_bits
    return ids


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Return the worker's encoder. Plain byte-level tokenizers cache pieces across tasks."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, is_pretokenized: bool) -> list[list[int]]:
        return [
            tokenizer.encode_batch_fast(
                [item], is_pretokenized, add_special_tokens=False
            )[0].ids
            for item in inputs
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        return lambda texts: pa.array(
            encode(to_python_strings(texts), False), ID_LIST_TYPE
        )

    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        piece_batches = [pieces[start : start + _PIECES_PER_CALL] for start in starts]
        ids = np.fromiter(chain.from_iterable(encode(piece_batches, True)), np.int32)
        piece_offsets = lengths_to_offsets([len(piece.encode()) for piece in pieces])
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), piece_offsets)
        )

    return PieceCache(encode_pieces)


def _encode_chunks(
    batches: Batches, definition: bytes, end_id: int, chunk_ids: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Tokenize a shard and yield chunks of ids, each with the documents that begin in it."""
    buffer, pending_docs, chunk_start = np.empty(0, np.int32), deque(), 0

    def pop_chunk() -> tuple[np.ndarray, list[tuple]]:
        nonlocal buffer, chunk_start
        ids, buffer, documents = buffer[:chunk_ids], buffer[chunk_ids:], []
        while pending_docs and pending_docs[0][1] < chunk_start + len(ids):
            doc_id, start, length = pending_docs.popleft()
            documents.append((doc_id, start - chunk_start, length))
        chunk_start += len(ids)
        return ids, documents

    for batch in split_batches(batches, PIECE_BATCH_BYTES):
        encoded = _get_encoder(definition)(batch["text"])
        offsets = encoded.offsets.to_numpy()
        lengths = np.diff(offsets) + 1
        starts = chunk_start + len(buffer) + lengths_to_offsets(lengths)
        pending_docs.extend(
            zip(batch["doc_id"].to_pylist(), starts.tolist(), lengths.tolist())
        )
        buffer = np.concatenate(
            (buffer, np.insert(encoded.values.to_numpy(), offsets[1:], end_id))
        )
        while len(buffer) >= chunk_ids:
            yield pop_chunk()
    if len(buffer):
        yield pop_chunk()


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: bytes,
    end_id: int,
    plane_bits: int = BYTE_PLANES,
    chunk_ids: int = CHUNK_IDS,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write the ids to a new directory.

    Executors write to ``path`` directly, so it must be shared storage that Arrow can open: a
    mounted disk, HDFS or an object store. Special token strings in a text are encoded as plain text.

    Null or empty texts produce only the end id, and long texts span chunks. Duplicate rows are all
    written; null ids sort first and ties are broken by text hash. Other columns are ignored, and
    empty input produces an empty index.
    """
    if plane_bits not in (BIT_PLANES, BYTE_PLANES):
        raise ValueError("plane_bits must be 1 or 8")
    spark = docs.sparkSession
    fs = FileSystem(spark)
    shards_dir = join_path(path, "shards")
    if fs.entries(path):
        raise FileExistsError(f"{path} is not empty")
    fs.make_folder(shards_dir)
    shards_uri = fs.qualified(shards_dir)
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def write_shard(batches: Batches) -> Batches:
        chunks = _encode_chunks(batches, definition.value, end_id, chunk_ids)
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        shard = TaskContext.get().partitionId()
        filename = f"{shard:06d}-{uuid.uuid4().hex}.planes"
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(shards_uri)
        with arrow_fs.open_output_stream(join_path(root, filename)) as file:
            for chunk_number, (ids, documents) in enumerate(
                chain([first_chunk], chunks)
            ):
                entry = (
                    shard,
                    chunk_number,
                    filename,
                    file.tell(),
                    len(ids),
                    documents,
                )
                file.write(pack_chunk(ids, plane_bits))
                yield pa.record_batch([[value] for value in entry], _CHUNK_INDEX_SCHEMA)

    # The hash spreads a skewed id across shards without sampling full texts for the range bounds.
    sort_keys = ("doc_id", xxhash64("text"))
    partitioned = select_corpus_columns(docs).repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    )
    chunks = materialize(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write_shard,
            _CHUNK_INDEX_SCHEMA,
        )
    )

    preceding_shards = single_partition_window(["shard"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = (
        chunks.groupBy("shard")
        .agg(F.sum("n_ids").alias("size"))
        .select(
            "shard",
            coalesce(F.sum("size").over(preceding_shards), lit(0)).alias("start"),
        )
    )
    # Safe to broadcast: there is one row per shuffle partition.
    index = chunks.join(broadcast(shard_starts), "shard")
    index = index.withColumn("start", col("start") + col("chunk") * chunk_ids)
    index.write.parquet(join_path(path, "index"))


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read the documents whose start offset in the token stream is in ``[start, end)``.

    Returns ``doc_id``, ``start`` and ``ids``: the document's token ids, including the end id, as
    little-endian unsigned 32-bit integers. Only the chunks that contain these documents are read.
    """
    shards_uri = FileSystem(spark).qualified(join_path(path, "shards"))

    def read_shards(batches: Batches) -> Batches:
        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(shards_uri)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for filename, chunks in groupby(entries, itemgetter("file")):
            with arrow_fs.open_input_file(join_path(root, filename)) as file:
                for chunk in chunks:
                    yield _read_documents(file, chunk)

    end = 2**63 - 1 if end is None else end
    overlaps = (col("start") < end) & (col("start") + col("n_ids") > start)
    index = spark.read.parquet(join_path(path, "index")).filter(overlaps)
    index = index.filter(F.size("documents") > 0)
    chunk_group = floor(col("chunk") / _CHUNKS_PER_READ)
    partitioned = index.repartition(shuffle_partitions(spark), "shard", chunk_group)
    documents = map_batches(
        partitioned.sortWithinPartitions("start"), read_shards, _TOKENS_SCHEMA
    )
    return documents.filter((col("start") >= start) & (col("start") < end))


def _read_documents(file, chunk: dict) -> pa.RecordBatch:
    """Read the documents that begin in a chunk. The last one may extend into later chunks."""
    doc_ids, offsets, lengths = zip(
        *(document.values() for document in chunk["documents"])
    )
    file.seek(chunk["offset"])
    parts, remaining = [], offsets[-1] + lengths[-1]
    while remaining > 0:
        parts.append(read_chunk(file))
        remaining -= len(parts[-1])
    ids = np.concatenate(parts)
    payloads = [
        ids[offset : offset + length].tobytes()
        for offset, length in zip(offsets, lengths)
    ]
    return pa.record_batch(
        [doc_ids, np.add(offsets, chunk["start"]), payloads], _TOKENS_SCHEMA
    )
