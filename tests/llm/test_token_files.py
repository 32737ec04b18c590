"""Test that token files round-trip exactly, using the tokenizers library as the reference."""

import io

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm.pieces import read_vocabulary
from tillhouse.llm.queries import TOKENIZER_FILE
from tillhouse.llm.token_files import (
    BIT_PLANES,
    BYTE_PLANES,
    pack_chunk,
    read_chunk,
    read_token_files,
    write_token_files,
)

END_TOKEN_ID = 7


def encode_rows(rows, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_TOKEN_ID]
        for _, text in rows
    )
    return sort_rows(
        (doc_id, np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, encoded)
    )


@pytest.mark.parametrize("plane_bits", [BIT_PLANES, BYTE_PLANES])
def test_concatenated_chunks_of_any_size_and_bit_width_round_trip(plane_bits):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(high, size=size)
        for high in (1, 257, 2**17, 2**32)
        for size in (1, 9, 999)
    ]
    file = io.BytesIO(b"".join(pack_chunk(ids, plane_bits) for ids in chunks))
    assert (
        all(np.array_equal(read_chunk(file), ids) for ids in chunks) and not file.read()
    )


def test_byte_planes_compress_better_than_raw_ids():
    ids = np.random.default_rng(0).zipf(1.1, 1 << 16) % 50_000
    assert len(pack_chunk(ids, BYTE_PLANES)) < len(
        zstandard.compress(ids.astype("<u4").tobytes(), 1)
    )


def test_documents_round_trip_in_order_with_contiguous_offsets(spark, tmp_path):
    rows = [(n, generate_text(n, n * 9)) for n in range(60, 0, -1)] + EDGE_CASE_ROWS
    docs_df = create_docs_df(spark, rows)
    output_dir = str(tmp_path / "token files")
    write_token_files(
        docs_df,
        output_dir,
        read_vocabulary(TOKENIZER_FILE),
        END_TOKEN_ID,
        chunk_ids=1000,
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "token files" / "shards" / "000001-lost.planes").write_bytes(
        b"half a chunk"
    )

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == encode_rows(rows)
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = np.cumsum([len(row.ids) // 4 for row in stored_rows])
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    range_df = read_token_files(
        spark, output_dir, stored_rows[20].start, stored_rows[23].start
    )
    assert sort_rows(range_df.collect()) == sort_rows(stored_rows[20:23])
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, read_vocabulary(TOKENIZER_FILE), END_TOKEN_ID
        )


def test_other_tokenizer_types_encode_whole_texts(spark, tmp_path):
    tokenizer_file = "word_bpe_49k.json"
    rows = [(1, "Some  Words, it's 42"), (2, None)]
    write_token_files(
        create_docs_df(spark, rows),
        str(tmp_path),
        read_vocabulary(tokenizer_file),
        END_TOKEN_ID,
        BIT_PLANES,
    )
    assert sort_rows(
        read_token_files(spark, str(tmp_path)).drop("start").collect()
    ) == encode_rows(rows, tokenizer_file)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        create_docs_df(spark, []),
        str(tmp_path),
        read_vocabulary(TOKENIZER_FILE),
        END_TOKEN_ID,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
