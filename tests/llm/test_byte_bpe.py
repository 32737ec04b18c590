"""Tests for prefix BPE, using tiktoken as the reference implementation."""

import base64
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm.byte_bpe import (
    EditableEncoding,
    Vocabulary,
    decode_documents,
    encode_documents,
    encode_revisions,
)
from tillhouse.llm.pieces import (
    ID_LIST_TYPE,
    SPLIT_PATTERN,
    PieceCache,
    read_vocabulary,
)
from tillhouse.llm.queries import RANK_FILE

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*"aelrstv'  \n\t1.é\xa0\x1c\x85 　漢“", "the", "'ll", "ing"]),
    max_size=25,
).map("".join)
property_test_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def build_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def encoders():
    lines = map(bytes.split, read_vocabulary(RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return Vocabulary(ranks), build_reference_encoder(ranks)


@property_test_settings
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text(st.characters(exclude_categories=("Cs", "Cn"))),
        max_size=4,
    )
)
def test_token_ids_match_tiktoken_with_and_without_cache(texts):
    vocabulary, reference_encode = encoders()
    piece_cache = PieceCache(
        lambda pieces: pa.array(map(vocabulary.encode, pieces), ID_LIST_TYPE),
        capacity=3,
    )
    for _ in range(2):
        assert piece_cache(pa.array(texts, pa.string())).to_pylist() == list(
            map(reference_encode, texts)
        )
    assert list(map(vocabulary.encode, texts)) == list(map(reference_encode, texts))


def test_long_pieces_are_not_cached():
    encode_calls = []

    def encode(pieces):
        encode_calls.append(pieces)
        return pa.array([[0]] * len(pieces), ID_LIST_TYPE)

    piece_cache = PieceCache(encode)
    long_piece = "漢字" * 100
    for _ in range(2):
        piece_cache(pa.array(["word", long_piece]))
    assert encode_calls == [["word", long_piece], [long_piece]]


@pytest.mark.parametrize("seed", range(5))
def test_merge_ties_resolve_leftmost_in_random_vocabularies(seed):
    rng = random.Random(seed)
    ranks = {bytes([byte]): byte for byte in range(256)}
    words = ["".join(rng.choices("aab", k=rng.randint(2, 30))) for _ in range(400)]
    for word in words[:40]:
        tokens = list(ranks)
        ids = build_reference_encoder(ranks)(word)
        if len(ids) > 1:
            pos = rng.randrange(len(ids) - 1)
            ranks[tokens[ids[pos]] + tokens[ids[pos + 1]]] = len(ranks)
    assert list(map(Vocabulary(ranks).encode, words)) == list(
        map(build_reference_encoder(ranks), words)
    )


@property_test_settings
@given(
    EDGE_CASE_TEXTS,
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 4), EDGE_CASE_TEXTS), max_size=4
    ),
)
def test_token_ids_match_tiktoken_after_edits_and_appends(text, edits):
    vocabulary, reference_encode = encoders()
    encoding = EditableEncoding(vocabulary, text)
    for offset, length, new_text in edits:
        start, end = (min(pos, len(encoding.text)) for pos in (offset, offset + length))
        encoding.replace(start, end, new_text[:3])
        assert encoding.ids == reference_encode(encoding.text)
        encoding.append(new_text[3:5])
        assert encoding.ids == reference_encode(encoding.text)


def test_edit_reencodes_only_nearby_pieces(monkeypatch):
    vocabulary, reference_encode = encoders()
    encoding = EditableEncoding(vocabulary, generate_text(1, 2000))
    original_extend = vocabulary.extend
    pieces = []

    def spy_extend(prefix_state, piece):
        pieces.append(piece)
        return original_extend(prefix_state, piece)

    monkeypatch.setattr(vocabulary, "extend", spy_extend)
    encoding.replace(5000, 5003, "new words")
    assert encoding.ids == reference_encode(encoding.text) and len(pieces) <= 4


def test_encode_decode_round_trip(spark):
    _, reference_encode = encoders()
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    encoded_df = encode_documents(
        create_docs_df(spark, EDGE_CASE_ROWS), read_vocabulary(RANK_FILE)
    )
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (
            doc_id,
            len(ids := reference_encode(text)),
            np.array(ids, "<u4").tobytes(),
            text.encode(),
        )
        for doc_id, text in texts
    )
    assert sort_rows(
        decode_documents(encoded_df, read_vocabulary(RANK_FILE)).collect()
    ) == sort_rows(texts)


def test_encodes_every_document_revision(spark):
    edits = [(3, 3, "re"), (None, None, "s"), None, (-5, 2, None), (99, 99, "!")]
    schema = "doc_id long, text string, edits array<struct<start: int, end: int, new: string>>"
    docs = spark.createDataFrame([(1, "the cat", edits), (None, None, None)], schema)
    texts = [
        "the cat",
        "there cat",
        "there cats",
        "there cats",
        "ere cats",
        "ere cats!",
    ]
    expected = [np.array(encoders()[1](text), "<u4").tobytes() for text in texts]
    assert sort_rows(encode_revisions(docs, read_vocabulary(RANK_FILE)).collect()) == [
        *((1, *revision) for revision in enumerate(expected)),
        (None, 0, b""),
    ]


def test_rejects_unknown_ids_and_invalid_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        encoders()[0].decode(np.array([50256]), np.array([0, 1]))
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            create_docs_df(spark, []), read_vocabulary(RANK_FILE)
        ).collect()
        == []
    )
