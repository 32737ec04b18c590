"""Tests for language identification, evaluated by accuracy on unseen texts."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_docs_df,
    sort_rows,
    generate_text,
)
from tillhouse.llm import language_id
from tillhouse.llm.language_id import (
    build_codewords,
    identify_languages,
    filter_by_language,
    train_language_model,
)

LABELLED_ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(["en"] * 300 + [*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, None, "xx"),
        (2, "123", "yy"),
    ]
    return train_language_model(
        create_docs_df(spark, LABELLED_ROWS * 2 + invalid_rows, "lang")
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 7, 8, 9, 100])
def test_codeword_pairs_differ_in_at_least_half_of_their_bits(languages):
    codes = build_codewords(languages)
    dot_products = codes @ codes.T
    assert (dot_products[~np.eye(languages, dtype=bool)] <= 0).all()


def test_classifies_unseen_short_texts(model):
    assert model.languages == sorted(SYLLABLES)
    labels = [*SYLLABLES] * 100
    texts = pa.array(
        [generate_text(f"new {n}", 5, lang).upper() for n, lang in enumerate(labels)]
    )
    predictions = model.predict(texts)
    assert np.mean(np.array(predictions.field("lang_pred")) == labels) >= 0.98
    assert model.predict(texts[7:8])[0] == predictions[7]


def test_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    for language_index, code in enumerate(model.codes):
        flipped_margins = 4 * code * (1 - 2 * np.eye(len(code)))
        assert (model.distances(flipped_margins).argmin(axis=1) == language_index).all()
    differing_bits = np.flatnonzero(model.codes[0] != model.codes[1])[:3]
    margins = model.codes[:1].copy()
    reliability = np.ones(model.codes.shape)
    margins[:, differing_bits] *= -1
    reliability[:, differing_bits] = 0.1
    assert model.distances(margins).argmin() == 1
    assert replace(model, reliability=reliability).distances(margins).argmin() == 0


def test_flags_ties_and_mixed_language_texts_as_ambiguous(model):
    zero_weight_model = replace(
        model, weights=0 * model.weights, reliability=np.ones(model.codes.shape)
    )
    assert zero_weight_model.predict(pa.array(["word"])).to_pylist() == [
        {"lang_pred": "de", "score": 0.25, "runner_up": "en", "ambiguous": True}
    ]
    mixed_texts = [
        f"{generate_text(1, n, 'fr')} {generate_text(2, 100 - n, 'de')}"
        for n in range(0, 101, 2)
    ]
    ambiguous = model.predict(pa.array(mixed_texts)).field("ambiguous").to_pylist()
    assert any(ambiguous) and not any(ambiguous[:10] + ambiguous[-10:])


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (9006, 9007)] + [
        (1, generate_text(0, 30, "fr"))
    ]
    docs = create_docs_df(spark, rows)
    predictions = identify_languages(
        create_docs_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert sort_rows(undetermined) == [
        (doc_id, 0) for doc_id in (9001, 9002, 9003, 9004, None)
    ]
    filtered_df = filter_by_language(docs, model, languages=["en"])
    assert filtered_df.dtypes == docs.dtypes
    english_ids = [9005, 9008, 9008, 9009, 9009, None, -(2**62)]
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        zip(english_ids)
    )


def test_sample_is_bounded_and_balanced(spark):
    sample_df = language_id._balanced_sample(
        create_docs_df(spark, LABELLED_ROWS, "lang"), max_rows=80
    )
    assert dict(sample_df.groupBy("lang").count().collect()) == dict.fromkeys(
        SYLLABLES, 20
    )


@pytest.mark.parametrize(
    ("labelled", "answer"), [([], "und"), (LABELLED_ROWS[:1], "en")]
)
def test_trains_with_zero_or_one_language(spark, labelled, answer):
    trained_model = train_language_model(create_docs_df(spark, labelled, "lang"))
    assert trained_model.predict(pa.array(["word"])).field("lang_pred").to_pylist() == [
        answer
    ]
    assert identify_languages(create_docs_df(spark, []), trained_model).collect() == []
