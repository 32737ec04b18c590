"""Language identification with error-correcting output codes.

Each language is assigned a binary codeword, and each bit is predicted by a logistic classifier over
hashed byte n-grams. Decoding is loss-weighted (Escalera et al., 2010): the distance to a codeword
is the classifiers' loss against it, weighted by each classifier's validation accuracy for that
language. A prediction is ambiguous if the second-nearest codeword is almost as close.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    create_map,
    length,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from tillhouse.llm.batches import to_flat_bytes, make_text_udf
from tillhouse.llm.documents import doc_id, valid_utf8_text
from tillhouse.llm.learning import Adam, minibatches, sigmoid
from tillhouse.llm.words import LETTER, MARK, classify_bytes
from tillhouse.operators.ordering import top_n_per_group

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 2000
MAX_LANGUAGES = 256
BUCKET_BITS = 14
MAX_NGRAM_LENGTH = 4
# A prediction is ambiguous unless the top language is at least twice as likely as the runner-up.
MIN_MARGIN = math.log(2)

# Training also uses excerpts of these lengths to improve accuracy on short texts.
_EXCERPT_CHARS = (20, 60)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 7
_FEATURES_TYPE = pa.struct(
    {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)
Features = tuple[np.ndarray, np.ndarray]


def extract_ngram_features(texts: pa.Array) -> Iterator[Features]:
    """Yield each text's n-gram hash buckets and the square roots of their relative frequencies.

    An n-gram covers at most one lowercased word and its surrounding padding. Texts with no letters
    yield empty arrays.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_flat_bytes(padded)
    byte_classes = classify_bytes(data)
    letters = np.pad(
        data * ((byte_classes == LETTER) | (byte_classes == MARK)),
        (0, MAX_NGRAM_LENGTH),
    )
    n_bytes = len(data)
    # N-grams that cross a word boundary are zeroed, which maps them to the ignored bucket 0.
    hashes = np.zeros(n_bytes, np.uint32)
    buckets = np.empty((MAX_NGRAM_LENGTH, n_bytes), np.uint16)
    is_within_word = np.ones(n_bytes, bool)
    for i in range(MAX_NGRAM_LENGTH):
        if i >= 2:
            is_within_word &= letters[i - 1 : i - 1 + n_bytes] > 0
        hashes = (hashes * 0x01000193 + letters[i : i + n_bytes]) * is_within_word
        buckets[i] = hashes * (0x9E3779B1 * (2 * i + 1) % 2**32) >> 32 - BUCKET_BITS
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        has_letter = LETTER in byte_classes[start:end]
        counts = np.bincount(buckets[:, start : end if has_letter else start].ravel())[
            1:
        ]
        nonzero_buckets = np.flatnonzero(counts > 0)
        frequencies = counts[nonzero_buckets].astype(np.float32)
        yield nonzero_buckets, np.sqrt(frequencies / frequencies.sum())


def build_codewords(languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, with any two differing in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and a
    Hadamard code otherwise.
    """
    if languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = 1 << np.arange(languages)
        splits = np.arange(1, max(2, 2**languages // 2))
    else:
        rows = np.arange(languages)
        splits = np.arange(1, 2 ** (languages - 1).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & splits) % 2, 1, -1).astype(
        np.float32
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``weights`` has one column per bit. ``codes`` and ``reliability`` have one column per bit and
    one row per language.
    """

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Compute the loss-weighted distance from each row of margins to each codeword."""
        bit_weights = self.reliability / self.reliability.sum(axis=1, keepdims=True)
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        is_set = self.codes > 0
        return (
            loss_if_set @ (bit_weights * is_set).T
            + loss_if_clear @ (bit_weights * ~is_set).T
        )

    def predict(self, texts: pa.Array, min_margin: float = MIN_MARGIN) -> pa.Array:
        predictions = [(UNDETERMINED, 0.0, None, False)] * len(texts)
        features = list(extract_ngram_features(texts)) if self.languages else []
        rows = [row for row, (buckets, _) in enumerate(features) if len(buckets)]
        if rows:
            # Codewords differ in about half their bits, so doubling a distance gap gives log-odds.
            gaps = 2 * self.distances(
                _compute_margins([features[row] for row in rows], self.weights)
            )
            gaps -= gaps.min(axis=1, keepdims=True)
            scores = 1 / np.exp(-gaps).sum(axis=1)
            is_ambiguous = (gaps < min_margin).sum(axis=1) > 1
            top_two = np.argsort(gaps, axis=1, kind="stable")[:, :2].tolist()
            for row, labels, score, ambiguous in zip(
                rows, top_two, scores, is_ambiguous.tolist()
            ):
                best, *rest = (self.languages[label] for label in labels)
                predictions[row] = (
                    best,
                    round(score, 6),
                    rest[0] if rest else None,
                    ambiguous,
                )
        return pa.array(predictions, _PREDICTION_TYPE)


def _compute_margins(features: list[Features], weights: np.ndarray) -> np.ndarray:
    margins = [values @ weights.take(buckets, axis=0) for buckets, values in features]
    return np.array(margins, np.float64).reshape(len(features), weights.shape[1])


def _fit_bit_classifiers(features: list[Features], targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` and return the weights."""
    weights = np.zeros((1 << BUCKET_BITS, targets.shape[1]), np.float32)
    optimiser = Adam([weights], rate=0.05)
    for rows in minibatches(len(features), 64, steps=max(300, len(features) // 16)):
        batch = np.zeros((len(rows), len(weights)), np.float32)
        for dense_vector, row in zip(batch, rows):
            dense_vector[features[row][0]] = features[row][1]
        errors = sigmoid(batch @ weights) - (targets[rows] > 0)
        optimiser.step([batch.T @ errors / len(rows)])
    return weights


def _balanced_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct labelled texts by hash, with the same quota for every language."""
    labelled = (
        docs.select(col("lang").cast("string"), valid_utf8_text().alias("text"))
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    )
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    if not counts:
        return labelled
    quota = max(1, max_rows // len(counts))
    # Oversample at scan time so that only the sampled rows are shuffled to enforce the quota.
    oversample_size = 2 * quota + 20
    fractions = create_map(
        *(lit(x) for lang, n in counts for x in (lang, oversample_size / n))
    )
    sampled = labelled.filter(col("draw") <= fractions[col("lang")]).distinct()
    return top_n_per_group(sampled, ["lang"], ["draw"], quota)


def train_language_model(
    docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_rows`` documents.

    Duplicates and rows with a null language or no letters are dropped. If no rows remain, the
    model has no languages and predicts ``und`` for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        ngram_features = extract_ngram_features(texts)
        return pa.array(
            [(buckets.astype(np.int32), values) for buckets, values in ngram_features],
            _FEATURES_TYPE,
        )

    midpoint = (length("text") / 2).cast("int")
    variants = array(
        "text", *(substring("text", midpoint, size) for size in _EXCERPT_CHARS)
    )
    examples = (
        _balanced_sample(docs, max_rows)
        .select("lang", xxhash64("text").alias("key"), posexplode(variants))
        .select(
            "lang",
            "key",
            "pos",
            make_text_udf(docs.sparkSession, extract_features, _FEATURES_TYPE)("col"),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in ("lang", "key", "pos")])
    )
    example_langs = examples["lang"].to_pylist()
    languages = sorted(set(example_langs))
    labels = np.array([languages.index(lang) for lang in example_langs], int)
    codes = build_codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.empty((0, 0)), np.empty((0, 0)))
    features = [
        tuple(field.values.to_numpy() for field in row.values()) for row in examples[-1]
    ]

    is_validation = examples["key"].to_numpy() % 5 == 0
    is_validation[np.unique(labels, return_index=True)[1]] = False
    train_rows = np.flatnonzero(~is_validation)
    val_rows = np.flatnonzero(is_validation)
    weights = _fit_bit_classifiers(
        [features[row] for row in train_rows], codes[labels[train_rows]]
    )
    is_correct = (
        _compute_margins([features[row] for row in val_rows], weights)
        * codes[labels[val_rows]]
        > 0
    )
    one_hot = np.eye(len(languages))[labels[val_rows]].T
    reliability = (one_hot @ is_correct + 1) / (one_hot.sum(axis=1, keepdims=True) + 2)
    return LanguageModel(languages, codes, weights, reliability)


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts, min_margin),
        _PREDICTION_TYPE,
    )
    return predict_udf(valid_utf8_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

    Texts that are null or have no letters get ``und`` with a score of 0. Ties resolve to the
    language that sorts first and are flagged as ambiguous. Duplicate rows and null ids are
    processed normally, extra columns are ignored, and empty input returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model, min_margin)
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Keep documents unambiguously in one of ``languages`` (default: all model languages)."""
    prediction = _predict_language(docs.sparkSession, model, min_margin)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return docs.filter(
        prediction["lang_pred"].isin(sorted(allowed)) & ~prediction["ambiguous"]
    )
