"""Redact personal data and the terms that could be used to re-identify it.

Masking an address is not enough if it appears next to a unique surname. Following Sánchez and
Batet (2016), a term's *disclosure* of a protected entity is PMI(entity; term) / IC(entity), where
the pointwise mutual information (PMI) and information content (IC) are computed from corpus-wide
document frequencies. The score is 1 if the term only occurs with the entity, and 0 if they co-occur
by chance. A term above the threshold is generalised if its generalised form is safe by the same
measure, and removed otherwise.

Co-occurrence is measured per document, and a disclosing term is redacted from every document that
mentions the entity. Two optimisations reduce the number of pairs without changing the result: terms
too common to exceed the threshold are pruned, and entities that occur in exactly the same documents
are scored together as one *cohort*.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    to_flat_bytes,
    map_batches,
    lengths_to_offsets,
    to_python_strings,
    split_batches,
    make_text_udf,
)
from tillhouse.llm.documents import select_corpus_columns, row_key
from tillhouse.llm.identifiers import IDENTIFIER_PREFILTER_PATTERN, find_identifiers
from tillhouse.llm.spans import SPAN_FIELDS, replace_spans, iter_matching_texts
from tillhouse.llm.words import split_words
from tillhouse.operators.joins import join_dimension
from tillhouse.runtime.scratch import materialize

PROTECTED, TERM = "protected", "term"

_COUNTING_BATCH_BYTES = 2 << 20
_COHORT_TERM_KEYS = ["cohort", "term"]
_EVIDENCE_TYPE = pa.struct(
    {
        "mentions": pa.list_(pa.struct(SPAN_FIELDS)),
        "entities": pa.list_(pa.string()),
    }
)
_TERM_COUNTS_SCHEMA = pa.schema({"term": pa.string(), "documents": pa.int64()})
_TERM_OCCURRENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "term": pa.string(),
        "is_free": pa.bool_(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "spans": pa.list_(pa.struct(SPAN_FIELDS | {"replacement": pa.string()})),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entities to protect and the thresholds for redacting terms.

    A term is unsafe if its disclosure of an entity exceeds ``max_disclosure`` and they co-occur in
    at least ``min_support`` documents. ``protected`` lists entities to mask in addition to
    identifiers, such as people or diagnoses. ``taxonomy`` maps lowercase terms to broader
    categories; other terms are generalised to their first two characters, as in ``19*``.

    With ``min_support`` above 1, terms that disclose an entity found in fewer documents than that
    are not redacted.
    """

    max_disclosure: float = 0.9
    min_support: int = 1
    protected: Sequence[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def mentions(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[str, int, int, str]]]]:
        """Yield each matching row's index and its mentions: (kind, start, end, normalised form)."""
        names = "|".join(map(re.escape, sorted(self.protected, key=len, reverse=True)))
        prefilter = (
            f"{IDENTIFIER_PREFILTER_PATTERN}|(?i:{names})"
            if names
            else IDENTIFIER_PREFILTER_PATTERN
        )
        for row, text in iter_matching_texts(texts, prefilter):
            row_mentions = list(find_identifiers(text))
            for match in (
                re.finditer(rf"(?<!\w)(?i:{names})(?!\w)", text) if names else ()
            ):
                row_mentions.append((PROTECTED, *match.span(), match[0].lower()))
            if row_mentions:
                yield row, row_mentions

    def broaden(self, terms: pa.Array) -> pa.Array:
        """Generalise each term to ``[category]`` or ``prefix*``, which cannot match a real term."""
        categories = pa.array(
            [f"[{name}]" for name in self.taxonomy.values()], pa.string()
        )
        term_categories = categories.take(
            pc.index_in(terms, pa.array(list(self.taxonomy), pa.string()))
        )
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, 2), "*", ""
        )
        return pc.coalesce(term_categories, prefixes)


def _tokenize_with_offsets(
    texts: pa.Array, mentions: Iterable[tuple[int, int]]
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased words, start and end offsets, and a mask of words outside all mentions.

    Offsets are in code points from the start of the first text.
    """
    words = split_words(texts)
    continuations = np.flatnonzero(to_flat_bytes(texts)[0] & 0xC0 == 0x80)
    starts, ends = (
        offsets - np.searchsorted(continuations, offsets)
        for offsets in (words.byte_starts, words.byte_ends)
    )
    is_unmasked = np.ones(len(starts), bool)
    for start, end in mentions:
        is_unmasked[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ] = False
    return pc.utf8_lower(words.distinct).take(words.codes), starts, ends, is_unmasked


def _extract_evidence(texts: pa.Array, policy: SanitisationPolicy) -> pa.Array:
    """Return each text's mention spans and distinct entities, or null if it has none."""
    evidence = [None] * len(texts)
    for row, mentions in policy.mentions(texts):
        evidence[row] = (
            [mention[:3] for mention in mentions],
            sorted({f"{kind}:{form}" for kind, _, _, form in mentions}),
        )
    return pa.array(evidence, _EVIDENCE_TYPE)


def _iter_term_postings(
    texts: pa.Array, policy: SanitisationPolicy
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield postings for the lowercased terms, then for their generalised forms.

    Each item holds the distinct terms and parallel arrays of unique (row, term index) pairs.
    """
    words = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.text_offsets))
    terms, codes = words.distinct, words.codes
    for transform in (pc.utf8_lower, policy.broaden):
        encoded = transform(terms).dictionary_encode()
        postings = np.sort(rows << 32 | encoded.indices.to_numpy()[codes])
        postings = postings[np.diff(postings, prepend=-1) > 0]
        terms = encoded.dictionary
        rows = postings >> 32
        codes = postings & 0xFFFFFFFF
        yield terms, rows, codes


def _compute_document_frequencies(
    corpus: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Compute the document frequency of each term and each generalised form."""

    def count_terms(batches: Batches) -> Batches:
        for batch in split_batches(batches, _COUNTING_BATCH_BYTES):
            for terms, _, codes in _iter_term_postings(batch["text"], policy):
                yield pa.record_batch([terms, np.bincount(codes)], _TERM_COUNTS_SCHEMA)

    counts = map_batches(corpus.select("text"), count_terms, _TERM_COUNTS_SCHEMA)
    return counts.groupBy("term").agg(F.sum("documents").alias("term_documents"))


def _find_exposed_documents(corpus: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Materialize the documents that mention an entity, along with their mentions and entities."""
    evidence_udf = make_text_udf(
        corpus.sparkSession,
        lambda texts: _extract_evidence(texts, policy),
        _EVIDENCE_TYPE,
    )
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
    annotated = corpus.withColumn("evidence", evidence_udf.asNondeterministic()("text"))
    return materialize(
        annotated.filter("evidence IS NOT NULL").select(row_key(), "text", "evidence.*")
    )


def _extract_term_occurrences(batches: Batches, policy: SanitisationPolicy) -> Batches:
    """Yield each text's distinct terms and generalised forms.

    ``is_free`` is true if the term occurs at least once outside the text's mentions.
    """
    for batch in split_batches(batches):
        offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
        mentions = (
            (offset + span["start"], offset + span["end"])
            for offset, spans in zip(offsets, batch["mentions"].to_pylist())
            for span in spans
        )
        terms, starts, _, is_unmasked = _tokenize_with_offsets(batch["text"], mentions)
        rows = np.searchsorted(offsets, starts, "right") - 1
        for forms in (terms, policy.broaden(terms)):
            encoded = forms.dictionary_encode()
            postings, inverse = np.unique(
                rows << 32 | encoded.indices.to_numpy(), return_inverse=True
            )
            keys = batch.select(["doc_id", "text_hash"]).take(postings >> 32)
            posting_terms = encoded.dictionary.take(postings & 0xFFFFFFFF)
            any_unmasked = (
                np.bincount(inverse[is_unmasked], minlength=len(postings)) > 0
            )
            yield pa.record_batch(
                [*keys.columns, posting_terms, any_unmasked], _TERM_OCCURRENCES_SCHEMA
            )


def _build_entity_memberships(exposed_docs: DataFrame) -> DataFrame:
    """Return (``row_key``, ``entity``) pairs with the entity's document count and ``cohort``."""
    doc_entities = exposed_docs.select("row_key", explode("entities").alias("entity"))
    entity_stats = doc_entities.groupBy("entity").agg(
        count("*").alias("entity_documents"),
        xxhash64(F.sum(col("row_key.text_hash").cast("decimal(38, 0)"))).alias(
            "cohort"
        ),
    )
    return join_dimension(doc_entities, entity_stats, "entity")


def _disclosure_score(
    n_docs: int, cooccurrences: Column, entity_documents: Column, term_documents: Column
) -> Column:
    information_content = log(lit(n_docs) / entity_documents)
    pmi = information_content + log(cooccurrences / term_documents)
    return coalesce(try_divide(pmi, information_content), lit(0.0))


def _get_terms_with_frequencies(
    corpus: DataFrame, exposed_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each exposed document's terms with their document frequencies and its ``cohorts``."""
    texts = exposed_docs.select("row_key.*", "text", "mentions")
    doc_terms = map_batches(
        texts,
        lambda batches: _extract_term_occurrences(batches, policy),
        _TERM_OCCURRENCES_SCHEMA,
    )
    doc_terms = doc_terms.select(
        struct("doc_id", "text_hash").alias("row_key"), "term", "is_free"
    )
    cohorts = (
        _build_entity_memberships(exposed_docs)
        .groupBy("row_key")
        .agg(collect_set(struct("cohort", "entity_documents")).alias("cohorts"))
    )
    return join_dimension(
        join_dimension(
            doc_terms, _compute_document_frequencies(corpus, policy), "term"
        ),
        cohorts,
        "row_key",
    )


def _score_cohort_terms(
    pairs: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    """Compute ``disclosure`` per cohort and term, given one row per document containing both."""
    count_cols = ["entity_documents", "term_documents"]
    return (
        pairs.groupBy(*_COHORT_TERM_KEYS, *count_cols)
        .agg(count("*").alias("together"), bool_or("is_free").alias("is_free"))
        .filter(col("is_free") & (col("together") >= policy.min_support))
        .withColumn(
            "disclosure",
            _disclosure_score(n_docs, *map(col, ["together", *count_cols])),
        )
    )


def measure_disclosure(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``disclosure`` and counts for (``entity``, ``term``) pairs meeting ``min_support``.

    An entity found in every document has no information content, so its disclosure is 0. Terms that
    occur only inside mentions in the entity's documents are omitted, as they are already masked.
    """
    corpus = select_corpus_columns(docs)
    exposed_docs = _find_exposed_documents(corpus, policy)
    pairs = _get_terms_with_frequencies(corpus, exposed_docs, policy).select(
        "*", inline("cohorts")
    )
    entity_cohorts = (
        _build_entity_memberships(exposed_docs).select("entity", "cohort").distinct()
    )
    return entity_cohorts.join(
        _score_cohort_terms(pairs, corpus.count(), policy), "cohort"
    ).select(
        "entity", "term", "together", "entity_documents", "term_documents", "disclosure"
    )


def _find_disclosing_terms(
    corpus: DataFrame, exposed_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Collect the terms that disclose a document's entities into ``telling``, per ``row_key``."""
    n_docs = corpus.count()

    def can_exceed_threshold(cohort: Column) -> Column:
        # The smaller document frequency is an upper bound on the co-occurrence count.
        counts = cohort["entity_documents"], col("term_documents")
        return (
            _disclosure_score(n_docs, least(*counts), *counts) > policy.max_disclosure
        )

    doc_terms = _get_terms_with_frequencies(corpus, exposed_docs, policy)
    pairs = doc_terms.select("*", inline(F.filter("cohorts", can_exceed_threshold)))
    pairs = materialize(pairs.drop("cohorts"))
    unsafe_pairs = _score_cohort_terms(pairs, n_docs, policy).filter(
        col("disclosure") > policy.max_disclosure
    )
    disclosing_terms = join_dimension(
        pairs, unsafe_pairs.select(*_COHORT_TERM_KEYS), _COHORT_TERM_KEYS, "left_semi"
    )
    # Materialize so Spark knows the result is small and can join it without shuffling the texts.
    return materialize(
        disclosing_terms.groupBy("row_key").agg(collect_set("term").alias("telling"))
    )


def _find_term_spans(
    text: str,
    mentions: Iterable[tuple[str, int, int, str]],
    disclosing_terms: list[str],
    policy: SanitisationPolicy,
) -> list[tuple[str, int, int, str]]:
    """Return a replacement span for each occurrence of a disclosing term outside the mentions.

    The term is generalised, or removed if its generalised form is also disclosing.
    """
    terms, starts, ends, is_unmasked = _tokenize_with_offsets(
        pa.array([text]), (span[1:3] for span in mentions)
    )
    is_disclosing = pc.is_in(terms, pa.array(disclosing_terms)).to_numpy(
        zero_copy_only=False
    )
    indices = np.flatnonzero(is_disclosing & is_unmasked)
    forms = to_python_strings(policy.broaden(terms.take(indices)))
    return [
        (TERM, start, end, "" if form in disclosing_terms else form)
        for start, end, form in zip(
            starts[indices].tolist(), ends[indices].tolist(), forms
        )
    ]


def _rewrite_documents(batches: Batches, policy: SanitisationPolicy) -> Batches:
    for batch in split_batches(batches):
        results = []
        for row in batch.to_pylist():
            spans = [
                (*span.values(), f"<{span['kind'].upper()}>")
                for span in row["mentions"]
            ]
            if row["telling"]:
                spans += _find_term_spans(row["text"], spans, row["telling"], policy)
            text = replace_spans(row["text"], [span[1:] for span in spans])
            results.append({"doc_id": row["doc_id"], "spans": spans, "text": text})
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact each document, returning ``doc_id``, the replaced ``spans`` and sanitised ``text``.

    Each span has a ``kind``, ``start``, ``end`` and ``replacement``. Identifiers come first, then
    protected names, then disclosing terms, with each kind sorted by start offset. Documents that
    mention no entities pass through unchanged and are never shuffled.

    Null text becomes an empty string with no spans. Duplicate rows and rows with null ids each
    count as a separate document and produce their own output row. Extra columns are ignored, and
    empty input returns no rows.
    """
    corpus = select_corpus_columns(docs)
    exposed_docs = _find_exposed_documents(corpus, policy)
    to_redact = join_dimension(
        exposed_docs, _find_disclosing_terms(corpus, exposed_docs, policy), "row_key"
    )
    to_redact = to_redact.select("row_key.doc_id", "text", "mentions", "telling")
    redacted_docs = map_batches(
        to_redact, lambda batches: _rewrite_documents(batches, policy), _RESULT_SCHEMA
    )

    def has_no_mentions(texts: pa.Array) -> pa.Array:
        is_clean = np.ones(len(texts), bool)
        is_clean[[row for row, _ in policy.mentions(texts)]] = False
        return pa.array(is_clean)

    clean_docs = corpus.filter(
        make_text_udf(docs.sparkSession, has_no_mentions, pa.bool_())("text")
    )
    return redacted_docs.unionByName(clean_docs.withColumn("spans", array()))
