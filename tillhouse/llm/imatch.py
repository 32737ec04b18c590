"""I-Match document fingerprinting using only built-in Spark functions.

Each document is reduced to its distinct terms within an inverse document frequency (IDF) band,
which are sorted and hashed (Chowdhury et al., 2002). Changing one term changes that hash, so random
subsets of the lexicon are hashed too (Kołcz et al., 2004). Here the subsets form nested chains,
each sampling half of the previous subset. Sparser subsets tolerate larger edits, so the fraction of
matching signatures decreases gradually as two texts diverge.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    element_at,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    lpad,
    regexp_replace,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.documents import valid_utf8_text
from tillhouse.runtime.scratch import materialize

# Keep terms with a document frequency between 1 in 2,000 and 1 in 10.
IDF_BAND = (math.log(10), math.log(2000))
BROADCAST_TERMS = 1_000_000

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Lexicon:
    """The terms within the IDF band (64-bit hashes in the ``term`` column) and their count."""

    terms: DataFrame
    size: int


def _distinct_words() -> Column:
    """Return the distinct lowercase alphanumeric words, always preceded by an empty string."""
    return array_distinct(
        split(concat(lit(" "), lower(valid_utf8_text())), _SEPARATORS)
    )


def _hash_all_terms(words: Column) -> Column:
    """Hash the sorted words or, if there are none, the text with whitespace removed."""
    symbols = regexp_replace(valid_utf8_text(), r"(?U)\s+", "")
    return when(F.size(words) > 1, xxhash64(sort_array(words))).otherwise(
        xxhash64(symbols)
    )


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND) -> Lexicon:
    """Build a lexicon of the terms whose IDF lies within ``idf_band``, inclusive.

    IDF is ``ln(total rows / rows containing the term)``, counting duplicate and empty rows.
    Regardless of corpus size, the lexicon has at most ``exp(upper)`` times the average number of
    distinct terms per document, where ``upper`` is the band's upper bound.
    """
    words_df = docs.select(explode(_distinct_words()).alias("word")).filter(
        "word != ''"
    )
    doc_freq_df = words_df.groupBy(xxhash64("word").alias("term")).count()
    in_band = log(lit(docs.count()) / col("count")).between(*idf_band)
    terms_df = materialize(doc_freq_df.filter(in_band).select("term"))
    return Lexicon(terms_df, terms_df.count())


def _chain_signatures(terms: Column, chain_idx: int, depth: int) -> Column:
    """Hash ``depth`` successively halved subsets of the terms. Empty subsets yield null."""

    def append_subsample(acc: Column, seed: Column) -> Column:
        subsample = F.filter(element_at(acc, -1), lambda term: xxhash64(term, seed) < 0)
        return array_append(acc, subsample)

    seeds = sequence(lit(chain_idx * depth), lit((chain_idx + 1) * depth - 1))
    subsets = F.slice(aggregate(seeds, array(terms), append_subsample), 2, depth)
    return transform(subsets, lambda subset: when(F.size(subset) > 0, xxhash64(subset)))


def fingerprint_documents(
    docs: DataFrame,
    lexicon: Lexicon | None = None,
    keys: Sequence[str] = ("doc_id",),
    n_chains: int = 3,
    chain_depth: int = 8,
    min_terms: int = 5,
) -> DataFrame:
    """Return each row's ``keys`` and its ``signatures``, an array of 64-bit hashes.

    Use the first signature as the grouping key. It covers all of the document's terms that are in
    the lexicon, which is built from ``docs`` by default. Documents with fewer than ``min_terms``
    such terms fall back to hashing all their distinct terms, to avoid collisions with unrelated
    documents. Signatures ignore case and whitespace differences, and null text is treated as empty.
    Rows with duplicate or null keys are preserved, other columns are ignored, and empty input
    returns no rows.
    """
    lexicon = lexicon or build_lexicon(docs)
    lexicon_df = lexicon.terms.select(col("term").alias("known"))
    if lexicon.size <= BROADCAST_TERMS:
        lexicon_df = broadcast(lexicon_df)

    key_aliases = [f"key_{i}" for i in range(len(keys))]
    tokenized_df = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        xxhash64(valid_utf8_text()).alias("text_hash"),
        _distinct_words().alias("words"),
        "text",
    ).withColumn("fallback", _hash_all_terms(col("words")))
    # Use explode_outer: with explode, Spark would split the text again to filter out empty arrays.
    words_df = tokenized_df.select(
        *key_aliases, "text_hash", "fallback", explode_outer("words").alias("word")
    )
    # The empty word is a per-row sentinel that preserves rows without terms and counts duplicates.
    is_sentinel = col("word") == ""
    doc_terms_df = (
        words_df.join(lexicon_df, xxhash64("word") == col("known"), "left")
        .filter(is_sentinel | col("known").isNotNull())
        .select(
            *key_aliases, "text_hash", "fallback", "known", is_sentinel.alias("is_row")
        )
        .groupBy(*key_aliases, "text_hash", "fallback")
        .agg(
            sort_array(collect_set("known")).alias("terms"),
            count_if("is_row").alias("rows"),
        )
    )

    terms = col("terms")
    primary_hash = when(F.size(terms) >= min_terms, xxhash64(terms)).otherwise(
        col("fallback")
    )
    subset_hashes = (_chain_signatures(terms, i, chain_depth) for i in range(n_chains))
    signatures_per_row = array_repeat(
        concat(array(primary_hash), *subset_hashes), col("rows").cast("int")
    )
    return doc_terms_df.select(
        *(col(alias).alias(key) for key, alias in zip(keys, key_aliases)),
        explode(signatures_per_row).alias("signatures"),
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring subsets that are empty in both texts."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        array_compact(matches)
    )


def format_signatures(signatures: Column) -> Column:
    """Format signatures as colon-separated hex strings, leaving empty subsets blank."""
    hex_strings = transform(
        signatures, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ":", ""))
