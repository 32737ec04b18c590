"""Duplicate detection in the product master using fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.names import name_words
from tillhouse.operators.graph import link_by_shared_value
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.runtime.scratch import materialize, releases_intermediates

# In shorter words, a single edit can mean a different product, e.g. "rice" and "ice".
MIN_TYPO_WORD_LENGTH = 5
# A word is a typo candidate if at most RARE_USES names contain it, or if its correction is at least
# USUAL_TO_SLIP times as frequent.
RARE_USES, USUAL_TO_SLIP = 2, 5

# Numbers, units and size words, which must match exactly and in order.
_SIZE_WORD_PATTERN = (
    r"\A(?:\p{N}.*|x|mg|g|gm|kg|ml|cl|l|ltr|oz|lb|mm|cm|m|pc|pcs|a+|x*[sl]"
    r"|(?:milli|centi|kilo)?(?:gram|litre|liter|metre|meter)s?)\z"
)


def _vocabulary(size_words: Column | str, other_words: Column | str) -> Column:
    """Build a match key from a name's size words in original order and its other words sorted."""
    return concat_ws(" ", size_words, lit("|"), sort_array(other_words))


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Pair each possible typo (``word``) with corrections (``meant``) it differs from by one
    deletion, transposition or substitution.

    Words are joined on hashes of their edit variants to avoid pairwise comparison. The number of
    words sharing a single-wildcard variant is bounded by the alphabet size.
    """
    occurrences = names.select(explode(array_distinct("other_words")).alias("word"))
    word_counts = materialize(occurrences.groupBy("word").agg(count("*").alias("uses")))
    char_positions = word_counts.withColumn(
        "at", explode(sequence(lit(1), length("word")))
    )
    wildcard_hash, deletion_hash, transposition_hash = (
        f"xxhash64(overlay(word PLACING {edit}))"
        for edit in (
            "'?' FROM at FOR 1",
            "'' FROM at FOR 1",
            "reverse(substring(word, at, 2)) FROM at FOR 2",
        )
    )
    observed_variants = union_by_name(
        [
            word_counts.withColumn("form", xxhash64("word")),
            char_positions.withColumn("form", expr(wildcard_hash)).drop("at"),
        ]
    )
    correction_variants = char_positions.filter(
        length("word") >= MIN_TYPO_WORD_LENGTH
    ).selectExpr(
        "word AS meant",
        "uses AS meant_uses",
        f"explode(array({wildcard_hash}, {deletion_hash}, {transposition_hash})) AS form",
    )
    word_freq = col("uses")
    correction_freq = col("meant_uses")
    is_rare = (word_freq <= RARE_USES) | (word_freq * USUAL_TO_SLIP <= correction_freq)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    pairs = (
        observed_variants.hint("merge")
        .join(correction_variants, "form")
        .filter("word != meant")
    )
    return pairs.filter(is_rare).select("word", "meant").distinct()


def _find_typo_matches(names: DataFrame) -> DataFrame:
    """Pair each ``product_id`` with the ``vocabulary`` of other names one typo correction away."""
    exploded_words = names.select("*", posexplode("other_words").alias("place", "word"))
    corrected = transform(
        "other_words",
        lambda word, i: when(i == col("place"), col("meant")).otherwise(word),
    )
    candidates = exploded_words.join(
        materialize(_find_typo_corrections(names)), "word"
    ).select("product_id", _vocabulary("sizes", corrected).alias("vocabulary"))
    return candidates.join(names, "vocabulary", "left_semi")


@releases_intermediates
def duplicate_products(products: DataFrame) -> DataFrame:
    """Find duplicate products and the canonical id to merge each into.

    Two names match if their numbers, units and size words are identical and in the same order, and
    the rest differs only in case, spacing, punctuation, word order or one typo in a longer word.
    ``master_product_id`` is the minimum id among transitively matched products, and ``match``
    describes how a product's name relates to that product's name.
    """
    words = name_words("product_name")
    # Spaces are only significant between two numbers.
    normalised_name = regexp_replace(
        array_join(words, " "), r"(?<!\p{N}) | (?!\p{N})", ""
    )
    tokenised = materialize(
        products.dropna(subset=["product_id"])
        .select(
            "product_id",
            "product_name",
            normalised_name.alias("spelling"),
            F.filter(words, lambda word: word.rlike(_SIZE_WORD_PATTERN)).alias("sizes"),
            F.filter(words, lambda word: ~word.rlike(_SIZE_WORD_PATTERN)).alias(
                "other_words"
            ),
        )
        .withColumn("vocabulary", _vocabulary("sizes", "other_words"))
        .filter("spelling <> ''")
    )
    by_name = tokenised.groupBy("vocabulary", "sizes", "other_words")
    distinct_names = materialize(by_name.agg(F.min("product_id").alias("product_id")))
    signatures = union_by_name(
        [
            tokenised.select(
                "product_id",
                explode(array("spelling", "vocabulary")).alias("signature"),
            ),
            _find_typo_matches(distinct_names).withColumnRenamed(
                "vocabulary", "signature"
            ),
        ]
    )
    linked = materialize(
        tokenised.join(
            link_by_shared_value(signatures, "product_id", "signature"), "product_id"
        )
    )
    groups = linked.groupBy("group_id").agg(
        count("*").alias("group_size"),
        min_by("product_name", "product_id").alias("master_product_name"),
        min_by("spelling", "product_id").alias("master_spelling"),
    )
    match_type = (
        when(col("product_id") == col("group_id"), "MASTER")
        .when(col("spelling") == col("master_spelling"), "SAME_NAME")
        .otherwise("SIMILAR_NAME")
    )
    return join_dimension(
        linked, groups.filter("group_size > 1"), "group_id", "inner"
    ).select(
        "product_id",
        "product_name",
        col("group_id").alias("master_product_id"),
        "master_product_name",
        "group_size",
        match_type.alias("match"),
    )
