"""Predict product categories from product names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, desc, explode, expr

from tillhouse.datasets import ROW_SEQ
from tillhouse.functions.names import name_words
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import keep_first
from tillhouse.runtime.scratch import materialize

# Hold out one in every N labelled products from training to evaluate the predictions.
HOLD_OUT_EVERY = 5


def _explode_name_words(products: DataFrame, *columns: str) -> DataFrame:
    words = explode(array_distinct(name_words("product_name")))
    return products.select(*columns, words.alias("word"))


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``products``, using the names and categories in ``train_df``.

    Each word in a name votes for its most frequent category. The vote is weighted by the square of
    that category's share of the word's occurrences, discounted for rare words, so discriminative
    words such as "lentils" outweigh generic ones such as "value". Names with no known words fall
    back to the most common category.
    """
    counts = (
        _explode_name_words(train_df, "category").groupBy("word", "category").count()
    )
    word_weights = counts.groupBy("word").agg(
        expr("min_by(category, struct(-count, category)) AS guess"),
        expr("CAST(pow(max(count) / (sum(count) + 1), 2) AS DECIMAL(8, 7)) AS vote"),
    )
    votes = join_dimension(
        _explode_name_words(products, "product_id"), word_weights, "word", "inner"
    )
    scores = votes.groupBy("product_id", "guess").agg(F.sum("vote").alias("votes"))
    top_categories = keep_first(scores, ["product_id"], [desc("votes"), "guess"])
    category_counts = train_df.groupBy("category").count()
    most_common = category_counts.selectExpr(
        "min_by(category, struct(-count, category))"
    ).scalar()
    return products.join(top_categories, "product_id", "left").select(
        *products.columns, coalesce("guess", most_common).alias("predicted_category")
    )


def fill_categories(products: DataFrame) -> DataFrame:
    """Predict categories for unlabelled products and for a holdout set of labelled ones.

    ``products`` is the cleaned product master table and must still include ``row_seq``.
    """
    valid_df = materialize(products.dropna(subset=["product_id", "product_name"]))
    is_train = col("category").isNotNull() & (col(ROW_SEQ) % HOLD_OUT_EVERY != 0)
    predictions = predict_categories(
        valid_df.filter(is_train), valid_df.filter(~is_train)
    )
    return predictions.select("product_id", "category", "predicted_category")


def fill_accuracy(filled: DataFrame) -> DataFrame:
    """Compute the holdout size and prediction accuracy from the output of ``fill_categories``."""
    return filled.selectExpr(
        "count(category) AS held_out",
        "avg(int(category = predicted_category)) AS accuracy",
    )
