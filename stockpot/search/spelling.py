"""Spelling suggestions for grocery words that are not in the ingredient vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode, when

from stockpot.functions.text import field_text, tokens
from stockpot.operators.edit_distance import join_by_edit_distance
from stockpot.operators.rows import top_k_per_group
from stockpot.scratch import materialize


def suggest_spellings(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each unknown grocery ``term`` with its ``requests`` count and nearest known word.

    The maximum edit distance to a ``suggestion`` is 1 for words of three to five characters and 2
    for longer words. Ties are broken by highest document frequency, then lexicographically.
    """
    vocabulary = materialize(
        _count_rows_per_word(documents, field_text("ingredients"), "known", "documents")
    )
    query_words = _count_rows_per_word(requests, col("groceries"), "word", "requests")
    unknown_words = materialize(
        query_words.join(vocabulary, col("word") == col("known"), "left_anti")
    )
    length = F.length("word")
    eligible_words = unknown_words.where(length >= 3).select(
        "word", when(length <= 5, 1).otherwise(2).alias("max_distance")
    )
    suggestions = top_k_per_group(
        join_by_edit_distance(eligible_words, vocabulary),
        ["word"],
        ["distance", desc("documents"), "known"],
        1,
    )
    return unknown_words.join(suggestions, "word", "left").select(
        col("word").alias("term"),
        "requests",
        col("known").alias("suggestion"),
        "distance",
    )


def _count_rows_per_word(
    df: DataFrame, text: Column, word_col: str, count_col: str
) -> DataFrame:
    words = df.select(explode(array_distinct(tokens(text))).alias(word_col))
    return words.groupBy(word_col).agg(count("*").alias(count_col))
