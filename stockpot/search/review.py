"""Search diagnostics: score explanations, recipe exposure, quality metrics and refresh impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from stockpot.functions.periods import week_start
from stockpot.scratch import materialize_table
from stockpot.search import bm25
from stockpot.search.index import SearchIndex, request_terms
from stockpot.search.ranking import find_best_matches, find_top_hits


def compute_term_contributions(
    pairs: DataFrame, key_col: str, index: SearchIndex
) -> DataFrame:
    """Break down the score of each request-document pair by term.

    ``pairs`` must have ``key_col``, ``meal_type``, ``groceries`` and ``doc_key``. The output has
    one row per matching term, and a pair's ``contribution`` values sum to its score.
    """
    pairs_with_profile = pairs.join(
        index.members.select("doc_key", "profile"), "doc_key"
    )
    postings = index.postings.select("profile", "field", "term", "tf", "dl")
    matched_terms = (
        request_terms(pairs_with_profile, [key_col, "doc_key", "profile"])
        .join(postings, ["profile", "field", "term"])
        .join(index.terms, ["field", "term"])
    )
    saturation = bm25.saturation(col("tf"), col("dl"), col("avgdl"))
    contribution = (col("qtf") * col("idf") * saturation).alias("contribution")
    return matched_terms.select(
        key_col, "field", "term", "doc_key", "qtf", "tf", "df", contribution
    )


def score_pairs(pairs: DataFrame, key_col: str, index: SearchIndex) -> DataFrame:
    """Compute each pair's ``score`` and number of matching ``terms``, dropping unmatched pairs."""
    return (
        compute_term_contributions(pairs, key_col, index)
        .groupBy(key_col, "doc_key")
        .agg(
            count("*").alias("terms"),
            bm25.to_score(F.sum("contribution")).alias("score"),
        )
    )


def explain_best_matches(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Run :func:`compute_term_contributions` on each request's best match."""
    return compute_term_contributions(
        find_top_hits(requests, index, k=1), "request_id", index
    )


def compute_exposure(requests: DataFrame, index: SearchIndex, k: int = 10) -> DataFrame:
    """Count how often each recipe id ranks first or in the top ``k``, and for how many users."""
    impressions = (
        find_top_hits(requests, index, k)
        .groupBy("id", "user_id", "request_id")
        .agg(F.min("rank").alias("rank"))
    )
    exposure = impressions.groupBy("id").agg(
        count_if(col("rank") == 1).alias("best_for"),
        count("*").alias("listed_for"),
        count_distinct("user_id").alias("users"),
        F.min("rank").alias("best_rank"),
    )
    recipes = index.members.select("id").distinct()
    return recipes.join(exposure, "id", "left").fillna(
        0, ["best_for", "listed_for", "users"]
    )


def evaluate_weekly_quality(checks: DataFrame, index: SearchIndex) -> DataFrame:
    """Evaluate weekly search quality, using pantry checks of indexed documents as ground truth.

    Each check's groceries form the query, and its recipe is the expected result. The output has
    the weekly counts ``checks``, ``no_hit``, ``found_first`` (hits@1) and ``found_in_ten``
    (hits@10), plus ``mrr``, the mean reciprocal rank with misses counted as 0.
    """
    eval_requests = materialize_table(
        checks.join(index.members, "doc_key").select(
            "check_id",
            week_start("checked_at").alias("week_start"),
            col("id").alias("sought"),
            array_join("have", ",").alias("groceries"),
            lit("").alias("meal_type"),
        )
    )
    target_rank = F.min(when(col("id") == col("sought"), col("rank"))).alias("position")
    hit_metrics = (
        find_top_hits(eval_requests, index)
        .groupBy("week_start", "check_id")
        .agg(target_rank)
        .groupBy("week_start")
        .agg(
            count("*").alias("answered"),
            count_if(col("position") == 1).alias("found_first"),
            count("position").alias("found_in_ten"),
            F.sum(1 / col("position")).alias("reciprocals"),
        )
    )
    check_counts = eval_requests.groupBy("week_start").agg(count("*").alias("checks"))
    return (
        check_counts.join(hit_metrics, "week_start", "left")
        .fillna(0)
        .selectExpr(
            "week_start",
            "checks",
            "checks - answered AS no_hit",
            "found_first",
            "found_in_ten",
            "reciprocals / checks AS mrr",
        )
    )


def compare_best_matches(
    requests: DataFrame, old_index: SearchIndex, new_index: SearchIndex
) -> DataFrame:
    """Return each request's best recipe and score in both indexes, flagging recipe changes."""

    def get_prefixed_matches(index: SearchIndex, prefix: str) -> DataFrame:
        matches = find_best_matches(requests, index)
        return matches.selectExpr(
            "request_id", f"id AS {prefix}_id", f"score AS {prefix}_score"
        )

    joined = get_prefixed_matches(old_index, "old").join(
        get_prefixed_matches(new_index, "new"), "request_id"
    )
    return joined.withColumn("changed", ~col("old_id").eqNullSafe(col("new_id")))
