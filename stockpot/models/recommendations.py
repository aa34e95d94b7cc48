"""Recommend recipes by collaborative filtering on the recipes that users have checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from stockpot.models.evaluation import Evaluation
from stockpot.models.factors import factorize
from stockpot.operators.directions import assign_lsh_buckets
from stockpot.operators.ordered import add_global_row_number
from stockpot.operators.rows import join_skewed, top_k_per_group
from stockpot.scratch import materialize

# Each user is assigned to a few LSH buckets of similar users, so the bucket count scales with users.
USERS_PER_BUCKET = 24
BUCKETS_PER_USER = 3


def build_interactions(checks: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and checked recipe ``id``.

    For users with multiple recipes, the most recently checked one is marked ``held_out``.
    """
    pairs = materialize(
        checks.join(documents.select("doc_key", "id"), "doc_key")
        .groupBy("user_id", "id")
        .agg(F.max(struct("checked_at", "check_id")).alias("last_check"))
    )
    last_id = when(count("*") > 1, max_by("id", "last_check")).alias("last_id")
    with_last_id = join_skewed(pairs, pairs.groupBy("user_id").agg(last_id), "user_id")
    return materialize(
        with_last_id.selectExpr("user_id", "id", "id <=> last_id AS held_out")
    )


def recommend(interactions: DataFrame, k: int = 10, seed: int = 7) -> DataFrame:
    """Recommend the top ``k`` recipes per user among those that only other users have checked.

    Implicit-feedback ALS identifies similar users. Scoring every recipe for every user would need a
    cross join, so the candidates are all recipes in the user's LSH buckets, regardless of global
    popularity, plus enough popular recipes to fill the list. The score is the ALS predicted
    preference plus the share of users who checked the recipe, within the buckets or overall.
    """
    if interactions.isEmpty():
        return interactions.selectExpr("user_id", "0L AS rank", "id", "0D AS score")
    user_factors, recipe_factors = factorize(interactions, seed)
    overall_share = (col("users") / user_factors.count()).alias("share")
    candidates = (
        _generate_candidates(user_factors, interactions, seed)
        .unionByName(
            recommend_most_popular(interactions, k).select(
                "user_id", "id", overall_share
            )
        )
        .groupBy("user_id", "id")
        .agg(F.max("share").alias("share"))
    )
    products = zip_with("user_factors", "recipe_factors", lambda a, b: a * b)
    score = aggregate(products, "share", lambda acc, x: acc + x)
    scored = (
        candidates.join(interactions, ["user_id", "id"], "left_anti")
        .join(recipe_factors, "id")
        .join(user_factors, "user_id")
        .select("user_id", "id", score.alias("score"))
    )
    ranked = top_k_per_group(scored, ["user_id"], [desc("score"), "id"], k)
    return materialize(ranked.select("user_id", "rank", "id", "score"))


def recommend_most_popular(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's ``k`` most popular unseen recipes, by number of ``users``.

    These are the first ``k`` unseen positions in the popularity ranking. Each is either in the top
    ``k`` or at most ``k`` positions after a recipe that the user has seen.
    """
    popularity = interactions.groupBy("id").agg((-count("*")).alias("fewer_users"))
    ranking = materialize(
        add_global_row_number(popularity, ["fewer_users", "id"], "place")
    )
    seen_ranks = interactions.join(ranking, "id").select("user_id", "place")
    candidate_ranks = expr(
        f"concat(sequence(1L, {k}L), sequence(place + 1, place + {k}))"
    )
    unseen_ranks = (
        seen_ranks.select("user_id", explode(candidate_ranks).alias("place"))
        .distinct()
        .join(seen_ranks, ["user_id", "place"], "left_anti")
    )
    top_k = top_k_per_group(unseen_ranks, ["user_id"], ["place"], k).join(
        ranking, "place"
    )
    return top_k.selectExpr("user_id", "id", "-fewer_users AS users")


def evaluate_recommendations(
    recommendations: DataFrame, interactions: DataFrame, k: int = 10
) -> Evaluation:
    """Compute the hit rate on held-out recipes, compared with a most-popular baseline."""
    test_df = interactions.where("held_out")
    baseline = recommend_most_popular(interactions.where("NOT held_out"), k)
    for name, predictions in (("by_model", recommendations), ("by_baseline", baseline)):
        hits = predictions.select("user_id", "id", lit(1).alias(name))
        test_df = test_df.join(hits, ["user_id", "id"], "left")
    return Evaluation.of(
        "hit rate", test_df, zeroifnull("by_model"), zeroifnull("by_baseline")
    )


def _generate_candidates(
    user_factors: DataFrame, interactions: DataFrame, seed: int
) -> DataFrame:
    """Pair each user with all recipes checked by users in the same LSH buckets.

    Each interaction joins only to its user's buckets, so the output is linear in ``interactions``.
    """
    buckets = assign_lsh_buckets(
        user_factors,
        "user_id",
        "user_factors",
        USERS_PER_BUCKET,
        BUCKETS_PER_USER,
        seed,
    )
    counts = interactions.join(buckets, "user_id").groupBy("group", "id").count()
    share = (F.sum("count") / (USERS_PER_BUCKET * BUCKETS_PER_USER)).alias("share")
    return buckets.join(counts, "group").groupBy("user_id", "id").agg(share)
