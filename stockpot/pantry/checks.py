"""Pantry checks, each of which compares one user's groceries with one recipe document."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_min,
    col,
    count_distinct,
    explode,
    inline,
    length,
    levenshtein,
    struct,
    transform,
)

from stockpot.functions.cards import recipe_card
from stockpot.functions.names import matched_count, missing_names, name_set, normalize
from stockpot.functions.periods import week_start
from stockpot.operators.rows import join_skewed, latest
from stockpot.schemas import RECIPE_FIELDS
from stockpot.scratch import materialize

# A frequent-items sketch that tracks M names has an error below _SKETCH_ERROR / M of the total count.
_SKETCH_ERROR = 4


def with_missing_ingredients(
    df: DataFrame, pantry_col: Column | str, documents: DataFrame
) -> DataFrame:
    """Join each row to its document and compare the array ``pantry_col`` with its ingredients.

    Adds the recipe fields, ``matched`` (a count) and ``missing`` (sorted names). Names must match
    exactly after :func:`normalize`. Rows with an unknown ``doc_key`` are dropped.
    """
    recipes = documents.select(
        "doc_key", *RECIPE_FIELDS, normalize("ingredients").alias("need")
    )
    return (
        df.withColumn("at_hand", normalize(pantry_col))
        .join(recipes, "doc_key")
        .withColumn("matched", matched_count("at_hand", "need"))
        .withColumn("missing", missing_names("at_hand", "need"))
        .drop("at_hand", "need")
    )


def build_check_report(checks: DataFrame, documents: DataFrame) -> DataFrame:
    """Apply :func:`with_missing_ingredients` to each check and add a user-facing recipe ``card``."""
    compared = with_missing_ingredients(checks, "have", documents)
    return compared.withColumn("card", recipe_card(col("missing")))


def find_similar_names(
    checks: DataFrame, documents: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match missing ingredients to the user's unused groceries by Levenshtein distance.

    The ``distance`` must be at most ``max_distance`` and less than half the ingredient's length.
    All comparisons run within a check's row.
    """

    def find_closest_match(ingredient: Column) -> Column:
        def build_candidate(unused_name: Column) -> Column:
            distance = levenshtein(ingredient, unused_name, max_distance).cast("bigint")
            return struct(
                distance.alias("distance"),
                unused_name.alias("have_name"),
                ingredient.alias("ingredient"),
            )

        def is_close_match(candidate: Column) -> Column:
            return (candidate["distance"] > 0) & (
                2 * candidate["distance"] < length(ingredient)
            )

        return array_min(F.filter(transform("spare", build_candidate), is_close_match))

    recipe_ingredients = documents.select(
        "doc_key", name_set("ingredients").alias("need")
    )
    return (
        checks.withColumn("have", name_set("have"))
        .join(recipe_ingredients, "doc_key")
        .withColumn("missing", array_except("need", "have"))
        .withColumn("spare", array_except("have", "need"))
        .select(
            "check_id", inline(array_compact(transform("missing", find_closest_match)))
        )
        .select("check_id", "ingredient", "have_name", "distance")
    )


def build_weekly_shopping_lists(checks: DataFrame, documents: DataFrame) -> DataFrame:
    """List missing ingredients per user and week, with the number of checked ``recipes`` using each.

    A user's stock comes from their latest check of that week.
    """
    user_week_cols = ["user_id", "week_start"]
    valid_checks = materialize(
        checks.join(documents, "doc_key", "left_semi").withColumn(
            "week_start", week_start("checked_at")
        )
    )
    latest_checks = latest(
        valid_checks.drop("doc_key"), user_week_cols, ["checked_at", "check_id"]
    )
    weekly_stock = latest_checks.select(
        *user_week_cols, name_set("have").alias("stock")
    )
    recipe_ingredients = documents.select(
        "doc_key", "id", name_set("ingredients").alias("need")
    )
    checked_recipes = (
        valid_checks.select(*user_week_cols, "doc_key")
        .distinct()
        .join(recipe_ingredients, "doc_key")
    )
    return (
        join_skewed(checked_recipes, weekly_stock, user_week_cols)
        .select(
            *user_week_cols,
            "id",
            explode(array_except("need", "stock")).alias("ingredient"),
        )
        .groupBy(*user_week_cols, "ingredient")
        .agg(count_distinct("id").alias("recipes"))
    )


def find_frequent_groceries(
    checks: DataFrame, min_share: float = 0.003, max_error: float = 0.0005
) -> DataFrame:
    """Find names that make up at least ``min_share`` of all name occurrences across checks.

    Uses a fixed-size sketch. The ``checks`` column is within ``max_error`` times ``total`` of the
    true count, and no reported name has a share more than ``max_error`` below ``min_share``.
    """
    threshold = min_share - max_error / 2
    k = math.ceil(2 / threshold)
    max_items_tracked = math.ceil(_SKETCH_ERROR / (max_error / 2))
    return (
        checks.select(explode(name_set("have")).alias("name"))
        .selectExpr(
            f"approx_top_k(name, {k}, {max_items_tracked}) AS top", "count(*) AS total"
        )
        .select(inline("top").alias("grocery", "checks"), "total")
        .where(col("checks") >= threshold * col("total"))
    )
