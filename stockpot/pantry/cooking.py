"""Suggest recipes for a request's groceries. ``recipes`` has one row per ``id``, with its ``names``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    max_by,
    row_number,
    size,
    split,
    try_divide,
    when,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.names import grocery_names, missing_names
from stockpot.operators.overlap import (
    Scoring,
    lexicographic_score,
    build_overlap_scoring,
)
from stockpot.operators.rows import join_skewed, top_k_per_group, union_all
from stockpot.operators.top_matches import find_top_matches
from stockpot.pantry.baskets import (
    BasketIndex,
    build_basket_term_sets,
    distinct_name_sets,
    with_baskets,
)
from stockpot.pantry.checks import with_missing_ingredients
from stockpot.scratch import materialize


def find_closest_recipes(
    requests: DataFrame, recipes: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` recipes per request with the fewest ``missing`` ingredients.

    A recipe must use at least one grocery. Ties are broken by most ``matched``, then lowest id.
    """
    baskets = with_baskets(requests)
    # Recipes with identical ingredients always tie, so only their k lowest ids can reach the top k.
    candidates = materialize(
        top_k_per_group(recipes, ["names"], ["id"], k).drop("rank")
    )
    scoring = Scoring(
        lambda overlap, get_col: lexicographic_score(
            overlap - get_col("size"), overlap
        ),
        ties=["id"],
        traits=["size"],
    )
    # Only a fully covered recipe (score > 0) sets a minimum overlap; any other could be outscored
    # by a smaller recipe.
    min_overlap = when(col("score") > 0, col("overlap"))
    ranked = find_top_matches(
        build_basket_term_sets(baskets, candidates, ["id"]),
        "basket",
        scoring,
        k,
        min_overlap,
    )
    return (
        ranked.join(candidates.withColumnRenamed("names", "need"), "id")
        .join(baskets, "basket")
        .select(
            "request_id",
            "rank",
            "id",
            col("overlap").cast("bigint").alias("matched"),
            missing_names("names", "need").alias("missing"),
        )
    )


def find_cookable_recipes(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Count the fully covered recipes per request and identify the one with the most ingredients."""
    baskets = with_baskets(requests)
    coverage = (
        BasketIndex.of(baskets)
        .covering(distinct_name_sets(recipes), ["id", "recipes"])
        .groupBy("basket", "size")
        .agg(F.sum("recipes").alias("recipes"), F.min("id").alias("id"))
        .groupBy("basket")
        .agg(
            F.sum("recipes").alias("cookable"),
            max_by("id", "size").alias("fullest_id"),
            F.max("size").alias("fullest_size"),
        )
    )
    request_coverage = join_skewed(baskets, coverage, "basket", "left")
    return request_coverage.drop("basket", "names").fillna(0, "cookable")


def suggest_next_purchases(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """For each request, return the ingredient to ``buy`` that completes the most recipes, if any."""
    baskets = with_baskets(requests)
    candidates = (
        BasketIndex.of(baskets)
        .lacking_one(distinct_name_sets(recipes), ["id", "recipes"])
        .groupBy("basket", col("lacking").alias("buy"))
        .agg(F.sum("recipes").alias("unlocked"), F.min("id").alias("example_id"))
    )
    best_purchases = top_k_per_group(
        candidates, ["basket"], [desc("unlocked"), "buy"], 1
    )
    suggestions = join_skewed(baskets, best_purchases, "basket")
    return suggestions.select("request_id", "buy", "unlocked", "example_id")


def plan_leftover_menus(
    requests: DataFrame, recipes: DataFrame, max_meals: int = 5
) -> DataFrame:
    """Greedily pick up to ``max_meals`` recipes per request, each using the most remaining groceries.

    Ties are broken by fewest ingredients, then lowest id. Baskets with the same remaining groceries
    are deduplicated before each search.
    """
    baskets = with_baskets(requests)
    term_sets = build_basket_term_sets(baskets, distinct_name_sets(recipes), ["id"])
    stock = term_sets.left.withColumnRenamed("basket_size", "remaining")
    picks = []
    for pick_number in range(1, max_meals + 1):
        stock = stock.withColumn("leftovers", fingerprint("left_terms"))
        leftover_sets = replace(
            term_sets, left=stock.select("leftovers", "left_terms").distinct()
        )
        top_matches = find_top_matches(
            leftover_sets,
            "leftovers",
            build_overlap_scoring("size"),
            1,
            need=col("overlap"),
        )
        picked = stock.join(
            top_matches.join(term_sets.right, "id"), "leftovers"
        ).selectExpr(
            "basket",
            f"{pick_number}L AS pick",
            "id",
            "bigint(overlap) AS used",
            "remaining - bigint(overlap) AS remaining",
            "array_except(left_terms, right_terms) AS left_terms",
        )
        picks.append(materialize(picked))
        stock = (
            picks[-1]
            .where("size(left_terms) > 0")
            .select("basket", "remaining", "left_terms")
        )
        if stock.isEmpty():
            break
    menus = baskets.join(union_all(picks), "basket")
    return menus.select("request_id", "pick", "id", "used", "remaining")


def rerank_by_missing_ingredients(hits: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign ``pantry_rank`` to each request's search hits, fewest missing ingredients first.

    Expects few hits per request. Hits with no exact grocery match rank last.
    """
    order_by = [col("matched") == 0, size("missing"), desc("matched"), "search_rank"]
    pantry_rank = row_number().over(Window.partitionBy("request_id").orderBy(*order_by))
    return (
        with_missing_ingredients(hits.drop("id"), split("groceries", ","), documents)
        .withColumnRenamed("rank", "search_rank")
        .withColumn("pantry_rank", pantry_rank.cast("bigint"))
        .select(
            "request_id", "pantry_rank", "search_rank", "doc_key", "matched", "missing"
        )
    )


def compare_supply_and_demand(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """For each ingredient, count the recipes that use it and the requests and users that list it."""
    supply = (
        recipes.select(explode("names").alias("ingredient"))
        .groupBy("ingredient")
        .agg(count("*").alias("recipes"))
    )
    demand = (
        requests.select(
            "user_id", explode(grocery_names("groceries")).alias("ingredient")
        )
        .groupBy("ingredient")
        .agg(count("*").alias("requests"), count_distinct("user_id").alias("users"))
    )
    joined = supply.join(demand, "ingredient", "full").fillna(0)
    return joined.withColumn("requests_per_recipe", try_divide("requests", "recipes"))
