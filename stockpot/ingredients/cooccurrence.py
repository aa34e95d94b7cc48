"""Ingredient co-occurrence analysis. ``recipes`` has one row per ``id`` with a ``names`` array."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from stockpot.operators.graphs import pagerank
from stockpot.operators.rows import union_all
from stockpot.pantry.baskets import distinct_name_sets
from stockpot.scratch import materialize, materialize_table


def pair_lifts(recipes: DataFrame, min_count: int = 3) -> DataFrame:
    """Compute lift for ingredient pairs that co-occur in at least ``min_count`` recipes."""
    baskets = distinct_name_sets(recipes)
    frequent = _frequent_names(baskets, min_count)
    pairs = _pair_counts(_filter_frequent_names(baskets, frequent)).where(
        col("together") >= min_count
    )
    for side in "ab":
        pairs = pairs.join(
            frequent.toDF(f"name_{side}", f"recipes_{side}"), f"name_{side}"
        )
    count_product = col("recipes_a").cast("double") * col("recipes_b")
    lift = (col("together") * float(_recipe_count(baskets)) / count_product).alias(
        "lift"
    )
    return pairs.select("name_a", "name_b", "together", "recipes_a", "recipes_b", lift)


def centrality(recipes: DataFrame) -> DataFrame:
    """Compute PageRank on the ingredient graph, with edges weighted by co-occurrence count."""
    baskets = distinct_name_sets(recipes)
    nodes = baskets.select(explode("names").alias("node")).distinct()
    ranks = pagerank(nodes, _pair_counts(baskets).toDF("a", "b", "weight"))
    return ranks.toDF("ingredient", "neighbours", "centrality")


def frequent_itemsets(
    recipes: DataFrame,
    max_size: int = 4,
    min_count: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find itemsets of up to ``max_size`` ingredients that meet ``min_count`` and ``min_support``.

    Uses Apriori: only frequent itemsets are extended, one item at a time. Spark's ``FPGrowth`` has
    no size limit, so a few identical long ingredient lists would make it enumerate every subset.
    """
    baskets = distinct_name_sets(recipes)
    recipe_count = _recipe_count(baskets)
    threshold = max(min_count, math.ceil(recipe_count * min_support))
    frequent = _frequent_names(baskets, threshold)
    levels = [frequent.select(array("name").alias("itemset"), "recipes")]
    candidates = _extend_itemsets(
        _init_itemsets(materialize(_filter_frequent_names(baskets, frequent)))
    )
    for _ in range(1, max_size):
        candidates = _extend_itemsets(candidates)
        counts = candidates.groupBy("itemset").agg(F.sum("recipes").alias("recipes"))
        levels.append(
            materialize_table(counts.where(col("recipes") >= threshold), "itemsets")
        )
        candidates = candidates.join(levels[-1], "itemset", "left_semi")
    return union_all(levels).select(
        col("itemset").alias("names"),
        size("itemset").cast("bigint").alias("size"),
        "recipes",
        try_divide("recipes", lit(recipe_count)).alias("support"),
    )


def _recipe_count(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("recipes")).first()[0] or 0


def _frequent_names(baskets: DataFrame, threshold: int) -> DataFrame:
    occurrences = baskets.select(explode("names").alias("name"), "recipes")
    counts = occurrences.groupBy("name").agg(F.sum("recipes").alias("recipes"))
    return materialize_table(
        counts.where(col("recipes") >= threshold), "frequent-names"
    )


def _filter_frequent_names(baskets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune infrequent ingredients, which cannot be part of any frequent itemset."""
    return (
        baskets.select("id", "recipes", explode("names").alias("name"))
        .join(frequent, "name", "left_semi")
        .groupBy("id", "recipes")
        .agg(sort_array(collect_list("name")).alias("names"))
    )


def _pair_counts(baskets: DataFrame) -> DataFrame:
    """Count recipes per pair. Pairs are generated per row and pre-aggregated before the shuffle."""
    itemsets = _extend_itemsets(_extend_itemsets(_init_itemsets(baskets)))
    pairs = itemsets.selectExpr(
        "itemset[0] AS name_a", "itemset[1] AS name_b", "recipes"
    )
    return pairs.groupBy("name_a", "name_b").agg(F.sum("recipes").alias("together"))


def _init_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        array().cast("array<string>").alias("itemset"), "names", "recipes"
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend each ``itemset`` with each of its sorted ``names``, keeping only subsequent names."""
    return candidates.select(
        "*", posexplode("names").alias("position", "name")
    ).selectExpr(
        "array_append(itemset, name) AS itemset",
        "slice(names, position + 2, size(names) - position - 1) AS names",
        "recipes",
    )
