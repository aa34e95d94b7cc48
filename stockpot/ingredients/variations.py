"""Find recipes that differ by one ingredient.

Two such recipes are identical after removing at most one ingredient from each. Grouping on the
remaining ingredients, the *base*, finds them without pairwise comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    size,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.operators.graphs import connected_components
from stockpot.operators.rows import join_skewed
from stockpot.pantry.baskets import distinct_name_sets
from stockpot.scratch import materialize

# Minimum number of shared ingredients for two recipes to count as variations.
MIN_BASE_SIZE = 3

# Approximate number of ingredients on each side of a tile in the per-base self-join.
_TILE_SIZE = 1000


def find_substitutions(recipes: DataFrame) -> DataFrame:
    """Find ingredient pairs swapped between otherwise identical recipes, and count their bases.

    Every pair of ingredients with a common base yields a result row. Bases with many ingredients
    are split into tiles to distribute the self-join across tasks.
    """
    candidates = materialize(_leave_one_out_bases(distinct_name_sets(recipes)))
    shared_bases = candidates.groupBy("base").count().where("count > 1")
    tile_counts = shared_bases.select(
        "base", ceil(col("count") / _TILE_SIZE).alias("tiles")
    )
    tiled = join_skewed(candidates, tile_counts, "base").selectExpr(
        "base",
        "base_size",
        "name",
        "pmod(xxhash64(name), tiles) AS own",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    left = tiled.toDF("base", "base_size", "name_a", "row", "column")
    right = tiled.toDF("base", "base_size", "name_b", "column", "row")
    return (
        left.join(right.hint("merge"), ["base", "base_size", "row", "column"])
        .where("name_a < name_b")
        .groupBy("name_a", "name_b")
        .agg(count("*").alias("bases"), F.max("base_size").alias("largest_base"))
    )


def cluster_recipes(recipes: DataFrame) -> DataFrame:
    """Cluster recipes transitively connected by single-ingredient changes.

    Each cluster is identified by its lowest recipe id. A recipe is linked only to the lowest id for
    each of its bases, which gives the same connected components as linking every pair.
    """
    recipes = materialize(recipes)
    eligible = recipes.where(size("names") >= MIN_BASE_SIZE)
    full_bases = eligible.select("id", fingerprint("names").alias("base"))
    recipe_bases = materialize(
        full_bases.unionByName(_leave_one_out_bases(recipes).select("id", "base"))
    )
    hubs = recipe_bases.groupBy("base").agg(
        F.min("id").alias("hub"), count("*").alias("holders")
    )
    edges = join_skewed(recipe_bases, hubs.where("holders > 1"), "base").where(
        "id != hub"
    )
    components = connected_components(edges.selectExpr("id AS a", "hub AS b"))

    members = materialize(
        recipes.join(components.withColumnRenamed("node", "id"), "id", "left").select(
            "id", coalesce("component", "id").alias("component")
        )
    )
    cluster_stats = members.groupBy("component").agg(
        F.min("id").alias("family_id"), count("*").alias("family_size")
    )
    return join_skewed(members, cluster_stats, "component").drop("component")


def _leave_one_out_bases(recipes: DataFrame) -> DataFrame:
    exploded = recipes.where(size("names") > MIN_BASE_SIZE).withColumn(
        "name", explode("names")
    )
    return exploded.select(
        "id",
        "name",
        fingerprint(array_remove("names", col("name"))).alias("base"),
        (size("names") - 1).cast("bigint").alias("base_size"),
    )
