"""Queries on ingredient and recipe relationships, using only the latest document per recipe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpot.catalog.versions import current_recipes, recipe_names
from stockpot.ingredients import cooccurrence, neighbours, variations
from stockpot.ingredients.spellings import name_groups, with_group_names
from stockpot.pantry.checks import with_missing_ingredients
from stockpot.scratch import materialize, materialize_table
from stockpot.sources.tables import Tables


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring ingredient pairs and compute their lift."""
    return cooccurrence.pair_lifts(_load_recipes(spark, data_dir))


def ingredient_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four ingredients."""
    return cooccurrence.frequent_itemsets(_load_recipes(spark, data_dir))


def ingredient_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ingredient's centrality in the co-occurrence graph."""
    return cooccurrence.centrality(_load_recipes(spark, data_dir))


def ingredient_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients that substitute for each other in otherwise identical recipes."""
    return variations.find_substitutions(_load_recipes(spark, data_dir))


def recipe_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recipes into connected components linked by single-ingredient changes."""
    return variations.cluster_recipes(_load_recipes(spark, data_dir))


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours per recipe by Jaccard similarity of ingredients."""
    return neighbours.top_k_by_jaccard(_load_recipes(spark, data_dir))


def more_like_this_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per recipe by cosine similarity of text."""
    recipes = current_recipes(Tables(spark, data_dir).documents, "title", "ingredients")
    return neighbours.top_k_by_cosine(recipes)


def ingredient_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every ingredient spelling in any document or pantry to a canonical name."""
    tables = Tables(spark, data_dir)
    return name_groups(tables.documents, tables.checks)


def pantry_match_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pantry checks on canonical names, ignoring amounts, plurals, qualifiers and typos."""
    tables = Tables(spark, data_dir)
    groups = ingredient_name_groups(spark, data_dir)
    groups = materialize_table(groups.select("spelling", "name"), "name-groups")
    checks = with_group_names(tables.checks, "check_id", "have", groups)
    documents = materialize(
        with_group_names(tables.documents, "doc_key", "ingredients", groups)
    )
    return with_missing_ingredients(checks, "have", documents).select(
        "check_id", "id", "matched", "missing"
    )


def _load_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipe_names(Tables(spark, data_dir).documents)
