"""Queries that match groceries to recipes on full ingredient names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from stockpot.catalog.versions import recipe_names
from stockpot.functions import cards
from stockpot.functions.names import normalize
from stockpot.pantry import checks, cooking, stand_ins
from stockpot.sources.tables import Tables


def ingredient_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize, deduplicate and sort each document's ingredient names."""
    documents = Tables(spark, data_dir).documents
    normalized = documents.select("doc_key", normalize("ingredients").alias("names"))
    return normalized.withColumn("n_names", size("names").cast("bigint"))


def recipe_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each document as a user-facing recipe card."""
    return Tables(spark, data_dir).documents.select(
        "doc_key", cards.recipe_card().alias("card")
    )


def pantry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, missing ingredients and rendered card for each pantry check."""
    report = checks.build_check_report(*_load_checks_and_documents(spark, data_dir))
    return report.select("check_id", "id", "matched", "missing", "card")


def pantry_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched and required ingredients for each pantry check."""
    report = checks.build_check_report(*_load_checks_and_documents(spark, data_dir))
    return report.selectExpr("check_id", "matched", "matched + size(missing) AS needed")


def pantry_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pantry check and missing ingredient."""
    report = checks.build_check_report(*_load_checks_and_documents(spark, data_dir))
    return report.select("check_id", explode("missing").alias("ingredient"))


def pantry_close_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients reported as missing that the user has under a similar spelling."""
    return checks.find_similar_names(*_load_checks_and_documents(spark, data_dir))


def pantry_stand_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest pantry items that cooks have accepted as substitutes for the missing ingredients."""
    tables = Tables(spark, data_dir)
    return stand_ins.suggest_substitutes(
        tables.checks, tables.documents, tables.read("cook_swaps")
    )


def shopping_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's weekly shopping list from the recipes they checked."""
    return checks.build_weekly_shopping_lists(
        *_load_checks_and_documents(spark, data_dir)
    )


def frequent_groceries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent groceries in pantry checks, with approximate counts."""
    return checks.find_frequent_groceries(Tables(spark, data_dir).checks)


def pantry_closest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three recipes with the fewest missing ingredients for each request."""
    return cooking.find_closest_recipes(*_load_requests_and_recipes(spark, data_dir))


def pantry_cookable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes fully covered by each request's groceries."""
    return cooking.find_cookable_recipes(*_load_requests_and_recipes(spark, data_dir))


def pantry_next_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the single purchase that would complete the most recipes for each request."""
    return cooking.suggest_next_purchases(*_load_requests_and_recipes(spark, data_dir))


def leftover_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five recipes that together use up each request's groceries."""
    return cooking.plan_leftover_menus(*_load_requests_and_recipes(spark, data_dir))


def ingredient_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare users' groceries with recipe ingredients to find gaps in catalog coverage."""
    return cooking.compare_supply_and_demand(
        *_load_requests_and_recipes(spark, data_dir)
    )


def _load_checks_and_documents(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.checks, tables.documents


def _load_requests_and_recipes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables.requests, recipe_names(tables.documents)
