"""Queries that train and apply a model. Holdout metrics are logged at INFO level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpot.catalog.versions import recipe_names
from stockpot.models import recommendations, styles, text_models, vectors
from stockpot.sources.tables import Tables


def meal_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's meal type from its text."""
    tables = Tables(spark, data_dir)
    predictions = text_models.predict_meal_types(
        tables.read_spread("recipe_docs"), tables.labels
    )
    text_models.evaluate_meal_types(predictions, tables.labels)
    return predictions


def prep_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's preparation time from its text."""
    tables = Tables(spark, data_dir)
    predictions = text_models.predict_prep_times(
        tables.read_spread("recipe_docs"), tables.labels
    )
    text_models.evaluate_prep_times(predictions, tables.labels)
    return predictions


def recipe_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the recipes into twelve cooking styles."""
    return styles.cluster_recipes(recipe_names(Tables(spark, data_dir).documents))


def recipe_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten recipes per user, holding out each user's last checked recipe from training."""
    tables = Tables(spark, data_dir)
    interactions = recommendations.build_interactions(
        tables.read("pantry_checks"), tables.documents
    )
    user_recommendations = recommendations.recommend(interactions.where("NOT held_out"))
    recommendations.evaluate_recommendations(user_recommendations, interactions)
    return user_recommendations


def ingredient_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding and candidate substitutes for each ingredient."""
    return vectors.build_ingredient_embeddings(
        recipe_names(Tables(spark, data_dir).documents)
    )
