"""Cluster recipes into cooking styles by their ingredients."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, unwrap_udt

from stockpot.models.columns import FeatureBlock, ActiveFeatures
from stockpot.models.hashing import build_word_hasher
from stockpot.operators.rows import join_skewed
from stockpot.pantry.baskets import distinct_name_sets
from stockpot.scratch import materialize, materialize_table


def cluster_recipes(
    recipes: DataFrame, num_clusters: int = 12, seed: int = 7
) -> DataFrame:
    """Cluster recipes with k-means on unit vectors of their ingredient names.

    Returns ``id``, ``cluster`` and the exact squared ``distance`` to the cluster centroid. Recipes
    without ingredient names are excluded.
    """
    recipes = materialize(recipes)
    clustered = materialize(
        _assign_clusters(distinct_name_sets(recipes), num_clusters, seed)
    )
    with_distances = clustered.join(
        _compute_centroid_distances(clustered), "id"
    ).select("names", "cluster", "distance")
    return join_skewed(recipes, with_distances, "names").drop("names")


def _assign_clusters(name_sets: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if name_sets.isEmpty():
        return name_sets.withColumn("cluster", lit(0))
    term_counts = build_word_hasher(name_sets, "names", "counts").transform(
        name_sets.sortWithinPartitions("id")
    )
    normalized = materialize(
        Normalizer(inputCol="counts", outputCol="unit").transform(term_counts)
    )
    blocks = [FeatureBlock(unwrap_udt("unit"))]
    vectors = materialize(
        ActiveFeatures.of(normalized, blocks).vectors(
            normalized, blocks, name_sets.columns
        )
    )
    # Nearly all recipes are equidistant, so k-means|| has no advantage over random initialization.
    kmeans = KMeans(k=num_clusters, initMode="random", maxIter=40, seed=seed)
    # The block solver fails if there are fewer distinct recipes than clusters.
    kmeans.setParams(weightCol="recipes", predictionCol="cluster", solver="row")
    return kmeans.fit(vectors).transform(vectors).select(*name_sets.columns, "cluster")


def _compute_centroid_distances(clustered: DataFrame) -> DataFrame:
    """Compute each unit vector's squared distance as 1 - 2 * (recipe . centroid) + |centroid|^2."""
    entries = clustered.selectExpr(
        "id",
        "cluster",
        "recipes",
        "1 / sqrt(size(names)) AS value",
        "explode(names) AS name",
    )
    # Both broadcast tables have one row per cluster.
    cluster_sizes = broadcast(
        clustered.groupBy("cluster").agg(F.sum("recipes").alias("members"))
    )
    centroids = materialize_table(
        entries.join(cluster_sizes, "cluster")
        .groupBy("cluster", "name")
        .agg(expr("sum(value * recipes / members) AS mean")),
        "cluster-means",
    )
    squared_norms = broadcast(
        centroids.groupBy("cluster").agg(expr("sum(mean * mean) AS squared"))
    )
    return (
        entries.join(centroids, ["cluster", "name"])
        .join(squared_norms, "cluster")
        .groupBy("id")
        .agg(expr("greatest(0D, 1 - 2 * sum(value * mean) + max(squared)) AS distance"))
    )
