"""Ingredient embeddings and nearest-neighbour substitute suggestions.

Two ingredients are similar if they co-occur with the same ingredients. Each is represented by its
positive pointwise mutual information (PPMI) with all others, reduced to a dense vector by truncated
SVD (Levy, Goldberg and Dagan, "Improving Distributional Similarity with Lessons Learned from Word
Embeddings", 2015). The SVD uses randomized subspace iteration, with each matrix multiplication
implemented as a join (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stockpot.operators.directions import to_list_array, to_matrix
from stockpot.operators.rows import top_k_per_group
from stockpot.operators.tiles import top_k_per_row
from stockpot.pantry.baskets import distinct_name_sets
from stockpot.scratch import materialize, materialize_table

# These bound task memory in the neighbour search. All pairs are compared regardless of the values.
NAMES_PER_BLOCK = 8192
_NAMES_PER_BATCH = 32

_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 2

# Recipe count at which the confidence weight is 0.5. Estimates from fewer recipes are mostly noise.
_HALF_CONFIDENCE_RECIPES = 4


def build_ingredient_embeddings(
    recipes: DataFrame, dimensions: int = 24, k: int = 5
) -> DataFrame:
    """Return each ingredient's unit ``vector`` and its ``k`` nearest neighbours as ``stand_ins``.

    Any ingredient can be a substitute, but rarer ones are down-weighted in the ranking because
    their embeddings are less reliable. ``similarities`` holds the unweighted cosine similarities.
    An ingredient with no positive associations gets the zero vector and no substitutes.
    """
    name_sets = distinct_name_sets(recipes)
    occurrences = name_sets.select(
        "recipes", "names", explode("names").alias("ingredient")
    )
    vectors = _embed(_build_association_matrix(occurrences), dimensions)
    counts = occurrences.groupBy("ingredient").agg(F.sum("recipes").alias("recipes"))
    ingredients = counts.join(vectors, "ingredient", "left")
    neighbours = _find_nearest_neighbours(
        materialize(counts.join(vectors, "ingredient")), k
    )
    return ingredients.join(neighbours, "ingredient", "left").select(
        "ingredient",
        "recipes",
        coalesce("vector", array_repeat(lit(0.0), dimensions)).alias("vector"),
        coalesce("nearest.stand_in", array()).alias("stand_ins"),
        coalesce("nearest.similarity", array()).alias("similarities"),
    )


def _confidence_weight(recipe_count):
    """Return the shrinkage weight for ``recipe_count``, which may be a Column or a NumPy array."""
    return recipe_count / (recipe_count + _HALF_CONFIDENCE_RECIPES)


def _build_association_matrix(occurrences: DataFrame) -> DataFrame:
    """Build the sparse ``ingredient`` by ``context`` matrix of confidence-weighted PPMI."""
    pair_counts = materialize_table(
        occurrences.withColumn("context", explode("names"))
        .where("ingredient != context")
        .groupBy("ingredient", "context")
        .agg(F.sum("recipes").alias("together"))
    )
    totals = materialize_table(
        pair_counts.groupBy("ingredient").agg(F.sum("together").alias("total"))
    )
    # Context distribution smoothing reduces PMI's bias towards rare contexts.
    smoothed_count = F.pow("total", 0.75)
    pair_count = col("together")
    context_prob = (smoothed_count / totals.agg(F.sum(smoothed_count)).scalar()).alias(
        "chance"
    )
    pmi = log(pair_count / col("total") / col("chance"))
    weighted_pmi = pmi * _confidence_weight(pair_count)
    return materialize_table(
        pair_counts.join(totals, "ingredient")
        .join(
            totals.select(col("ingredient").alias("context"), context_prob), "context"
        )
        .select("ingredient", "context", weighted_pmi.alias("strength"))
        .where("strength > 0")
    )


def _embed(matrix: DataFrame, dimensions: int) -> DataFrame:
    """Project each ``ingredient`` row onto the top singular vectors, as a unit ``vector``."""
    width = dimensions + _OVERSAMPLING_DIMENSIONS

    def multiply(vectors: DataFrame, join_key: str, group_key: str) -> DataFrame:
        sums = ", ".join(f"sum(strength * vector[{axis}])" for axis in range(width))
        grouped = matrix.join(vectors, join_key).groupBy(group_key)
        return materialize(grouped.agg(expr(f"array({sums}) AS vector")))

    random_vector = expr(
        f"transform(sequence(1, {width}), axis -> xxhash64(ingredient, axis) / 1e19)"
    )
    embeddings = (
        matrix.select("ingredient").distinct().withColumn("vector", random_vector)
    )
    for _ in range(1 + _POWER_ITERATIONS):
        context_vectors = multiply(embeddings, "ingredient", "context")
        singular_values, basis = _compute_svd(context_vectors, width)
        embeddings = multiply(
            _project_vectors(context_vectors, basis / singular_values),
            "context",
            "ingredient",
        )
    embeddings = materialize(
        _project_vectors(embeddings, _compute_svd(embeddings, width)[1][:, :dimensions])
    )
    l2_norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    unit_vector = expr("transform(vector, x -> x / length) AS vector")
    return (
        embeddings.withColumn("length", expr(l2_norm))
        .where("length > 0")
        .select("ingredient", unit_vector)
    )


def _compute_svd(df: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute singular values and right singular vectors from the small Gram matrix of ``df``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (to_matrix(batch["vector"]) for batch in batches):
            yield pa.record_batch(
                {"cell": np.arange(width**2), "value": (block.T @ block).ravel()}
            )

    gram = np.zeros(width**2)
    cells = df.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    for cell, value in cells.groupBy("cell").sum("value").collect():
        gram[cell] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(width, width))
    # Clip near-zero eigenvalues so that rounding noise is not scaled up to unit length.
    return (
        np.sqrt(eigenvalues[::-1].clip(min=1e-9 * eigenvalues[-1] + 1e-300)),
        eigenvectors[:, ::-1],
    )


def _project_vectors(df: DataFrame, basis: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors) @ basis)

    return df.withColumn("vector", project("vector"))


def _find_nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return each ingredient's ``nearest`` neighbours, ordered by descending score.

    Ingredients are hashed into blocks. Each pair of blocks forms a tile that emits only its top
    ``k`` per ingredient. Total work is quadratic in the vocabulary size, but tile size is bounded.
    """

    def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("ingredient")
        rows, columns, cosines, scores = _top_k_in_tile(queries, candidates, k)
        arrays = [
            queries["ingredient"].take(rows),
            candidates["ingredient"].take(columns),
            cosines,
            scores,
        ]
        return pa.table(arrays, ["ingredient", "stand_in", "similarity", "merit"])

    num_blocks = -(-vectors.count() // NAMES_PER_BLOCK) or 1
    block_id = pmod(xxhash64("ingredient"), lit(num_blocks))
    all_block_ids = explode(expr(f"sequence(0L, {num_blocks - 1}L)"))
    tile_keys = ["own_block", "other_block"]
    queries, candidates = (
        vectors.select("*", *block_cols)
        .toDF(*vectors.columns, *tile_keys)
        .groupBy(*tile_keys)
        for block_cols in ((block_id, all_block_ids), (all_block_ids, block_id))
    )
    schema = "ingredient string, stand_in string, similarity double, merit double"
    pairs = queries.cogroup(candidates).applyInArrow(score_tile, schema)
    top_pairs = top_k_per_group(pairs, ["ingredient"], [desc("merit"), "stand_in"], k)
    ranked = sort_array(collect_list(struct("rank", "stand_in", "similarity")))
    return top_pairs.groupBy("ingredient").agg(ranked.alias("nearest"))


def _top_k_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> list[np.ndarray]:
    """Return the row, column, cosine and score of the top ``k`` candidates for each query."""
    if not len(queries) or not len(candidates):
        return [np.empty(0, dtype) for dtype in (int, int, float, float)]
    left, right = (
        to_matrix(side["vector"].combine_chunks()) for side in (queries, candidates)
    )
    query_weights, candidate_weights = (
        _confidence_weight(side["recipes"].to_numpy()) for side in (queries, candidates)
    )
    self_indices = (
        pc.index_in(queries["ingredient"], candidates["ingredient"])
        .fill_null(-1)
        .to_numpy()
    )
    results = []
    for start in range(0, len(queries), _NAMES_PER_BATCH):
        batch = slice(start, start + _NAMES_PER_BATCH)
        cosines = left[batch] @ right.T
        self_match_rows = np.flatnonzero(self_indices[batch] >= 0)
        cosines[self_match_rows, self_indices[batch][self_match_rows]] = 0
        scores = cosines * np.minimum(candidate_weights / query_weights[batch, None], 1)
        rows, columns = top_k_per_row(scores, k)
        is_positive = cosines[rows, columns] > 0
        rows = rows[is_positive]
        columns = columns[is_positive]
        results.append(
            (start + rows, columns, cosines[rows, columns], scores[rows, columns])
        )
    return [np.concatenate(values) for values in zip(*results)]
