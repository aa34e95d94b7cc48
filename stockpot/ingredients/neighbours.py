"""Top-k recipe similarity search."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log1p,
    size,
    sort_array,
    transform,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.text import field_text, tokens
from stockpot.operators.overlap import Scoring, TermSets, prefix_entries_for_gain
from stockpot.operators.rows import join_skewed, top_k_per_group
from stockpot.operators.tiles import ColumnGetter
from stockpot.operators.top_matches import find_top_matches
from stockpot.scratch import materialize
from stockpot.search.postings import count_terms


def top_k_by_jaccard(
    recipes: DataFrame, k: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return each recipe's exact top ``k`` neighbours by Jaccard similarity of ingredient names."""
    members = materialize(recipes.withColumn("kind", fingerprint("names")))
    distinct_sets = members.select("kind", "names").distinct()
    terms = distinct_sets.select(
        "kind", size("names").alias("size"), explode("names").alias("term")
    )
    sets = TermSets.encode(
        terms,
        ["kind", "size"],
        terms.toDF("other", "other_size", "term"),
        ["other", "other_size"],
    )
    sets = replace(
        sets,
        left=sets.left.withColumn(
            "left_need", _min_jaccard_overlap("size", lit(threshold))
        ),
        right=sets.right.withColumn(
            "right_need", _min_jaccard_overlap("other_size", lit(threshold))
        ),
    )

    def jaccard(overlap: np.ndarray, get_column: ColumnGetter) -> np.ndarray:
        similarity = overlap / (get_column("size") + get_column("other_size") - overlap)
        return np.where(similarity >= threshold, similarity, np.nan)

    scoring = Scoring(jaccard, ties=["other_id"], traits=["other_size"])
    return _nearest_neighbours(
        members, sets, scoring, k, _min_jaccard_overlap("size", col("score"))
    ).selectExpr(
        "id", "rank", "other_id", "bigint(overlap) AS shared", "score AS similarity"
    )


def top_k_by_cosine(
    recipes: DataFrame, k: int = 5, threshold: float = 0.4
) -> DataFrame:
    """Return each recipe's approximate top ``k`` neighbours by TF-IDF cosine similarity.

    Scores are computed over title and ingredients and are exact. Candidate generation skips a
    recipe's most frequent terms if they could not reach ``threshold`` against a recipe that weights
    them equally, so a much shorter neighbour may be missed.
    """
    text = concat_ws(" ", "title", field_text("ingredients")).alias("text")
    token_fingerprint = fingerprint(sort_array(tokens("text")))
    members = materialize(
        recipes.select("id", text).withColumn("kind", token_fingerprint)
    )
    weights = _unit_tf_idf(members)
    sets = TermSets.encode(
        weights, ["kind"], weights.withColumnRenamed("kind", "other"), ["other"]
    )
    squared_weights = transform("left_weights", lambda weight: weight * weight)
    left = sets.left.withColumns(
        {"left_gains": squared_weights, "left_need": _min_cosine_mass(lit(threshold))}
    )
    left = left.withColumn("left_entries", prefix_entries_for_gain(lit(threshold)))
    sets = replace(sets, left=materialize(left))

    def cosine(dot_product: np.ndarray, get_column: ColumnGetter) -> np.ndarray:
        return np.where(dot_product >= threshold, np.minimum(dot_product, 1.0), np.nan)

    scoring = Scoring(cosine, ties=["other_id"])
    neighbours = _nearest_neighbours(
        members, sets, scoring, k, _min_cosine_mass(col("score"))
    )
    return neighbours.selectExpr("id", "rank", "other_id", "score AS similarity")


def _min_jaccard_overlap(size_column: str, similarity: Column) -> Column:
    """Return a lower bound on the overlap a set needs to reach a Jaccard similarity."""
    return col(size_column) * similarity - 1e-9


def _min_cosine_mass(cosine: Column) -> Column:
    """Return the squared-weight sum a unit vector needs on shared terms to reach ``cosine``."""
    return cosine * cosine - 1e-9


def _unit_tf_idf(members: DataFrame) -> DataFrame:
    """Return ``(kind, term, weight)`` rows of TF-IDF weights, L2-normalized per ``kind``."""
    distinct_texts = members.groupBy("kind").agg(
        count("*").alias("recipes"), F.min("text").alias("text")
    )
    term_counts = materialize(
        count_terms(distinct_texts, ["kind", "recipes"], {"text": col("text")})
    )
    num_recipes = term_counts.where("is_first").agg(F.sum("recipes")).first()[0] or 0
    idf = log1p(num_recipes / F.sum("recipes")).alias("idf")
    with_idf = join_skewed(term_counts, term_counts.groupBy("term").agg(idf), "term")
    raw_weights = with_idf.selectExpr("kind", "term", "tf * idf AS weight")
    l2_norm = "sqrt(sum(weight * weight) OVER (PARTITION BY kind))"
    return materialize(
        raw_weights.selectExpr("kind", "term", f"weight / {l2_norm} AS weight")
    )


def _nearest_neighbours(
    members: DataFrame, sets: TermSets, scoring: Scoring, k: int, min_overlap: Column
) -> DataFrame:
    """Search once per group of duplicate recipes (``kind``) and join the matches to its members.

    A group also matches itself, so ``k + 1`` matches are kept to allow for dropping the self-match.
    """
    others = members.selectExpr("kind AS other", "id AS other_id")
    lowest_ids = materialize(top_k_per_group(others, ["other"], ["other_id"], k + 1))
    right = materialize(
        sets.right.join(lowest_ids.where("rank = 1").drop("rank"), "other")
    )
    group_matches = find_top_matches(
        replace(sets, right=right), "kind", scoring, k + 1, min_overlap
    )
    order = [desc("score"), "other_id"]
    expanded_matches = group_matches.drop("other_id", "rank").join(
        lowest_ids.drop("rank"), "other"
    )
    group_neighbours = top_k_per_group(expanded_matches, ["kind"], order, k + 1)
    neighbours = join_skewed(
        members.select("id", "kind"), group_neighbours, "kind"
    ).where("id != other_id")
    return top_k_per_group(neighbours, ["id"], order, k)
