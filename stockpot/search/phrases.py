"""Matching groceries as phrases: ``olive oil`` finds ``2 cups olive oil``, not ``sesame oil``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    explode,
    posexplode,
    size,
    sort_array,
    split,
    transform,
)

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.text import tokens
from stockpot.operators.overlap import TermSets, build_overlap_scoring
from stockpot.operators.rows import top_k_per_group
from stockpot.operators.top_matches import find_top_matches
from stockpot.scratch import materialize


def find_top_phrase_matches(
    requests: DataFrame, recipes: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` recipes per request, ranked by the number of matching grocery phrases.

    A phrase must match within a single ingredient. Ties are broken by fewest ingredients
    (``elements``), then by lowest id.
    """
    items = transform(
        split("groceries", ","), lambda item: array_join(tokens(item), " ")
    )
    unique_phrases = sort_array(array_remove(array_distinct(items), ""))
    queries = materialize(
        requests.select("request_id", unique_phrases.alias("wanted")).withColumn(
            "query", fingerprint("wanted")
        )
    )
    query_phrases = queries.dropDuplicates(["query"]).select(
        "query", explode("wanted").alias("term")
    )
    # Recipes with identical ingredients always tie, so only the k lowest ids can reach the top k.
    candidates = top_k_per_group(
        recipes.select("id", "ingredients"), ["ingredients"], ["id"], k
    )
    recipe_phrases = materialize(_extract_candidate_phrases(candidates, query_phrases))
    term_sets = TermSets.encode(
        query_phrases, ["query"], recipe_phrases, ["id", "elements"]
    )
    ranked = find_top_matches(
        term_sets, "query", build_overlap_scoring("elements"), k, need=col("overlap")
    )
    phrase_count = col("overlap").cast("bigint").alias("phrases")
    return queries.join(ranked, "query").select(
        "request_id", "rank", "id", phrase_count, "elements"
    )


def _extract_candidate_phrases(
    recipes: DataFrame, query_phrases: DataFrame
) -> DataFrame:
    """Extract each recipe's n-grams whose first word and length match those of a query phrase."""
    words = split("term", " ")
    ngram_specs = query_phrases.select(
        words[0].alias("word"), size(words).alias("length")
    ).distinct()
    ingredient_count = size("ingredients").cast("bigint").alias("elements")
    phrase = array_join(F.slice("words", col("position") + 1, col("length")), " ")
    return (
        recipes.select(
            "id",
            ingredient_count,
            explode(transform("ingredients", tokens)).alias("words"),
        )
        .select("*", posexplode("words").alias("position", "word"))
        .join(ngram_specs, "word")
        .where(col("position") + col("length") <= size("words"))
        .select("id", "elements", phrase.alias("term"))
        .distinct()
    )
