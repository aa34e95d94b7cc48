"""Search filtered by the user's diet and prep time constraints."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
)

from stockpot.functions.answers import minutes_limit
from stockpot.functions.text import fold
from stockpot.operators.overlap import TermSets
from stockpot.operators.tiles import ColumnGetter
from stockpot.operators.top_matches import find_top_matches
from stockpot.scratch import materialize
from stockpot.search import bm25
from stockpot.search.index import SCORING, SearchIndex, with_query_key
from stockpot.search.ranking import HIT_COLUMNS


def find_best_matches_within_limits(
    requests: DataFrame, index: SearchIndex, diet_rules: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each request with its best hit that satisfies its diet and prep time constraints.

    A hit is excluded if its ingredients contain a term banned by the requested diet, or if its
    labelled prep time exceeds the request's limit. Unknown diets, free-text time limits and
    missing prep time labels never exclude a hit.
    """
    constraints = {
        "wanted_diet": fold("diet"),
        "minutes_allowed": minutes_limit("prep_time"),
    }
    queries = with_query_key(requests.withColumns(constraints), list(constraints))
    term_sets = index.look_up(queries, list(constraints))
    candidates = (
        _deduplicate_by_prep_time(index, labels)
        .join(term_sets.right.drop(*bm25.TIE_BREAKERS), "profile")
        .join(_find_violated_diets(index, diet_rules), "profile", "left")
    )
    term_sets = TermSets(
        term_sets.left.withColumn("left_vetoes", array_compact(array("wanted_diet"))),
        materialize(
            candidates.withColumn("right_vetoes", coalesce("right_vetoes", array()))
        ),
    )
    scoring = replace(
        SCORING,
        score=_score_if_within_time_limit,
        traits=["prep_minutes", "right_vetoes"],
    )
    top_hits = find_top_matches(
        term_sets, "query", scoring, 1, bm25.total_lower_bound()
    ).select("query", *HIT_COLUMNS)
    return queries.join(top_hits, "query", "left").select(
        *requests.columns, *HIT_COLUMNS
    )


def _score_if_within_time_limit(total: np.ndarray, pair: ColumnGetter) -> np.ndarray:
    """Return the score, or NaN if the prep time exceeds the limit.

    A missing prep time or limit is NaN, which compares as false, so the pair is still scored.
    """
    return np.where(
        pair("prep_minutes") > pair("minutes_allowed"), np.nan, bm25.to_score(total)
    )


def _deduplicate_by_prep_time(index: SearchIndex, labels: DataFrame) -> DataFrame:
    """Keep the first document in tie-break order per profile and ``prep_minutes``.

    The other documents in each group can never be the best match.
    """
    with_prep_time = index.members.join(
        labels.select("doc_key", "prep_minutes"), "doc_key", "left"
    )
    deduplicated = with_prep_time.groupBy("profile", "prep_minutes").agg(
        F.min(struct(*bm25.TIE_BREAKERS)).alias("first")
    )
    return deduplicated.select("profile", "prep_minutes", "first.*")


def _find_violated_diets(index: SearchIndex, diet_rules: DataFrame) -> DataFrame:
    """Return the diets violated by each profile whose ingredients contain a banned term."""
    banned_terms = diet_rules.select(
        fold("diet").alias("diet"), fold("banned_term").alias("term")
    )
    return (
        index.postings.where(col("field") == "ingredients")
        .join(banned_terms.distinct(), "term")
        .groupBy("profile")
        .agg(sort_array(collect_set("diet")).alias("right_vetoes"))
    )
