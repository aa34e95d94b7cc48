"""Rank catalog documents for each request and build a reply from the best match."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    desc,
    lit,
    when,
    xxhash64,
    zip_with,
)

from stockpot.functions.cards import NO_MATCH_NOTICE, reply_text
from stockpot.operators.overlap import TermSets, prefix_entries_for_gain
from stockpot.operators.rows import prepare_key_filter, top_k_per_group
from stockpot.operators.top_matches import find_top_matches, find_top_dot_products
from stockpot.scratch import materialize, materialize_table
from stockpot.search import bm25
from stockpot.search.index import SCORING, Searchable, SearchIndex, with_query_key

HIT_COLUMNS = ("doc_key", "id", "score")


def find_top_hits(requests: DataFrame, index: Searchable, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per request: its columns, ``rank`` and ``HIT_COLUMNS``."""
    queries = with_query_key(requests)
    return queries.join(
        _rank_documents(index.look_up(queries), index, k), "query"
    ).drop("query")


def find_approx_top_hits(
    requests: DataFrame, index: SearchIndex, k: int = 10, prune_fraction: float = 0.5
) -> DataFrame:
    """Approximate :func:`find_top_hits`, trading some recall for lower cost.

    The row count is the same and scores are exact. Candidate generation skips a request's most
    frequent terms, which have the longest posting lists, up to ``prune_fraction`` of its maximum
    score. Skipped terms still contribute to the scores of documents retrieved by other terms.
    The first term with enough documents to fill the top ``k`` is never skipped.
    """
    queries = with_query_key(requests)
    term_sets = index.look_up(queries, values=["df"])
    prunable_gains = zip_with(
        "left_gains", "left_dfs", lambda gain, doc_freq: when(doc_freq >= 3 * k, gain)
    )
    total_gain = aggregate(
        array_compact(prunable_gains), lit(0.0), lambda acc, gain: acc + gain
    )
    left = term_sets.left.withColumn(
        "left_entries", prefix_entries_for_gain(total_gain * prune_fraction)
    )
    left = materialize(left.drop("left_dfs"))
    ranked = _rank_documents(replace(term_sets, left=left), index, k)
    return queries.join(ranked, "query").drop("query")


def find_best_matches(requests: DataFrame, index: Searchable) -> DataFrame:
    """Return every request with the ``HIT_COLUMNS`` of its top hit, or nulls if it has no hits."""
    queries = with_query_key(requests)
    best_matches = _rank_documents(index.look_up(queries), index, 1)
    return queries.join(best_matches.drop("rank"), "query", "left").drop("query")


def answer_requests(
    requests: DataFrame,
    documents: DataFrame,
    index: Searchable | None = None,
    notice: str = NO_MATCH_NOTICE,
) -> DataFrame:
    """Return the output of :func:`find_best_matches` with exactly one ``reply`` per request.

    The reply is the recipe card, or ``notice`` if nothing matches. Pass an existing ``index`` of
    ``documents`` to avoid rebuilding it.
    """
    queries = with_query_key(requests)
    index = index or SearchIndex.build(documents)
    best_matches = materialize_table(
        _rank_documents(index.look_up(queries), index, 1), "winners"
    )
    texts = documents.select("doc_key", "title", "ingredients", "instructions")
    # Prefilter so only matched texts are shuffled, even if there are too many matches to broadcast.
    key_filter = prepare_key_filter(
        best_matches.select(xxhash64("doc_key").alias("won")).distinct()
    )
    texts = texts.join(key_filter, xxhash64("doc_key") == col("won"), "left_semi")
    joined = queries.join(best_matches.join(texts, "doc_key"), "query", "left")
    reply = reply_text(col("doc_key").isNotNull(), notice).alias("reply")
    return joined.select(*requests.columns, *HIT_COLUMNS, reply)


def find_top_recipes(requests: DataFrame, index: SearchIndex, k: int = 5) -> DataFrame:
    """Rank like :func:`find_top_hits`, but deduplicate by recipe id, keeping its best document.

    ``copies_hit`` is the number of the recipe's documents that match the request.
    """
    queries = with_query_key(requests)
    term_sets = index.look_up(queries)
    recipe_profiles = index.members.groupBy("profile", "id").agg(
        F.min("doc_key").alias("doc_key"), count("*").alias("copies")
    )
    recipe_profiles = materialize(
        recipe_profiles.join(
            term_sets.right.drop("copies", *bm25.TIE_BREAKERS), "profile"
        )
    )
    # Recipes that share a profile tie on it, so only its k lowest ids can reach the top k.
    candidates = materialize(
        top_k_per_group(recipe_profiles, ["profile"], ["id"], k).drop("rank")
    )
    recipe_scoring = replace(SCORING, one_per="id")
    ranked = find_top_matches(
        replace(term_sets, right=candidates),
        "query",
        recipe_scoring,
        k,
        bm25.total_lower_bound(),
    )
    ranked = ranked.select("query", "rank", *HIT_COLUMNS)

    ranked_terms = ranked.select("query", "id").join(
        term_sets.left.select("query", "left_terms"), "query"
    )
    recipe_term_sets = TermSets(
        ranked_terms,
        recipe_profiles.select("id", "copies", "right_terms"),
        within=["id"],
    )
    hit_counts = recipe_term_sets.count_partners(["query", "id"])
    results = ranked.join(
        hit_counts.withColumnRenamed("partners", "copies_hit"), ["query", "id"]
    )
    return queries.join(results, "query").drop("query")


def _rank_documents(term_sets: TermSets, index: Searchable, k: int) -> DataFrame:
    """Rank profiles, then their documents. The top documents always belong to the top profiles."""
    ranked = find_top_dot_products(term_sets, "query", SCORING, k, bm25.RESOLUTION)
    if k > 1:
        members = top_k_per_group(
            index.members, ["profile"], bm25.TIE_BREAKERS, k
        ).select("profile", *bm25.TIE_BREAKERS)
        documents = ranked.select("query", "profile", "score").join(
            materialize(members), "profile"
        )
        ranked = materialize(
            top_k_per_group(
                documents, ["query"], [desc("score"), *bm25.TIE_BREAKERS], k
            )
        )
    return ranked.select("query", "rank", *HIT_COLUMNS)
