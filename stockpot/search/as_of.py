"""Point-in-time search: evaluate past requests against the catalog as of the request time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from stockpot.operators.ordered import OrderedGroups, fold_past_events
from stockpot.operators.overlap import Scoring
from stockpot.operators.rows import join_skewed
from stockpot.operators.tiles import ColumnGetter
from stockpot.operators.top_matches import find_top_matches
from stockpot.scratch import materialize
from stockpot.search import bm25
from stockpot.search.index import SearchIndex, with_query_key, field_term, query_terms
from stockpot.search.ranking import HIT_COLUMNS


def find_best_matches_as_of(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each request with its ``visible_docs`` count and best match among those documents.

    A document is visible if ``indexed_at <= requested_at``, and scores use statistics from
    visible documents only. The statistics are running totals over time, so the catalog is
    indexed once rather than once per timestamp.
    """
    index_events = materialize(
        index.members.groupBy("profile", "indexed_at")
        .agg(
            count("*").alias("arrived"),
            F.min(struct(*bm25.TIE_BREAKERS)).alias("first"),
        )
        .select("profile", "indexed_at", "arrived", "first.*")
    )
    # Requests with the same visible document count share the same catalog snapshot.
    queries = materialize(
        with_query_key(
            _with_corpus_stats(requests, index_events, index), ["visible_docs"]
        )
    )
    term_weights = _compute_term_weights(queries, index_events, index)
    term_sets = index.against(term_weights, ["query", "requested_at"], ["tf", "dl"])
    candidates = _keep_running_tie_winners(index_events, ["profile"]).join(
        term_sets.right.drop(*bm25.TIE_BREAKERS), "profile"
    )
    term_sets = replace(term_sets, right=materialize(candidates))
    scoring = Scoring(
        _score_if_visible,
        bm25.TIE_BREAKERS,
        contribution=_term_contribution,
        contenders=_keep_running_tie_winners,
    )
    top_hits = find_top_matches(
        term_sets, "query", scoring, 1, bm25.total_lower_bound()
    ).select("query", *HIT_COLUMNS)
    matches = queries.join(top_hits, "query", "left")
    return matches.select(*requests.columns, "visible_docs", *HIT_COLUMNS)


def _term_contribution(term: ColumnGetter) -> np.ndarray:
    saturation = bm25.saturation(
        term("right_tfs"), term("right_dls"), term("left_avgdls")
    )
    return term("left_weights") * saturation


def _score_if_visible(total: np.ndarray, pair: ColumnGetter) -> np.ndarray:
    return np.where(
        pair("indexed_at") <= pair("requested_at"), bm25.to_score(total), np.nan
    )


def _with_corpus_stats(
    requests: DataFrame, index_events: DataFrame, index: SearchIndex
) -> DataFrame:
    """Add ``visible_docs`` and ``sizes``, a map of field to visible document and token counts."""
    field_lengths = (
        index.postings.where("is_first")
        .groupBy("profile")
        .pivot("field", list(bm25.QUERY_CLAUSES))
    ).max("dl")
    increments = {"visible_docs": col("arrived")}
    size_entries = []
    for field in bm25.QUERY_CLAUSES:
        increments[f"{field}_n"] = when(col(field).isNotNull(), col("arrived"))
        increments[f"{field}_tokens"] = col(field) * col("arrived")
        size = struct(
            col(f"{field}_n").alias("n"), col(f"{field}_tokens").alias("tokens")
        )
        size_entries += [lit(field), size]
    events_with_lengths = join_skewed(index_events, field_lengths, "profile", "left")
    aggregations = {name: (F.sum, increment) for name, increment in increments.items()}
    order_by = ("requested_at", "request_id")
    with_stats = fold_past_events(
        requests, order_by, events_with_lengths, "indexed_at", [], **aggregations
    )
    with_stats = with_stats.fillna(0, list(aggregations))
    return with_stats.select(
        *requests.columns, "visible_docs", create_map(*size_entries).alias("sizes")
    )


def _compute_term_weights(
    queries: DataFrame, index_events: DataFrame, index: SearchIndex
) -> DataFrame:
    """Compute each query term's ``weight`` (``qtf * idf``) and ``avgdl`` as of the request time.

    A term's ``peak`` saturation uses the current average field length. A longer historical
    average can increase scores, so ``gain`` is scaled up to remain an upper bound on the term's
    contribution.
    """
    terms = query_terms(queries, ["query", "requested_at", "sizes"])
    terms = terms.withColumn("size", col("sizes")[col("field")]).drop("sizes")
    current_stats = index.terms.selectExpr(
        "field", "term", "peak", "avgdl AS avgdl_today"
    )
    terms = materialize(terms.join(current_stats, ["field", "term"]))
    distinct_terms = terms.select("field", "term").distinct()
    postings = join_skewed(index.postings, distinct_terms, ["field", "term"])
    term_events = postings.select("profile", "field", "term").join(
        index_events, "profile"
    )
    order_by = ("requested_at", "query")
    doc_freq_agg = (F.sum, col("arrived"))
    terms_as_of = fold_past_events(
        terms, order_by, term_events, "indexed_at", ["field", "term"], df=doc_freq_agg
    )
    avgdl = col("size.tokens") / col("size.n")
    weight = col("qtf") * bm25.idf(col("df"), col("size.n"))
    gain = weight * col("peak") * greatest(lit(1.0), avgdl / col("avgdl_today"))
    value_cols = (weight.alias("weight"), gain.alias("gain"), avgdl.alias("avgdl"))
    return terms_as_of.where("df > 0").select(
        "query", "requested_at", field_term(), *value_cols
    )


def _keep_running_tie_winners(rows: DataFrame, alike: Sequence[str]) -> DataFrame:
    """Keep the rows that were first in their group's tie-break order when they were indexed.

    ``alike`` lists the grouping columns. Rows in a group always have equal scores.
    """
    tie_break_key = struct(*bm25.TIE_BREAKERS)
    groups = OrderedGroups.of(rows, alike, ["indexed_at", *bm25.TIE_BREAKERS])
    with_prior_min = groups.preceding(leader=(F.min, tie_break_key)).rows
    return with_prior_min.where(
        isnull("leader") | (tie_break_key < col("leader"))
    ).select(rows.columns)
