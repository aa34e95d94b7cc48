"""Count the candidate documents that match each request, before ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from stockpot.operators.rows import join_skewed
from stockpot.scratch import materialize
from stockpot.search.index import (
    SearchIndex,
    with_query_key,
    field_term,
    query_terms,
    request_terms,
)

# Maps each hit count column to the request columns included in its query.
_HIT_COUNT_CLAUSES = {
    "title_hits": ("meal_type",),
    "ingredient_hits": ("groceries",),
    "total_hits": ("meal_type", "groceries"),
}


def count_clause_matches(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each request's query terms with their document frequency as ``documents``."""
    doc_freqs = index.terms.select("field", "term", col("df").alias("documents"))
    clauses = request_terms(requests, ["request_id"]).join(
        doc_freqs, ["field", "term"], "left"
    )
    return clauses.select("request_id", "field", "term", "qtf", "documents").fillna(
        0, "documents"
    )


def count_hits(requests: DataFrame, index: SearchIndex) -> DataFrame:
    """Return each request's exact hit counts for title, ingredients and either field."""

    def build_query_variant(count_name: str):
        query_cols = (
            (
                col(column) if column in _HIT_COUNT_CLAUSES[count_name] else lit("")
            ).alias(column)
            for column in _HIT_COUNT_CLAUSES["total_hits"]
        )
        return struct(lit(count_name).alias("count"), *query_cols)

    variants = requests.select(
        "request_id", inline(array(*map(build_query_variant, _HIT_COUNT_CLAUSES)))
    )
    queries = materialize(with_query_key(variants))
    term_sets = index.against(
        query_terms(queries, ["query"]).select("query", field_term()), ["query"]
    )
    hit_counts = join_skewed(
        queries, term_sets.count_partners(["query"]), "query", "left"
    )
    return (
        hit_counts.fillna(0, "partners")
        .groupBy("request_id")
        .agg(
            *(
                F.max(when(col("count") == name, col("partners"))).alias(name)
                for name in _HIT_COUNT_CLAUSES
            )
        )
    )
