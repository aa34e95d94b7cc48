"""Build the catalog's search index and convert requests into query terms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, sort_array, struct, when

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.text import tokens
from stockpot.operators.overlap import Scoring, TermSets
from stockpot.scratch import materialize, materialize_table
from stockpot.search import bm25
from stockpot.search.postings import count_terms, recipe_texts

# BM25 scoring for the term sets returned by ``SearchIndex.look_up``.
SCORING = Scoring(lambda total, pair: bm25.to_score(total), bm25.TIE_BREAKERS)


class Searchable(Protocol):
    """Index interface used for ranking, implemented by both per-job and stored indexes."""

    @property
    def members(self) -> DataFrame:
        """The ``profile``, ``id`` and ``doc_key`` of every document."""

    def look_up(self, queries: DataFrame) -> TermSets:
        """Build query and profile term sets for ``SCORING`` from :func:`with_query_key` output."""


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index built once per job and reused across batches of requests.

    Each delivery of a recipe is a separate document, so many documents have the same title and
    ingredients. These duplicates always score equally and are indexed once, as a *profile*.

    Attributes:
        members: The ``profile``, ``id``, ``doc_key`` and ``indexed_at`` of every document.
        postings: Each profile's terms with their saturation (``weight``), the profile's document
            count (``copies``), and its first ``id`` and ``doc_key`` in tie-break order.
        terms: Statistics per field and term, counting duplicate documents, and the term's
            maximum weight (``peak``).
    """

    members: DataFrame
    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> SearchIndex:
        """Index the search fields of ``documents``."""
        profile = fingerprint(*bm25.QUERY_CLAUSES).alias("profile")
        postings = materialize_table(
            build_profile_postings(documents, profile), "postings"
        )
        by_field = postings.where("is_first").groupBy("field")
        field_totals = by_field.agg(F.sum("copies"), F.expr("sum(copies * dl)"))
        doc_count, avgdl = (
            lookup(col("field")) for lookup in field_statistics(field_totals)
        )
        postings = postings.withColumn(
            "weight", bm25.saturation(col("tf"), col("dl"), avgdl)
        )
        term_stats = (
            postings.groupBy("field", "term")
            .agg(F.sum("copies").alias("df"), F.max("weight").alias("peak"))
            .withColumns({"avgdl": avgdl, "idf": bm25.idf(col("df"), doc_count)})
        )
        members = documents.select(profile, *bm25.TIE_BREAKERS, "indexed_at")
        return cls(members, postings, materialize_table(term_stats, "terms"))

    def look_up(
        self,
        queries: DataFrame,
        extra_key_cols: Sequence[str] = (),
        values: Sequence[str] = (),
    ) -> TermSets:
        """Build query and profile term sets for ``SCORING`` from :func:`with_query_key` output.

        Left rows are the distinct queries, with ``query``, ``extra_key_cols`` and an array for
        each term column in ``values``. Right rows are described in :meth:`against`.
        """
        key_cols = ["query", *extra_key_cols]
        matched_terms = query_terms(queries, key_cols).join(
            self.terms, ["field", "term"]
        )
        weight = F.expr("qtf * idf AS weight")
        gain = F.expr("qtf * idf * peak AS gain")
        left = matched_terms.select(*key_cols, field_term(), weight, gain, *values)
        return self.against(left, key_cols, ["weight"])

    def against(
        self, left: DataFrame, key_cols: Sequence[str], values: Sequence[str] = ()
    ) -> TermSets:
        """Encode ``left``, which has a :func:`field_term` column, and the profiles as term sets.

        Right rows have ``profile``, ``copies``, ``id``, ``doc_key`` and an array for each
        postings column in ``values``.
        """
        profile_cols = ["profile", "copies", *bm25.TIE_BREAKERS]
        right = self.postings.select(*profile_cols, field_term(), *values)
        return TermSets.encode(materialize(left), key_cols, right, profile_cols)


def with_query_key(
    requests: DataFrame, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``query``, a key shared by all requests with the same tokens and ``extra_key_cols``."""
    sorted_tokens = (
        sort_array(tokens(column)) for column in bm25.QUERY_CLAUSES.values()
    )
    return requests.withColumn("query", fingerprint(*sorted_tokens, *extra_key_cols))


def query_terms(queries: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate ``queries`` by query key and return their :func:`request_terms`."""
    distinct_queries = queries.select(
        *key_cols, *bm25.QUERY_CLAUSES.values()
    ).dropDuplicates(["query"])
    return request_terms(distinct_queries, key_cols)


def request_terms(requests: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return each request's query terms as ``keep_cols``, ``field``, ``term`` and ``qtf``."""
    text_by_field = {field: col(column) for field, column in bm25.QUERY_CLAUSES.items()}
    term_counts = count_terms(requests, keep_cols, text_by_field)
    return term_counts.select(*keep_cols, "field", "term", col("tf").alias("qtf"))


def field_term() -> Column:
    """Qualify ``term`` as ``field:term``, which is unambiguous as tokens never contain a colon."""
    return concat_ws(":", "field", "term").alias("term")


def build_profile_postings(documents: DataFrame, profile: Column) -> DataFrame:
    """Build each profile's postings, with its ``copies`` and first document in tie-break order."""
    search_fields = list(bm25.QUERY_CLAUSES)
    profiles = (
        documents.groupBy(*search_fields)
        .agg(
            count("*").alias("copies"), F.min(struct(*bm25.TIE_BREAKERS)).alias("first")
        )
        .select(*search_fields, profile, "copies", "first.*")
    )
    return count_terms(
        profiles, ["profile", "copies", *bm25.TIE_BREAKERS], recipe_texts(search_fields)
    )


def field_statistics(field_totals: DataFrame) -> tuple[Callable[[Column], Column], ...]:
    """Return lookup functions for a field's document count and average length.

    ``field_totals`` has one row per field: its name, document count and token count.
    """
    rows = field_totals.collect()

    def build_lookup_expr(values: dict[str, float], field: Column) -> Column:
        expr = lit(None).cast("double")
        for name, value in values.items():
            expr = when(field == name, value).otherwise(expr)
        return expr

    return (
        partial(build_lookup_expr, {field: doc_count for field, doc_count, _ in rows}),
        partial(
            build_lookup_expr,
            {field: token_count / doc_count for field, doc_count, token_count in rows},
        ),
    )
