"""Tests for the named corpus queries against their reference SQL and on empty tables."""

from __future__ import annotations

import pytest

from stockpot.llm import queries
from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows

QUERIES_WITH_SQL = [
    queries.host_quality,
    queries.benchmark_overlap,
    queries.jaccard_components,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.packed_pieces,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.pseudonymized_texts,
]


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir), run_reference_sql(query.__name__, data_dir)
    )


@pytest.mark.parametrize("query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
