"""Test that every query with reference SQL returns exactly the same rows as that SQL."""

from __future__ import annotations

import json
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from stockpot.plans import sql
from stockpot.plans.registry import named_queries
from stockpot.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    plans_for_huge_inputs,
    run_reference_sql,
    uncoalesced,
)

QUERIES = named_queries()

# Queries that use an overlap join, one per scoring method.
OVERLAP_JOIN_QUERIES = [
    "candidate_counts",
    "pantry_closest",
    "pantry_cookable",
    "pantry_next_purchase",
    "search_as_of",
    "search_distinct_recipes",
    "search_top_hits",
    "search_whole_groceries",
    "search_with_limits",
    "similar_recipes",
]


def with_canonical_json(table: pa.Table) -> pa.Table:
    """Normalize JSON columns so comparisons ignore whitespace, key order and escaping."""
    for name in {"record", "payload"} & set(table.column_names):
        normalized = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(normalized, pa.string())
        )
    return table


def check(name: str, tables: Tables) -> None:
    actual = QUERIES[name](tables.spark, tables.folder).toArrow()
    expected = run_reference_sql(name, tables.folder)
    assert_same_rows(with_canonical_json(actual), with_canonical_json(expected))


def check_selected_queries(request, tables: Tables) -> dict[str, Future]:
    """Check the queries of all tests that use the requesting fixture.

    A query over small tables leaves most cores idle, so several run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(check, name, tables) for name in query_names}


@pytest.fixture(scope="module")
def provided_outcomes(request, provided):
    return check_selected_queries(request, provided)


@pytest.fixture(scope="module")
def odd_outcomes(request, odd):
    with uncoalesced(odd.spark):
        return check_selected_queries(request, odd)


@pytest.fixture(scope="module")
def huge_plan_outcomes(request, odd):
    with plans_for_huge_inputs():
        return check_selected_queries(request, odd)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_provided_tables(provided_outcomes, name):
    provided_outcomes[name].result()


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases(odd_outcomes, name):
    odd_outcomes[name].result()


@pytest.mark.parametrize("name", OVERLAP_JOIN_QUERIES)
def test_matches_sql_on_edge_cases_with_large_input_plan(huge_plan_outcomes, name):
    huge_plan_outcomes[name].result()
