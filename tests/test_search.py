"""Test search against worked examples and a brute-force reference."""

from __future__ import annotations

import pytest

from stockpot.functions.cards import NO_MATCH_NOTICE
from stockpot.ingest.job import as_documents
from stockpot.plans import ingest, ingredients, search
from stockpot.schemas import DOCUMENT_SCHEMA
from stockpot.search import stored_index
from stockpot.search.index import SearchIndex, with_query_key
from stockpot.search.ranking import (
    HIT_COLUMNS,
    answer_requests,
    find_approx_top_hits,
    find_top_hits,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    plans_for_huge_inputs,
    collect_as_dicts,
    to_sorted_rows,
    several_waves,
    run_reference_sql,
)

RECIPES = [
    (1, "Plain Pancake", ["egg", "flour", "milk"]),
    (2, "Green Salad", ["lettuce", "tomato", "cucumber"]),
    (3, "Big Breakfast Omelette", ["egg", "egg white", "olive oil", " Tomato "]),
    (4, "Quick Lunch", None),
    (5, "Dinner Rolls", ["flour", "sunflower oil", "eggs"]),
]
SEARCH_CASES = [
    ("egg, tomato", "breakfast", [(3, 2.617792), (1, 0.772113), (2, 0.772113)]),
    ("olive oil", "snack", [(3, 1.574968), (5, 0.693147)]),
    ("egg,egg", "snack", [(3, 1.671149), (1, 1.544227)]),
    (",", "lunch", [(4, 1.439842)]),
    ("tofu", "snack", []),
    ("EGGS", None, [(5, 1.203973)]),
]


@pytest.fixture(scope="module")
def documents(spark):
    return create_df(
        spark,
        [(f"doc:{r[0]}", *r, None, "batch", make_timestamp()) for r in RECIPES],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        (n, groceries, meal_type)
        for n, (groceries, meal_type, _) in enumerate(SEARCH_CASES)
    ]
    return create_df(
        spark, rows, "request_id bigint, groceries string, meal_type string"
    )


def test_top_hits_match_worked_examples(documents, requests):
    hits = find_top_hits(requests, SearchIndex.build(documents))
    expected = [
        (n, rank, *hit)
        for n, (_, _, expected_hits) in enumerate(SEARCH_CASES)
        for rank, hit in enumerate(expected_hits, start=1)
    ]
    assert_same_rows(hits.select("request_id", "rank", "id", "score"), expected)


def test_every_request_gets_one_reply(documents, requests):
    replies = to_sorted_rows(
        answer_requests(requests, documents), "request_id", "reply"
    )
    assert [request_id for request_id, _ in replies] == list(range(len(SEARCH_CASES)))
    assert (
        replies[3][1]
        == "Best match: Quick Lunch\nIngredients: None\nInstructions: None"
    )
    assert replies[4][1] == NO_MATCH_NOTICE


def test_empty_catalog_returns_no_match_notice(documents, requests):
    replies = answer_requests(
        requests, documents.where("id < 0"), notice="Nothing yet."
    )
    assert to_sorted_rows(replies, "reply") == [("Nothing yet.",)] * len(SEARCH_CASES)


def test_refresh_changes_match_searches_before_and_after_refresh(odd):
    requests = collect_as_dicts(odd.requests)
    old_hits = brute_force.compute_search_hits(
        requests, collect_as_dicts(odd.documents)
    )
    new_hits = brute_force.compute_search_hits(
        requests, collect_as_dicts(ingest.ingest_rescan(odd.spark, odd.folder))
    )
    expected = []
    for request_id in old_hits:
        before, after = (
            (hits[request_id] or [(None,) * 3])[0][1:] for hits in (old_hits, new_hits)
        )
        expected.append((request_id, *before, *after, before[0] != after[0]))
    assert any(row[-1] for row in expected)
    assert_same_rows(search.search_refresh_changes(odd.spark, odd.folder), expected)


def test_approximate_search_returns_valid_hits_with_high_recall(tables):
    with several_waves():
        actual = to_sorted_rows(
            search.search_top_hits_approx(tables.spark, tables.folder)
        )
    true_positives = 0
    reference_hits = brute_force.compute_search_hits(
        collect_as_dicts(tables.requests), collect_as_dicts(tables.documents)
    )
    for request_id, exact_hits in reference_hits.items():
        approx_hits = [row[2:] for row in actual if row[0] == request_id]
        assert len(approx_hits) == len(exact_hits[:10])
        assert approx_hits == [hit for hit in exact_hits if hit in approx_hits]
        true_positives += sum(
            score >= exact_hits[:10][-1][2] for _, _, score in approx_hits
        )
    assert true_positives >= 0.9 * len(actual)


@pytest.mark.parametrize(
    "query", [search.search_top_hits_approx, ingredients.more_like_this_approx]
)
def test_approximate_results_do_not_depend_on_the_plan(provided, query):
    baseline = query(provided.spark, provided.folder).toArrow()
    with plans_for_huge_inputs():
        assert_same_rows(query(provided.spark, provided.folder), baseline)


def test_approximate_search_returns_k_hits_when_each_matches_one_frequent_term(
    spark, as_if_huge
):
    frequent_terms = ["salt", "egg", "milk", "rice"]
    documents = [
        (f"doc:{n}", n, None, [frequent_terms[n % 4], f"own{n}"]) for n in range(200)
    ]
    request_rows = [(n, ", ".join([*frequent_terms, f"q{n}"])) for n in range(50)]
    requests = create_df(
        spark, request_rows, "request_id bigint, groceries string, meal_type string"
    )
    hits = find_approx_top_hits(
        requests, SearchIndex.build(create_df(spark, documents, DOCUMENT_SCHEMA))
    )
    assert hits.count() == 10 * len(request_rows)


@pytest.mark.parametrize("huge", [False, True])
def test_incremental_index_ranking_matches_full_rebuild(
    odd, work, request, monkeypatch, huge
):
    for num_buckets in (1, 3):
        work.index.catch_up(
            odd.documents.where(f"pmod(hash(doc_key), 3) < {num_buckets}")
        )
    if huge:
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(stored_index, "SCAN_FILTER_TERMS", 0)
    hits = find_top_hits(odd.requests, work.index).select(
        "request_id", "rank", *HIT_COLUMNS
    )
    assert_same_rows(hits, run_reference_sql("search_top_hits", odd.folder))


@pytest.mark.parametrize("postings_terms", [0, stored_index.POSTINGS_TERMS])
def test_stored_index_returns_same_hits_from_postings_and_profiles(
    documents, requests, work, monkeypatch, postings_terms
):
    monkeypatch.setattr(stored_index, "POSTINGS_TERMS", postings_terms)
    for max_id in (2, 5):
        work.index.catch_up(documents.where(f"id <= {max_id}"))
    expected = [
        (n, *hit) for n, (_, _, hits) in enumerate(SEARCH_CASES) for hit in hits
    ]
    assert_same_rows(
        find_top_hits(requests, work.index).select("request_id", "id", "score"),
        expected,
    )


def test_small_request_batch_pushes_down_term_filter(
    documents, requests, work, monkeypatch, capsys
):
    work.index.catch_up(documents)
    monkeypatch.setattr(stored_index, "materialize", lambda df: df)
    work.index.look_up(with_query_key(requests)).right.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [In(number" in plan
        and "/postings" in plan
        and "/profiles" not in plan
    )


def test_replies_use_only_documents_ingested_before_request_week(odd):
    existing_docs = collect_as_dicts(odd.documents)
    existing_keys = {row["doc_key"] for row in existing_docs}
    published_docs = collect_as_dicts(as_documents(odd.topic.read(), "any"))
    expected = []
    for request in run_reference_sql("dialog_requests", odd.folder).to_pylist():
        week_start = make_timestamp(
            days=(request["requested_at"] - make_timestamp()).days // 7 * 7
        )
        new_docs = [
            d
            for d in published_docs
            if d["published_at"] < week_start and d["doc_key"] not in existing_keys
        ]
        (hits,) = brute_force.compute_search_hits(
            [request], existing_docs + new_docs
        ).values()
        expected.append(
            (
                request["request_id"],
                len(existing_keys) + len(new_docs),
                *[*hits, [None] * 3][0],
            )
        )
    assert len({row[1] for row in expected}) > 2
    replies = ingest.ingest_and_reply(odd.spark, odd.folder)
    assert_same_rows(
        replies.select("request_id", "visible_docs", *HIT_COLUMNS), expected
    )
