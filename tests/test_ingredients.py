"""Test ingredient and pantry jobs without reference SQL against brute force and worked examples."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from stockpot.ingredients.spellings import name_groups
from stockpot.plans import ingredients, pantry
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_as_dicts, to_sorted_rows


def test_leftover_menu_matches_greedy_reference(tables):
    recipes = brute_force.get_ingredient_names_by_recipe(
        collect_as_dicts(tables.documents)
    )
    expected = [
        (request["request_id"], *menu_item)
        for request in collect_as_dicts(tables.requests)
        for groceries in [brute_force.names((request["groceries"] or "").split(","))]
        for menu_item in brute_force.select_greedy_menu(groceries, recipes)
    ]
    assert_same_rows(pantry.leftover_menu(tables.spark, tables.folder), expected)


def test_centrality_matches_reference_pagerank(tables):
    recipes = brute_force.get_ingredient_names_by_recipe(
        collect_as_dicts(tables.documents)
    ).values()
    index_by_name = {
        name: n for n, name in enumerate(sorted(frozenset().union(*recipes)))
    }
    weights = np.zeros((len(index_by_name), len(index_by_name)))
    for a, b in itertools.chain(
        *(itertools.permutations(names, 2) for names in recipes)
    ):
        weights[index_by_name[a], index_by_name[b]] += 1
    degrees = (weights > 0).sum(axis=1)
    expected_ranks = brute_force.compute_pagerank(weights)
    actual = to_sorted_rows(
        ingredients.ingredient_centrality(tables.spark, tables.folder)
    )
    assert [row[:2] for row in actual] == list(zip(index_by_name, degrees))
    assert [row[2] for row in actual] == pytest.approx(expected_ranks, rel=1e-4)


def test_more_like_this_approx_has_exact_cosines_and_high_recall(tables):
    recipes = brute_force.get_latest_documents(collect_as_dicts(tables.documents))
    texts = ([row["title"], *(row["ingredients"] or [])] for row in recipes.values())
    term_counts = [Counter(brute_force.words(parts)) for parts in texts]
    doc_freqs = Counter(itertools.chain(*term_counts))
    num_nonempty_docs = sum(map(bool, term_counts))
    idf = {
        term: math.log1p(num_nonempty_docs / doc_freq)
        for term, doc_freq in doc_freqs.items()
    }
    weights = np.array([[tf[term] * idf[term] for term in idf] for tf in term_counts])
    weights /= np.linalg.norm(weights, axis=1, keepdims=True).clip(min=1e-9)
    cosines = weights @ weights.T
    index_by_id = {id_: n for n, id_ in enumerate(recipes)}
    np.fill_diagonal(cosines, 0)
    exact_top_k = [sorted(row[row >= 0.4], reverse=True)[:5] for row in cosines]

    actual = to_sorted_rows(
        ingredients.more_like_this_approx(tables.spark, tables.folder)
    )
    assert len({(id_, other_id) for id_, _, other_id, _ in actual}) == len(actual)
    for id_, rank, other_id, similarity in actual:
        assert rank <= 5 and 0.4 <= similarity == pytest.approx(
            cosines[index_by_id[id_], index_by_id[other_id]]
        )
    hits = sum(
        similarity >= exact_top_k[index_by_id[id_]][-1] - 1e-9
        for id_, _, _, similarity in actual
    )
    assert hits >= 0.85 * sum(map(len, exact_top_k))


def test_spellings_map_to_canonical_name_without_merging_distinct_foods(spark):
    canonical_names = [
        "tomato",
        "jalapeño",
        "cranberry",
        "beef",
        "beet",
        "olive oil",
        "oil",
        "oats",
        "7up",
    ]
    recipe_variants = {
        "tomatoes": "tomato",
        "2 cups frozen tomatoes": "tomato",
        "½ tsp olive oil": "olive oil",
        "200g beef": "beef",
        "a pinch of oats": "oats",
        "dried cranberries": "cranberry",
        "jalapen\u0303o": "jalapeño",
    }
    # These misspellings are intentional test data.
    pantry_variants = {
        "tomtao": "tomato",
        "jalapeno": "jalapeño",
        "oat": "oats",
        "olive  oyl": "olive oil",
    }
    rows = [(canonical_names,)] * 5 + [(list(recipe_variants),), (None,)]
    documents_df = create_df(spark, rows, "ingredients array<string>")
    checks_df = create_df(
        spark,
        [([*pantry_variants, " Tomato", "quince", "", None],)],
        "have array<string>",
    )
    actual = dict(
        to_sorted_rows(name_groups(documents_df, checks_df), "spelling", "name")
    )
    assert actual == {
        **{name: name for name in [*canonical_names, "quince"]},
        **recipe_variants,
        **pantry_variants,
    }


def test_pantry_match_by_group_compares_canonical_names(odd):
    name_by_spelling = dict(
        to_sorted_rows(name_groups(odd.documents, odd.checks), "spelling", "name")
    )
    documents = {row["doc_key"]: row for row in collect_as_dicts(odd.documents)}
    expected = []
    for check in collect_as_dicts(odd.checks):
        if document := documents.get(check["doc_key"]):
            available = set(map(name_by_spelling.get, brute_force.names(check["have"])))
            required = set(
                map(name_by_spelling.get, brute_force.names(document["ingredients"]))
            )
            match_result = len(required & available), sorted(required - available)
            expected.append((check["check_id"], document["id"], *match_result))
    assert_same_rows(ingredients.pantry_match_by_group(odd.spark, odd.folder), expected)


@pytest.mark.parametrize("coconut_goes_with", ["coconut", "curry paste"])
def test_foods_with_similar_names_are_not_merged(spark, coconut_goes_with):
    base_names = ["milk", "oil", "cream", "flour", "sugar"]
    rows = [([name, "beef", "egg"],) for name in base_names] * 20
    rows += [([f"warm {name}", "egg"],) for name in base_names]
    cooccurring_names = (
        ["egg", "beef", "coconut"]
        if coconut_goes_with == "coconut"
        else ["curry paste"]
    )
    rows += [([f"coconut {name}", *cooccurring_names],) for name in base_names]
    # "beeef" and "sugra" are intentional misspellings.
    checks_df = create_df(
        spark, [(["beer", "beet", "beeef", "sugra"],)], "have array<string>"
    )
    groups_df = name_groups(
        create_df(spark, rows, "ingredients array<string>"), checks_df
    )
    merged = dict(
        to_sorted_rows(groups_df.where("spelling != name"), "spelling", "name")
    )
    assert merged == {
        "beeef": "beef",
        "sugra": "sugar",
        **{f"warm {name}": name for name in base_names},
    }


def test_name_groups_agree_with_spelling_reviews(provided):
    name_by_spelling = dict(
        to_sorted_rows(
            name_groups(provided.documents, provided.checks), "spelling", "name"
        )
    )
    confusion_matrix = Counter()
    for _, *pair, same_food in to_sorted_rows(provided.read("spelling_reviews")):
        a, b = (
            name_by_spelling.get((spelling or "").strip().lower()) for spelling in pair
        )
        confusion_matrix[same_food, a == b] += bool(a and b)
    assert confusion_matrix[True, True] > 5 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 10 * confusion_matrix[False, True]
