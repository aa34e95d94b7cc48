"""Tests for the ML jobs: held-out quality, data leakage and output with little training data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from stockpot.functions.answers import MEAL_TYPES
from stockpot.models import factors, hashing, recommendations, text_models
from stockpot.models.styles import cluster_recipes
from stockpot.models.vectors import (
    _find_nearest_neighbours,
    build_ingredient_embeddings,
)
from stockpot.plans import models
from stockpot.sources.tables import SCHEMAS, Tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_timestamp,
    get_dataset_path,
    create_df,
    collect_as_dicts,
    to_sorted_rows,
)

RECIPE_INGREDIENTS_SCHEMA = "id int, names array<string>"
INGREDIENT_VECTOR_SCHEMA = "ingredient string, recipes bigint, vector array<double>"


def split_labels(tables, label_col: str, is_valid) -> tuple[list, dict]:
    labels = [
        row for row in collect_as_dicts(tables.labels) if is_valid(row[label_col])
    ]
    training = [row[label_col] for row in labels if not row["held_out"]]
    return training, {
        row["doc_key"]: row[label_col] for row in labels if row["held_out"]
    }


def test_meal_type_model_beats_majority_class_baseline(provided):
    predictions_df = models.meal_type_model(provided.spark, provided.folder)
    predicted = dict(to_sorted_rows(predictions_df, "doc_key", "predicted"))
    training, held_out = split_labels(provided, "meal_type", MEAL_TYPES.__contains__)
    accuracy = statistics.mean(predicted[key] == meal for key, meal in held_out.items())
    baseline = statistics.mean(
        statistics.mode(training) == meal for meal in held_out.values()
    )
    assert len(predicted) == provided.documents.count()
    assert accuracy >= baseline + 0.3
    report = text_models.evaluate_meal_types(predictions_df, provided.labels)
    assert (report.model, report.baseline) == pytest.approx((accuracy, baseline))


def test_prep_time_model_beats_median_baseline(provided):
    predicted = dict(
        to_sorted_rows(models.prep_time_model(provided.spark, provided.folder))
    )
    training, held_out = split_labels(
        provided, "prep_minutes", lambda minutes: (minutes or 0) > 0
    )
    mae = statistics.mean(
        abs(predicted[key] - minutes) for key, minutes in held_out.items()
    )
    baseline_mae = statistics.mean(
        abs(statistics.median(training) - m) for m in held_out.values()
    )
    assert len(predicted) == provided.documents.count() and min(predicted.values()) > 0
    assert mae <= 0.75 * baseline_mae


def test_text_models_learn_simple_rule_from_noisy_documents_and_labels(spark):
    dishes = [
        ("Porridge", "breakfast", 10),
        ("Wrap", "lunch", 20),
        ("Stew", "dinner", 90),
    ]
    documents = []
    labels = [("unknown", "snack", 5, False)]
    for n in range(180):
        title, meal, minutes = dishes[n % 3]
        ingredients = [None, [], [None, " "], ["salt"]][n % 4]
        documents.append((f"doc{n}", n, f"{title} no.{n}", ingredients))
        noisy_label = {1: ("snack", 0), 2: (None, None), 3: ("Brunch", 9000)}.get(
            n, (meal, minutes)
        )
        labels.append((f"doc{n}", *noisy_label, n % 5 == 0))
    documents = create_df(spark, documents, SCHEMAS["recipe_docs"])
    labels = create_df(spark, labels, SCHEMAS["recipe_labels"])

    meal_types_df = text_models.predict_meal_types(documents, labels)
    assert text_models.evaluate_meal_types(meal_types_df, labels).model == 1
    prep_times_df = text_models.predict_prep_times(documents, labels)
    report = text_models.evaluate_prep_times(prep_times_df, labels)
    assert report.cases == 36 and report.model < report.baseline / 4


@pytest.mark.parametrize(
    "predict", [text_models.predict_meal_types, text_models.predict_prep_times]
)
def test_held_out_labels_do_not_leak_into_training(odd, predict):
    training_labels_df = odd.labels.where("NOT held_out")
    assert_same_rows(
        predict(odd.documents, odd.labels), predict(odd.documents, training_labels_df)
    )


@pytest.mark.parametrize(
    "kept", ["false", "meal_type = 'snack' AND prep_minutes = 31", "true"]
)
def test_blank_documents_get_valid_constant_predictions(odd, kept):
    blank_cols = {
        "title": lit(""),
        "ingredients": array(lit("")),
        "instructions": lit(""),
    }
    documents_df = odd.documents.withColumns(blank_cols)
    labels_df = odd.labels.where(kept)
    (meal,) = set(
        to_sorted_rows(
            text_models.predict_meal_types(documents_df, labels_df).drop("doc_key")
        )
    )
    ((minutes,),) = set(
        to_sorted_rows(
            text_models.predict_prep_times(documents_df, labels_df).drop("doc_key")
        )
    )
    assert meal[0] in MEAL_TYPES and 0.25 <= meal[1] <= 1 and 0 < minutes < 100


def test_recipe_clusters_are_valid_k_means_solution(tables):
    recipes = brute_force.get_ingredient_names_by_recipe(
        collect_as_dicts(tables.documents)
    )
    recipes = {id_: names for id_, names in recipes.items() if names}
    ids, clusters, distances = zip(
        *to_sorted_rows(models.recipe_clusters(tables.spark, tables.folder))
    )
    assert list(ids) == sorted(recipes) and set(clusters) <= set(range(12))

    vocabulary = sorted(frozenset().union(*recipes.values()))
    vectors = np.array(
        [[name in recipes[id_] for name in vocabulary] for id_ in ids], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroids = [
        vectors[assignments == index].mean(axis=0) for index in range(len(cluster_ids))
    ]
    squared_distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        squared_distances[assignments, np.arange(len(ids))], abs=1e-9
    )
    assert np.mean(distances <= squared_distances.min(axis=0) + 1e-9) >= 0.95
    assert sum(distances) <= 0.97 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_recipes_than_clusters(spark):
    recipes_df = create_df(
        spark, [(1, ["egg"]), (2, ["egg"]), (3, [])], RECIPE_INGREDIENTS_SCHEMA
    )
    assert_same_rows(cluster_recipes(recipes_df), [(1, 0, 0.0), (2, 0, 0.0)])


def test_recommendations_exclude_seen_recipes_and_beat_popularity_baseline(provided):
    id_by_doc_key = dict(to_sorted_rows(provided.documents, "doc_key", "id"))
    seen, last_seen = defaultdict(set), {}
    for _, _, user, key in to_sorted_rows(
        provided.checks, "checked_at", "check_id", "user_id", "doc_key"
    ):
        if key in id_by_doc_key:
            seen[user].add(id_by_doc_key[key])
            last_seen[user] = id_by_doc_key[key]
    held_out = {user: id_ for user, id_ in last_seen.items() if len(seen[user]) > 1}
    seen = {user: seen_ids - {held_out.get(user)} for user, seen_ids in seen.items()}
    user_counts = Counter(id_ for seen_ids in seen.values() for id_ in seen_ids)
    popular_ids = sorted(user_counts, key=lambda id_: (-user_counts[id_], id_))

    recs_by_user = defaultdict(dict)
    recs_df = models.recipe_recommendations(provided.spark, provided.folder)
    for user, _, id_, score in to_sorted_rows(recs_df):
        recs_by_user[user][id_] = score
    for user, seen_ids in seen.items():
        assert (
            len(recs_by_user[user]) == 10
            and set(recs_by_user[user]) <= set(user_counts) - seen_ids
        )
        assert list(recs_by_user[user].values()) == sorted(
            recs_by_user[user].values(), reverse=True
        )
    hits = sum(id_ in recs_by_user[user] for user, id_ in held_out.items())
    unseen = {
        user: [id_ for id_ in popular_ids if id_ not in seen_ids]
        for user, seen_ids in seen.items()
    }
    baseline_hits = sum(id_ in unseen[user][:10] for user, id_ in held_out.items())
    assert hits >= 1.5 * baseline_hits


def test_holds_out_only_latest_recipe_of_users_with_multiple_recipes(spark):
    documents_df = create_df(
        spark, [("a", 1), ("copy of a", 1), ("b", 2)], SCHEMAS["recipe_docs"]
    )
    checks = [
        (7, "a"),
        (7, "b"),
        (7, "copy of a"),
        (7, "gone"),
        (8, "a"),
        (8, "a"),
        (9, None),
    ]
    rows = [(n, user, make_timestamp(), key) for n, (user, key) in enumerate(checks)]
    actual_df = recommendations.build_interactions(
        create_df(spark, rows, SCHEMAS["pantry_checks"]), documents_df
    )
    assert to_sorted_rows(actual_df) == [(7, 1, True), (7, 2, False), (8, 1, False)]


def test_recommendations_reflect_similar_users(spark):
    rng = random.Random(6)
    rows = [
        (2**40 + user, 100 * (user % 6) + recipe, position == 0)
        for user in range(180)
        for position, recipe in enumerate(rng.sample(range(12), 6))
    ]
    interactions_df = create_df(spark, rows, "user_id bigint, id int, held_out boolean")
    recs_df = recommendations.recommend(interactions_df.where("NOT held_out"))
    report = recommendations.evaluate_recommendations(recs_df, interactions_df)
    assert report.cases == 180 and report.model > 0.9 > 0.3 > report.baseline


def test_recommends_all_remaining_recipes_when_few_are_unseen(spark):
    pairs = [
        *((user, id_) for user in (1, 2) for id_ in range(-100, 100)),
        (3, 500),
        (3, 501),
    ]
    recs_df = recommendations.recommend(
        create_df(spark, pairs, "user_id bigint, id int")
    )
    assert to_sorted_rows(recs_df.where("user_id = 1"), "id") == [(500,), (501,)]
    assert recs_df.where("user_id = 3").count() == 10


def test_recommends_from_similar_users_when_top_recipes_are_already_seen(spark):
    cohort_favourites = [(user, id_) for user in range(24) for id_ in range(80)]
    cohort_others = [(user, id_) for user in range(1, 24) for id_ in range(100, 110)]
    popular_outside_cohort = [
        (user, id_) for user in range(24, 48) for id_ in range(200, 220)
    ]
    interactions_df = create_df(
        spark,
        cohort_favourites + cohort_others + popular_outside_cohort,
        "user_id bigint, id int",
    )
    recs_df = recommendations.recommend(interactions_df)
    assert to_sorted_rows(recs_df.where("user_id = 0"), "id") == [
        (id_,) for id_ in range(100, 110)
    ]


def test_hot_user_and_recipe_keys_are_salted_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(factors, "ROWS_PER_ALIAS", 50)
    rng = random.Random(2)
    pairs = {(user, rng.randrange(1, 200)) for user in range(300) for _ in range(3)}
    pairs |= {(user, 0) for user in range(20, 300)} | {
        (-1, id_) for id_ in range(1, 200)
    }
    interactions_df = create_df(spark, sorted(pairs), "user_id bigint, id int")
    for key_col, other_col in (("user_id", "id"), ("id", "user_id")):
        group_sizes = Counter(
            to_sorted_rows(
                factors.salt_keys(interactions_df, key_col, other_col, "alias")[0],
                key_col,
                "alias",
            )
        )
        assert max(group_sizes.values()) < 75 and len(
            {salted_key for _, salted_key in group_sizes}
        ) == len(group_sizes)
    recs_df = recommendations.recommend(interactions_df)
    assert to_sorted_rows(recs_df.where("id = 0"), "user_id") == [
        (user,) for user in range(-1, 20)
    ]


def test_solve_factors_matches_als_factors(spark):
    rng = random.Random(3)
    pairs = sorted({(rng.randrange(40), rng.randrange(30)) for _ in range(300)})
    interactions_df = create_df(spark, pairs, "user_id bigint, id int")
    user_factors_df, recipe_factors_df = factors.factorize(interactions_df, seed=1)
    solved_df = factors.solve_factors(
        interactions_df.toDF("key", "partner"),
        recipe_factors_df.toDF("partner", "factors"),
    )
    for (_, actual), (_, expected) in zip(
        to_sorted_rows(solved_df), to_sorted_rows(user_factors_df), strict=True
    ):
        assert actual == pytest.approx(expected, abs=1e-4)


def test_substitutes_come_from_same_cuisine(spark):
    rng = random.Random(4)
    cuisines = [
        [f"{cuisine} {n}" for n in range(8)] for cuisine in ("sweet", "sour", "hot")
    ]
    rows = [(n, ["salt", *rng.sample(rng.choice(cuisines), 4)]) for n in range(200)]
    recipes_df = create_df(
        spark, [*rows, (-1, ["loner"]), (-2, [])], RECIPE_INGREDIENTS_SCHEMA
    )
    embeddings = {
        row["ingredient"]: row
        for row in collect_as_dicts(
            build_ingredient_embeddings(recipes_df, dimensions=4)
        )
    }
    for cuisine in cuisines:
        for name in cuisine:
            assert len(set(embeddings[name]["stand_ins"]) & set(cuisine) - {name}) == 5
            assert np.linalg.norm(embeddings[name]["vector"]) == pytest.approx(1)
    assert (
        embeddings["loner"]["vector"] == [0] * 4
        and embeddings["loner"]["stand_ins"] == []
    )


def test_every_ingredient_has_embedding_and_exact_substitute_similarities(tables):
    rows = collect_as_dicts(models.ingredient_vectors(tables.spark, tables.folder))
    recipes = brute_force.get_ingredient_names_by_recipe(
        collect_as_dicts(tables.documents)
    ).values()
    recipe_counts = Counter(name for names in recipes for name in names)
    assert {row["ingredient"]: row["recipes"] for row in rows} == recipe_counts
    vectors = {row["ingredient"]: np.array(row["vector"]) for row in rows}
    for row in rows:
        cosines = [vectors[name] @ row["vector"] for name in row["stand_ins"]]
        assert row["similarities"] == pytest.approx(cosines)
        assert row["ingredient"] not in row["stand_ins"]


def test_rare_ingredients_can_substitute_for_each_other(spark):
    rng = random.Random(5)
    cuisines = [
        [f"{cuisine} {n}" for n in range(200)] for cuisine in ("sweet", "sour", "hot")
    ]
    rows = [(n, rng.sample(rng.choice(cuisines), 12)) for n in range(900)]
    rows += [(-1, ["yuzu", *cuisines[1][:9]]), (-2, ["sudachi", *cuisines[1][:9]])]
    rare_df = build_ingredient_embeddings(
        create_df(spark, rows, RECIPE_INGREDIENTS_SCHEMA)
    ).where("recipes = 1")
    nearest_df = rare_df.selectExpr("ingredient", "stand_ins[0]")
    assert to_sorted_rows(nearest_df) == [("sudachi", "yuzu"), ("yuzu", "sudachi")]


def test_nearest_neighbours_match_brute_force_on_large_vocabulary(spark):
    rng, vocab_size = np.random.default_rng(8), 10_000
    matrix = rng.normal(size=(vocab_size, 24))
    recipe_counts = rng.integers(1, 40, vocab_size)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    names = [f"name {n}" for n in range(vocab_size)]
    confidence = recipe_counts / (recipe_counts + 4)
    vectors_df = create_df(
        spark,
        list(zip(names, recipe_counts.tolist(), matrix.tolist())),
        INGREDIENT_VECTOR_SCHEMA,
    )
    actual = dict(
        to_sorted_rows(
            _find_nearest_neighbours(vectors_df, 5).select(
                "ingredient", "nearest.stand_in"
            )
        )
    )
    for n, name in enumerate(names):
        scores = matrix @ matrix[n] * np.minimum(confidence / confidence[n], 1)
        scores[n] = 0
        assert actual[name] == [
            names[neighbour] for neighbour in np.argpartition(-scores, range(5))[:5]
        ]


@pytest.mark.parametrize("block", [1, 3, 100])
def test_neighbours_are_similar_and_break_ties_by_name_for_any_block_size(
    spark, monkeypatch, block
):
    monkeypatch.setattr("stockpot.models.vectors.NAMES_PER_BLOCK", block)
    rows = [(name, 2, [1.0, 0.0]) for name in "dcba"]
    rows += [("opposite", 2, [-1.0, 0.0]), ("unrelated", 2, [0.0, 1.0])]
    actual_df = _find_nearest_neighbours(
        create_df(spark, rows, INGREDIENT_VECTOR_SCHEMA), 2
    ).select("ingredient", "nearest.stand_in")
    expected = [
        ("a", ["b", "c"]),
        ("b", ["a", "c"]),
        ("c", ["a", "b"]),
        ("d", ["a", "b"]),
    ]
    assert to_sorted_rows(actual_df) == expected


def test_recommendations_cover_long_tail(spark):
    pairs = [
        (user, 5 * (user // 4) + (user + n) % 5)
        for user in range(2400)
        for n in range(4)
    ]
    recs_df = recommendations.recommend(
        create_df(spark, pairs, "user_id bigint, id int")
    )
    assert recs_df.select("id").distinct().count() > 2000


def test_hasher_caps_feature_count_without_dropping_terms(spark, monkeypatch):
    monkeypatch.setattr(hashing, "MAX_COLUMNS", 8)
    recipes_df = create_df(
        spark, [(1, [f"name {n}" for n in range(100)])], RECIPE_INGREDIENTS_SCHEMA
    )
    counts = (
        hashing.build_word_hasher(recipes_df, "names", "counts")
        .transform(recipes_df)
        .first()
        .counts
    )
    assert len(counts) == 8 and counts.values.sum() == 100


def test_accepted_substitutions_have_higher_similarity_than_rejected(spark):
    tables = Tables(spark, get_dataset_path("sf0.1"))
    vectors = dict(
        to_sorted_rows(
            models.ingredient_vectors(spark, tables.folder), "ingredient", "vector"
        )
    )
    cosines = defaultdict(list)
    for a, b, accepted in to_sorted_rows(
        tables.read("cook_swaps"), "ingredient", "stand_in", "accepted"
    ):
        if a != b and a in vectors and b in vectors:
            cosines[accepted].append(np.dot(vectors[a], vectors[b]))
    assert np.mean(cosines[True]) > np.mean(cosines[False]) + 0.1
