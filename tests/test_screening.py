"""Test top-k dot product search against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from stockpot.operators import bands, screening
from stockpot.operators.overlap import Scoring, TermSets
from stockpot.operators.screening import TopKScreener
from stockpot.operators.top_matches import find_top_dot_products
from stockpot.search import bm25
from tests.support import create_arrow_table, assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("spark")

LEFT_SCHEMA = (
    "query int, left_terms array<bigint>, left_weights array<double>, left_entries int"
)
RIGHT_SCHEMA = "id int, right_terms array<bigint>, right_weights array<double>"


def generate_weighted_sets(seed: int, max_weight: float = 3.0) -> tuple[list, list]:
    """Generate left and right rows with many tied and nearly tied scores.

    Some rows have no terms, and some use only a short term prefix to find candidates.
    """
    rng = random.Random(seed)

    def make_row(row_id: int, weights: list[float]) -> tuple:
        terms = sorted({int(40 * rng.random() ** 3) for _ in range(rng.randrange(10))})
        return row_id, terms[::-1], rng.choices(weights, k=len(terms))

    left = [
        (*make_row(n, [0.7, 1.4, max_weight]), rng.choice([2, 10, 10]))
        for n in range(60)
    ]
    return left, [make_row(n, [0.5, 1.0, 1.0000001, 1.001]) for n in range(300)]


def brute_force_top_k(left: list, right: list, k: int) -> list[tuple]:
    top_matches = []
    for query_id, terms, weights, prefix_length in left:
        query_weights = dict(zip(terms, weights))
        hits = sorted(
            (
                -bm25.to_score(
                    sum(
                        query_weights.get(term, 0) * w
                        for term, w in zip(doc_terms, doc_weights)
                    )
                ),
                doc_id,
            )
            for doc_id, doc_terms, doc_weights in right
            if set(terms[:prefix_length]) & set(doc_terms)
        )
        top_matches += [
            (query_id, doc_id, -neg_score) for neg_score, doc_id in hits[:k]
        ]
    return top_matches


def run_screening(left: list, right: list, k: int) -> list[tuple]:
    arrow_tables = create_arrow_table(left, LEFT_SCHEMA), create_arrow_table(
        right, RIGHT_SCHEMA
    )
    left_indices, right_indices, _, scores = TopKScreener(
        *arrow_tables, bm25.to_score, k, bm25.RESOLUTION
    ).best()
    return list(zip(left_indices, right_indices, scores))


@pytest.mark.parametrize("k", [1, 10])
@pytest.mark.parametrize("heaviest", [3.0, 1e5])
@pytest.mark.parametrize("small_blocks", [False, True])
def test_screening_matches_brute_force(monkeypatch, k, heaviest, small_blocks):
    if small_blocks:
        for name, limit in {
            "FEW_PAIRS": 0,
            "CELLS_AT_ONCE": 200,
            "TABLE_CELLS": 500,
        }.items():
            monkeypatch.setattr(screening, name, limit)
    for seed in range(5):
        left, right = generate_weighted_sets(seed, heaviest)
        assert run_screening(left, right, k) == brute_force_top_k(left, right, k)


def test_dot_product_does_not_overflow_with_many_terms():
    left, right = generate_weighted_sets(0)
    terms = list(range(70_000))[::-1]
    left.append((len(left), terms, [2.0] * len(terms), len(terms)))
    right.append((len(right), terms, [1.0] * len(terms)))
    assert run_screening(left, right, 3) == brute_force_top_k(left, right, 3)


def test_identical_term_suffixes_do_not_cause_all_pairs_scoring(monkeypatch):
    scored_pair_counts = []
    original_settle = TopKScreener._settle

    def settle_spy(self, entries, right_indices):
        scored_pair_counts.append(len(right_indices))
        original_settle(self, entries, right_indices)

    monkeypatch.setattr(TopKScreener, "_settle", settle_spy)
    right = [(n, [n + 2, 1, 0], [1.0, 1.0, 1.0]) for n in range(200)]
    left = [(*row, 3) for row in right]
    assert run_screening(left, right, 2) == brute_force_top_k(left, right, 2)
    assert sum(scored_pair_counts) <= 5 * len(left)


@pytest.mark.parametrize("terms", [[], [2]])
def test_bands_without_a_shared_term_have_no_pairs(terms):
    assert (
        run_screening([(0, [1], [1.0], 1)], [(0, terms, [1.0] * len(terms))], 3) == []
    )


def test_multiple_bands_and_passes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bands, "LEFT_BAND_TERMS", 120)
    monkeypatch.setattr(bands, "RIGHT_BAND_TERMS", 200)
    left, right = generate_weighted_sets(1)
    term_sets = TermSets(
        create_df(spark, left, LEFT_SCHEMA), create_df(spark, right, RIGHT_SCHEMA)
    )
    scoring = Scoring(lambda total, pair: bm25.to_score(total), ["id"])
    top_matches = find_top_dot_products(
        term_sets, "query", scoring, 10, bm25.RESOLUTION
    )
    assert_same_rows(
        top_matches.select("query", "id", "score"), brute_force_top_k(left, right, 10)
    )
