"""Brute-force reference implementations of the jobs, in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import regex

_TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")


def words(text: str | list | None) -> list[str]:
    parts = text if isinstance(text, list) else [text]
    return [
        token
        for part in parts
        for token in _TOKEN_PATTERN.findall((part or "").lower())
    ]


def names(items: list | None) -> frozenset[str]:
    return frozenset(
        item.strip().lower() for item in items or [] if item is not None
    ) - {""}


def get_latest_documents(documents: list[dict]) -> dict[int, dict]:
    sorted_documents = sorted(
        documents, key=lambda row: (row["indexed_at"], row["doc_key"])
    )
    return {row["id"]: row for row in sorted_documents}


def get_ingredient_names_by_recipe(documents: list[dict]) -> dict[int, frozenset[str]]:
    return {
        id_: names(row["ingredients"])
        for id_, row in get_latest_documents(documents).items()
    }


def compute_search_hits(
    requests: list[dict], documents: list[dict]
) -> dict[int, list[tuple[str, int, float]]]:
    """Return all hits for each request as (doc_key, id, score), ranked by BM25 score."""
    scores_by_request = {request["request_id"]: Counter() for request in requests}
    for doc_field, query_field in (
        ("title", "meal_type"),
        ("ingredients", "groceries"),
    ):
        term_counts = {
            (row["doc_key"], row["id"]): Counter(words(row[doc_field]))
            for row in documents
        }
        term_counts = {key: counts for key, counts in term_counts.items() if counts}
        avgdl = sum(counts.total() for counts in term_counts.values()) / len(
            term_counts
        )
        for request in requests:
            for term in words(request[query_field]):
                postings = [
                    key for key, counts in term_counts.items() if term in counts
                ]
                idf = math.log(
                    1 + (len(term_counts) - len(postings) + 0.5) / (len(postings) + 0.5)
                )
                for key in postings:
                    tf = term_counts[key][term]
                    dl = term_counts[key].total()
                    norm = 1.2 * (0.25 + 0.75 * dl / avgdl)
                    scores_by_request[request["request_id"]][key] += (
                        idf * tf * 2.2 / (tf + norm)
                    )
    return {
        request_id: sorted(
            ((*key, round(score, 6)) for key, score in scores.items()),
            key=lambda hit: (-hit[2], hit[1], hit[0]),
        )
        for request_id, scores in scores_by_request.items()
    }


def select_greedy_menu(
    groceries: frozenset[str], recipes: dict[int, frozenset[str]]
) -> list[tuple]:
    """Select up to five recipes by greedy set cover, as (pick, id, used, remaining) tuples."""
    picks = []
    for pick in range(1, 6):
        *_, best_id = min(
            (-len(ingredients & groceries), len(ingredients), id_)
            for id_, ingredients in recipes.items()
        )
        if used := recipes[best_id] & groceries:
            groceries -= used
            picks.append((pick, best_id, len(used), len(groceries)))
    return picks


def compute_pagerank(weights: np.ndarray) -> np.ndarray:
    """Compute exact PageRank from an edge weight matrix. Dangling nodes link to all nodes."""
    transitions = weights + (weights.sum(axis=1, keepdims=True) == 0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    num_nodes = len(transitions)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
