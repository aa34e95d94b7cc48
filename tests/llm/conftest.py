"""Fixtures shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_tables
from tests.support import get_dataset_path


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


@pytest.fixture(scope="session")
def corpus() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Corpus with edge-case texts, duplicates, one long text and overlapping benchmark items."""
    rng = random.Random(8)
    long_text = prose(rng, 2000, "abc")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::2],
        long_text,
        "la " * 300,
        *(prose(rng, 60) for _ in "abc"),
    ]
    sources = [None, "a", "a", "b"]
    docs = [(i - 3, text, "en", sources[i % 4], None) for i, text in enumerate(texts)]
    benchmark_texts = [
        None,
        "?!",
        "one",
        "A, b; C",
        "la " * 14,
        long_text[5000:5400],
        texts[-1][:200],
    ]
    benchmark_rows = [
        *enumerate(benchmark_texts, start=7),
        (9, "one"),
        (9, "two words"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"), documents=docs, benchmark=benchmark_rows
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))
