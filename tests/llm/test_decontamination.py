"""Tests comparing suffix arrays and benchmark matching with brute force. All texts are synthetic."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from stockpot.llm.suffix_arrays import SuffixArray
from stockpot.llm.tables import SCHEMAS
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_extra_columns
from tests.support import assert_same_rows, create_df, collect_as_dicts, to_sorted_rows

SYMBOL_LIST_STRATEGY = st.lists(st.integers(0, 2), max_size=40)


@settings(deadline=None, database=None, derandomize=True)
@given(SYMBOL_LIST_STRATEGY, st.lists(st.integers(-1, 2), min_size=1, max_size=4))
def test_suffix_array_is_sorted_and_finds_all_occurrences(symbols, pattern):
    text = [*symbols, 3]
    index = SuffixArray.build(np.array(text))
    assert index.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    (low,), (high,) = index.find(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    occurrences = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.order[low:high]) == occurrences


@pytest.mark.parametrize("block_bytes", [10**6, 90])
def test_finds_all_maximal_matches(spark, rng, block_bytes):
    def make_words(limit: int) -> list[str]:
        return rng.choices("abc", k=rng.randrange(limit))

    docs = [make_words(40) for _ in range(30)]
    items = [make_words(16) for _ in range(12)]
    benchmark_df = create_df(
        spark, 2 * list(enumerate(map(" ".join, items))), SCHEMAS["benchmark"]
    )
    docs_df = documents(spark, [", ".join(doc).upper() for doc in docs])
    actual = collect_as_dicts(
        find_contamination(
            docs_df.union(docs_df), benchmark_df, 4, block_bytes=block_bytes
        )
    )
    assert len(actual) == 2 * len(docs)
    for row in actual:
        doc = docs[row["doc_id"]]
        expected = sorted(
            (doc_pos, length, item_id, item_pos)
            for item_id, item in enumerate(items)
            for item_pos in range(len(item))
            for doc_pos in range(len(doc))
            if (length := len(commonprefix([doc[doc_pos:], item[item_pos:]])))
            >= min(4, len(item))
            and not (doc_pos and item_pos and doc[doc_pos - 1] == item[item_pos - 1])
        )
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_hit"] == len(
            {doc_pos + i for doc_pos, length, *_ in expected for i in range(length)}
        )


def test_removes_documents_at_five_percent_overlap(spark, rng):
    passage = prose(rng, 13)
    truncated = passage.rpartition(" ")[0]
    clean_texts = [
        f"{prose(rng, 248)} {passage}",
        truncated,
        truncated,
        None,
        "",
        prose(rng, 100_000),
    ]
    rows = [(None, text) for text in (f"{prose(rng, 247)} {passage}", *clean_texts)]
    docs_df = with_extra_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA), "matches contaminated row"
    )
    benchmark_df = create_df(spark, [(None, passage), (1, None)], SCHEMAS["benchmark"])
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df, [(None, text, "extra", "extra", "extra") for text in clean_texts]
    )
    assert remove_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)


def test_locates_longest_match_without_crossing_document_boundaries(spark, rng):
    words = prose(rng, 40).split()
    doc_words = [words[:12], words[12:24], words[3:20], ["x", "y", *words[10:35]]]
    docs_df = documents(spark, list(map(" ".join, doc_words))).coalesce(1)
    result_df = find_contamination(
        docs_df, create_df(spark, [(9, " ".join(words))], SCHEMAS["benchmark"])
    )
    assert to_sorted_rows(longest_matches(result_df)) == [(9, 25, 3, 2, 10, 2)]
