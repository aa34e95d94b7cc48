"""Tests for forward-backward inference and language tagging. The languages defined here are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from stockpot.llm import queries
from stockpot.llm.chain import forward_backward
from stockpot.llm.language_crf import LanguageTagger
from stockpot.llm.sampling import SampleBound
from stockpot.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
    write_tables,
)
from tests.support import create_df, collect_as_dicts, to_sorted_rows

ALPHABETS_BY_LANGUAGE = {"aa": "abcdeo", "bb": "nopqré", "cc": "жзиклм"}


@pytest.fixture(scope="module")
def tagger(spark) -> LanguageTagger:
    rng = random.Random(4)
    rows = [
        (" ok ".join(prose(rng, 6, letters) for _ in range(5)), lang)
        for lang, letters in 20 * list(ALPHABETS_BY_LANGUAGE.items())
    ]
    rows += (None, "aa"), ("123", "dd"), ("xyz", None)
    return LanguageTagger.fit(
        create_df(spark, rows, "text string, lang string"), steps=60
    )


@pytest.mark.parametrize("lengths", [[1], [7], [1, 1, 5, 2, 6, 1]])
def test_forward_backward_matches_brute_force_enumeration(lengths):
    rng = np.random.default_rng(len(lengths))
    potentials = rng.random((sum(lengths), 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    start = 0
    for length in lengths:
        positions, paths = np.arange(start, start + length), list(
            product(range(3), repeat=length)
        )
        path_weights = [
            potentials[positions, p].prod() * transitions[p[:-1], p[1:]].prod()
            for p in paths
        ]
        for path, probability in zip(paths, path_weights / np.sum(path_weights)):
            marginals[positions, path] += probability
            for pair in pairwise(path):
                transition_counts[pair] += probability
        start += length
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = forward_backward(potentials, is_sequence_start, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_predicts_language_of_held_out_documents(spark, corpus):
    true_langs = dict(
        to_sorted_rows(read_table(spark, corpus, "documents"), "doc_id", "lang")
    )
    rows = collect_as_dicts(queries.document_languages(spark, corpus))
    assert len(rows) == len(true_langs) and all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_held_out_languages_do_not_leak_into_training(spark, rng, tmp_path):
    held_out_mask = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(30)]
    docs = [
        (i, prose(rng, 5), "secret" if is_held_out else "aa")
        for i, is_held_out in enumerate(held_out_mask)
    ]
    result_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=docs)
    )
    expected = [(i, is_held_out, "aa") for i, is_held_out in enumerate(held_out_mask)]
    assert to_sorted_rows(result_df, "doc_id", "held_out", "lang_pred") == expected


def test_detects_language_switches_and_tags_shared_words_by_context(spark, rng, tagger):
    def make_span(lang: str, half_len: int) -> str:
        return f"{prose(rng, half_len, ALPHABETS_BY_LANGUAGE[lang])} ok 42 {prose(rng, half_len, ALPHABETS_BY_LANGUAGE[lang])}"

    text = (
        f"{make_span('aa', 3)}, {make_span('cc', 4).upper()}. {make_span('bb', 50_000)}"
    )
    (row,) = collect_as_dicts(tagger.tag(documents(spark, [text])))
    spans = [tuple(span.values()) for span in row["spans"]]
    assert spans == [("aa", 0, 7), ("cc", 7, 9), ("bb", 16, 100_001)]
    assert row["lang_pred"] == "bb" and row["score"] > 0.99


def test_texts_without_letters_are_tagged_undetermined(spark, tagger):
    docs_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "12 ½ 🍋 —", "中"]), "score spans"
    )
    rows = collect_as_dicts(tagger.tag(docs_df.union(docs_df)))
    assert len(rows) == 2 * docs_df.count()
    for row in rows:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in ALPHABETS_BY_LANGUAGE and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])


def test_predicts_undetermined_without_training_rows(spark):
    docs_df = create_df(spark, [("words", None)], "text string, lang string")
    assert to_sorted_rows(LanguageTagger.fit(docs_df).tag(docs_df), "lang_pred") == [
        ("und",)
    ]


def test_learns_rare_language_from_small_sample(spark, rng):
    rows = [(prose(rng, 20), "common") for _ in range(10_000)]
    rows += [(prose(rng, 20, "rstuvwxyz"), "rare") for _ in range(9)]
    train_df = create_df(spark, rows, "text string, lang string")
    tagger = LanguageTagger.fit(
        train_df, sample=SampleBound(rows=200, text_bytes=1 << 20), steps=50
    )
    test_df = documents(spark, [prose(rng, 20), prose(rng, 20, "rstuvwxyz")])
    assert to_sorted_rows(tagger.tag(test_df), "doc_id", "lang_pred") == [
        (0, "common"),
        (1, "rare"),
    ]
