"""Tests for the subword quality classifier. All texts and labels generated here are synthetic."""

from __future__ import annotations

import random
import zlib

import pytest

from stockpot.llm import queries
from stockpot.llm.quality_classifier import QualityClassifier
from stockpot.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
    write_tables,
)
from tests.support import create_df, collect_as_dicts, to_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(rng: random.Random, words: int) -> str:
    text = prose(rng, words)
    return rng.choice([text.upper().replace(" ", "!! "), f"{text.split()[0]} " * words])


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    rng = random.Random(1)
    texts = [(prose if i % 3 else junk)(rng, 40) for i in range(150)]
    labels = [
        *((i, int(i % 3 > 0)) for i in range(150)),
        (0, 0),
        (150, 0),
        (1, None),
        (None, 1),
    ]
    docs_df = with_extra_columns(documents(spark, [*texts, None]), "quality good")
    return QualityClassifier.fit(
        docs_df, create_df(spark, labels, LABEL_SCHEMA), steps=3000
    )


def test_achieves_high_per_class_recall_on_held_out_documents(spark, corpus):
    scores = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.quality_scores(spark, corpus))
    }
    assert len(scores) == read_table(spark, corpus, "documents").count()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labels = to_sorted_rows(read_table(spark, corpus, "labels"), "doc_id", "quality")
    for quality in (0, 1):
        held_out_rows = [
            scores[i]
            for i, label in labels
            if label == quality and scores[i]["held_out"]
        ]
        assert (
            sum(row["predicted"] == quality for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )


def test_held_out_labels_do_not_leak_into_training(spark, rng, tmp_path):
    held_out_ids = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 0]
    docs = [(i, prose(rng, 5)) for i in range(60)]
    data_dir = write_tables(
        tmp_path, documents=docs, labels=[(i, 0, 0) for i in held_out_ids]
    )
    assert set(to_sorted_rows(queries.quality_scores(spark, data_dir), "score")) == {
        (0.5,)
    }


def test_detects_low_quality_in_unseen_words_and_at_end_of_long_text(
    spark, rng, classifier
):
    texts = [prose(rng, 40), "zyzzyva " * 40, prose(rng, 20_000) + " zyzzyva" * 200_000]
    scores = [
        score
        for _, score in to_sorted_rows(
            classifier.score(documents(spark, texts)).drop("text")
        )
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.3


def test_edge_case_scores_depend_only_on_text(spark, classifier):
    docs_df = with_extra_columns(documents(spark, EDGE_CASE_TEXTS), "score result")
    scored_df = classifier.score(docs_df.union(docs_df.repartition(3)))
    assert scored_df.columns == docs_df.columns
    rows = to_sorted_rows(scored_df, "doc_id", "score")
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for _, score in rows) and dict(rows)[0] == dict(rows)[1]
