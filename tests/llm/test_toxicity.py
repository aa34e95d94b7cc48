"""Tests for the toxicity classifier chain. Texts, abusive words and labels generated here are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stockpot.llm.logistic import BinaryRows, LogisticModel
from stockpot.llm.sampling import in_fold
from stockpot.llm.tables import read_table
from stockpot.llm.toxicity import ToxicityChain, predict_out_of_fold
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, with_extra_columns
from tests.support import (
    assert_same_rows,
    get_dataset_path,
    create_df,
    collect_as_dicts,
    to_sorted_rows,
)

LABEL_SCHEMA = "doc_id bigint, rude int, violent int, toxic int"


@pytest.fixture(scope="module")
def chain(spark) -> ToxicityChain:
    rng = random.Random(3)
    labels = [(i, i % 10 == 0, i % 10 == 1, i % 10 < 2) for i in range(400)]
    texts = [
        prose(rng, 30) + " zorkhead" * is_rude + " vaporize" * is_violent
        for _, is_rude, is_violent, _ in labels
    ]
    labels = create_df(
        spark,
        [*(tuple(map(int, row)) for row in labels), (2, None, 0, 1)],
        LABEL_SCHEMA,
    )
    docs_df = with_extra_columns(documents(spark, texts), "toxic")
    return ToxicityChain.fit(docs_df, labels, ["rude", "violent", "toxic"], seeds={})


def test_achieves_high_precision_and_recall_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, get_dataset_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = in_fold("doc_id", folds=5, fold=0)
    scored_df = ToxicityChain.fit(docs_df, labels_df.where(~is_held_out)).score(
        docs_df.where(is_held_out)
    )
    outcomes = to_sorted_rows(
        scored_df.join(labels_df, "doc_id").selectExpr("toxic", "p_toxic > 0.5")
    )
    true_positives = outcomes.count((1, True))
    assert true_positives > 5 * outcomes.count(
        (1, False)
    ) and true_positives > 10 * outcomes.count((0, True))


def test_distinguishes_categories_and_uses_them_as_toxicity_features(spark, rng, chain):
    texts = [f"{prose(rng, 20)} {word}" for word in ("ZORKHEAD!", "vaporize", "please")]
    rows = sorted(
        collect_as_dicts(chain.score(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    predictions = [[row[f"p_{name}"] > 0.5 for name in chain.models] for row in rows]
    assert predictions == [
        [True, False, True],
        [False, True, True],
        [False, False, False],
    ]
    assert min(chain.models["toxic"].weights[-2:]) > 1


def test_flags_multiple_unseen_variants_of_abusive_stem_but_not_single_variant(
    spark, rng
):
    def make_text(n_variants: int) -> str:
        return " ".join(
            [prose(rng, 30), *(f"zorkle{prose(rng, 1)}" for _ in range(n_variants))]
        )

    variant_counts = [3, 1, *[0] * 18] * 30
    labels_df = create_df(
        spark,
        [(i, 0, 0, int(count > 1)) for i, count in enumerate(variant_counts)],
        LABEL_SCHEMA,
    )
    chain = ToxicityChain.fit(
        documents(spark, list(map(make_text, variant_counts))), labels_df
    )
    clean_df = chain.remove_toxic(
        documents(spark, [make_text(2), make_text(1), f"{make_text(1)} " * 3])
    )
    assert to_sorted_rows(clean_df, "doc_id") == [(1,), (2,)]


def test_out_of_fold_predictions_have_no_label_leakage():
    fold_ids = np.arange(300) % 3
    is_positive = (fold_ids == 0) & (np.arange(300) < 60)
    features = BinaryRows(is_positive.astype(int), np.arange(301), 2)
    intercept = np.ones((300, 1))
    in_sample_probs = LogisticModel.fit(
        features, intercept, is_positive, fold_ids >= 0
    ).probabilities(features, intercept)
    assert in_sample_probs[is_positive].min() > 0.9
    assert (
        predict_out_of_fold(features, intercept, is_positive, fold_ids)[
            is_positive
        ].max()
        < 0.1
    )


def test_removes_only_toxic_rows_regardless_of_length(spark, rng, chain):
    long_text = prose(rng, 100_000)
    clean_df = with_extra_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), "p_toxic row"
    )
    toxic_df = with_extra_columns(
        documents(spark, [f"{long_text} zorkhead"]), "p_toxic row"
    )
    assert_same_rows(
        chain.remove_toxic(clean_df.union(toxic_df).union(clean_df)),
        clean_df.union(clean_df),
    )


@pytest.mark.parametrize("labels", [[], [(0, 0, 0, 0), (3, 0, 0, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    chain = ToxicityChain.fit(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert chain.remove_toxic(docs_df).count() == len(EDGE_CASE_TEXTS)
