"""Tests for text signals, beta priors and host-level filtering. All texts and hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from stockpot.llm.host_rules import evaluate_documents
from stockpot.llm.priors import MAX_STRENGTH, Beta, prior_strength, prior_mean
from stockpot.llm.tables import read_table
from stockpot.llm.text_signals import text_signals
from tests.llm.support import (
    assert_runs_in_the_jvm,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import create_df, collect_as_dicts, to_sorted_rows

GROUP_COUNTS_SCHEMA = "failures bigint, trials bigint"


def test_text_signals_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b\n" * 100_000 + "end": (200_001, 200_003, 0, 99_999, 200_000),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "🍋#\n \n🍋#\n \n🍋#\r\n<\u00a0>": (4, 9, 5, 1, 0),
    }
    signals_df = documents(spark, list(expected)).withColumn(
        "s", text_signals(col("text"))
    )
    assert {
        row["text"]: tuple(row["s"].values()) for row in collect_as_dicts(signals_df)
    } == expected


def test_text_signals_use_no_python_udfs(spark, corpus, capsys):
    docs_df = read_table(spark, corpus, "documents")
    assert_runs_in_the_jvm(docs_df.select(text_signals(col("text"))), capsys)


def test_drops_entire_spam_host_but_keeps_host_with_few_samples(spark, rng):
    def make_pages(host: str | None, n_good: int, n_bad: int) -> list[tuple]:
        return [(prose(rng, 60), host)] * n_good + [
            (prose(rng, 60).replace(" ", " # "), host)
        ] * n_bad

    rows = [
        *make_pages("spam", 5, 95),
        *make_pages("unlucky", 1, 2),
        *make_pages(None, 1, 30),
        (None, "hot"),
    ]
    rows += [
        *make_pages("hot", 900, 100),
        *(row for i in range(30) for row in make_pages(f"h{i}", 18, 2)),
    ]
    docs_df = create_df(spark, rows, "text string, source string").withColumn(
        "doc_id", lit(1)
    )
    evaluated_df = evaluate_documents(
        with_extra_columns(docs_df, "host kept n_words trials")
    )
    kept_counts = dict(
        to_sorted_rows(evaluated_df.groupBy("host").agg(count_if("kept")))
    )
    assert (
        kept_counts["spam"],
        kept_counts["unlucky"],
        kept_counts[None],
        kept_counts["hot"],
    ) == (0, 3, 31, 1000)
    assert evaluated_df.count() == len(rows)


def test_prior_estimate_is_robust_to_large_outlier_group(spark):
    rng = np.random.default_rng(3)
    trials = rng.integers(1, 80, 3000)
    failures = rng.binomial(trials, rng.beta(4, 16, len(trials)))
    counts = [*zip(failures.tolist(), trials.tolist()), (10**9, 10**9), (0, 0)]
    groups_df = create_df(spark, counts, GROUP_COUNTS_SCHEMA)
    mean = prior_mean(groups_df)
    assert mean == pytest.approx(0.2, abs=0.01)
    assert prior_strength(groups_df, lit(mean)) == pytest.approx(20, rel=0.2)


def test_identical_groups_give_max_prior_strength(spark):
    assert (
        prior_strength(create_df(spark, [(1, 10)] * 9, GROUP_COUNTS_SCHEMA), lit(0.1))
        == MAX_STRENGTH
    )


def test_lower_bounds_approximate_beta_quantiles(spark):
    shape_params = [
        (0.01, 5.0),
        (0.7, 9.0),
        (2.0, 2.0),
        (9.0, 1.0),
        (30.0, 170.0),
        (1e9, 1e9),
    ]
    bound_col = Beta(col("bad"), col("good")).lower_bound(0.95)
    bounds_df = create_df(spark, shape_params, "bad double, good double").withColumn(
        "bound", bound_col
    )
    for alpha, beta, actual in to_sorted_rows(bounds_df):
        samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.01)
