"""Test the generic operators against brute-force results on skewed data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stockpot.operators import edit_distance, meetings
from stockpot.operators.edit_distance import join_by_edit_distance
from stockpot.operators.graphs import connected_components, pagerank
from stockpot.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    fold_later_events,
    fold_past_events,
    add_global_row_number,
    find_consecutive_runs,
)
from stockpot.operators.overlap import Scoring, TermSets
from stockpot.operators.rows import join_skewed_narrow
from stockpot.operators.tiles import SharedElements, Tiles, top_k_per_row
from tests import brute_force
from tests.support import assert_same_rows, create_df, to_sorted_rows


@pytest.fixture
def skewed() -> list[tuple]:
    rng = random.Random(1)
    return [
        (rng.choice("aaaaabc"), time, rng.choice([1, 1, 1, 2, None]))
        for time in range(300)
    ]


def test_skewed_group_is_split_across_slices(spark, many_partitions, skewed):
    df = create_df(spark, skewed, "key string, time int, x int")
    groups = OrderedGroups.of(df, ["key"], ["time"])
    slice_sizes_df = groups.rows.groupBy(SLICE_COLUMN).count()
    assert max(count for _, count in to_sorted_rows(slice_sizes_df)) < len(skewed) / 4


def test_join_with_own_aggregate_triggers_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(50_000).selectExpr("IF(id % 10 = 0, id, 0) AS key", "id")
    joined_df = join_skewed_narrow(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_consecutive_runs_span_slice_boundaries(spark, many_partitions, skewed):
    expected = []
    for key in "abc":
        key_rows = [row for row in skewed if row[0] == key]
        runs = [
            list(run) for _, run in itertools.groupby(key_rows, key=lambda row: row[2])
        ]
        expected += [
            (key, run[0][1], n, len(run)) for n, run in enumerate(runs, start=1)
        ]
    actual_df = find_consecutive_runs(
        create_df(spark, skewed, "key string, time int, x int"), ["key"], ["time"], "x"
    )
    assert_same_rows(actual_df.select("key", "time", "run", "length"), expected)


def test_global_row_numbers_are_consecutive(spark, many_partitions):
    actual_df = add_global_row_number(spark.range(0, 600, 3), ["id"], "place")
    assert_same_rows(actual_df, [(3 * n, n + 1) for n in range(200)])


@pytest.mark.parametrize("later", [False, True])
def test_events_with_equal_timestamp_count_as_past(
    spark, many_partitions, skewed, later
):
    events = [(key, time // 10) for key, time, _ in skewed]
    probes = [
        (*probe, n) for n, probe in enumerate(itertools.product("abz", [-1, 7, 7, 29]))
    ]
    actual_df = (fold_later_events if later else fold_past_events)(
        create_df(spark, probes, "key string, time int, n int"),
        ("time", "n"),
        create_df(spark, events, "key string, happened int"),
        "happened",
        ["key"],
        count=(F.sum, lit(1)),
    )
    counts = [
        sum(k == key and (t > time) == later for k, t in events)
        for key, time, _ in probes
    ]
    assert_same_rows(
        actual_df, [(*probe, count or None) for probe, count in zip(probes, counts)]
    )


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = [
        *((n, n + 1) for n in range(150)),
        *((1000, n) for n in range(1001, 1200)),
        (-1, -1),
    ]
    components_df = connected_components(create_df(spark, edges, "a int, b int"))
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        summary_df.drop("component"), [(-1, -1, 1), (0, 150, 151), (1000, 1199, 200)]
    )


def test_pagerank_converges_on_bipartite_graph_with_isolated_nodes(spark):
    edges = [*((0, n, n) for n in range(1, 8)), (7, 8, 50), (9, 10, 1)]
    weights = np.zeros((13, 13))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_ranks = brute_force.compute_pagerank(weights)
    nodes_df = spark.range(13).toDF("node")
    ranks_df = pagerank(
        nodes_df, create_df(spark, edges, "a long, b long, weight long")
    )
    assert [
        rank for _, rank in to_sorted_rows(ranks_df, "node", "rank")
    ] == pytest.approx(expected_ranks, rel=1e-4)


def test_edit_distance_join_finds_all_pairs_for_any_word_length(spark):
    rng = random.Random(2)

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "é", "🍋"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    def levenshtein(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            prev_row, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        return row[-1]

    vocabulary = sorted(
        {"".join(rng.choices("abé", k=size)) for size in [*range(1, 26), 60] * 3}
    )
    max_distance_by_word = {
        apply_random_edits(word): rng.choice([1, 2]) for word in vocabulary * 2
    }
    actual_df = join_by_edit_distance(
        create_df(
            spark, list(max_distance_by_word.items()), "word string, max_distance int"
        ),
        create_df(spark, [(word,) for word in vocabulary], "known string"),
    )
    pairs = (
        (word, candidate, levenshtein(word, candidate))
        for word in max_distance_by_word
        for candidate in vocabulary
    )
    expected = [pair for pair in pairs if pair[2] <= max_distance_by_word[pair[0]]]
    assert_same_rows(actual_df.select("word", "known", "distance"), expected)


def test_edit_distance_join_keeps_all_matches_when_shared_segment_is_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_distance, "WORDS_PER_TILE", 7)
    vocabulary = [(f"extra virgin olive oil {n:02}",) for n in range(100)]
    words_df = create_df(
        spark, [("extra virgin olive oil 4", 1)], "word string, max_distance int"
    )
    actual_df = join_by_edit_distance(
        words_df, create_df(spark, vocabulary, "known string")
    )
    assert to_sorted_rows(actual_df, "known") == [
        row for row in vocabulary if "4" in row[0]
    ]


def encode_term_sets(spark, left: list[set], right: list[set]) -> TermSets:
    def create_terms_df(term_sets: list[set], key_col: str):
        rows = [(n, term) for n, terms in enumerate(term_sets) for term in terms]
        return create_df(spark, rows, f"{key_col} int, term int")

    return TermSets.encode(
        create_terms_df(left, "a"), ["a"], create_terms_df(right, "b"), ["b"]
    )


def test_overlap_join_returns_every_pair_once(spark, as_if_huge):
    rng = random.Random(3)
    left, right = (
        [{int(rng.expovariate(0.3)) for _ in range(6)} for _ in range(70)] for _ in "ab"
    )
    actual_df = encode_term_sets(spark, left, right).pairs(
        Scoring(lambda overlap, pair: overlap)
    )
    pairs = (
        (a, b, len(x & y)) for a, x in enumerate(left) for b, y in enumerate(right)
    )
    assert_same_rows(
        actual_df.select("a", "b", "overlap"), [pair for pair in pairs if pair[2]]
    )


def test_top_k_overlap_join_bounds_pairs_when_all_rows_share_a_term(spark, as_if_huge):
    term_sets = [{0, n} for n in range(1, 400)]
    overlap_scoring = Scoring(lambda overlap, pair: overlap, ties=["b"])
    actual_df = encode_term_sets(spark, term_sets, term_sets).pairs(
        overlap_scoring, k=2
    )
    assert actual_df.count() <= 3 * len(term_sets)


def test_closing_hot_prefix_skips_rows_below_required_overlap(spark, as_if_huge):
    term_sets = encode_term_sets(spark, *[[{0, n} for n in range(1, 50)]] * 2)
    right_df = term_sets.right.withColumn("right_need", lit(2))
    closed_cogroup = meetings.PrefixCogroup.first(term_sets.left, right_df, []).close(
        lambda df, _: df
    )
    assert closed_cogroup.pairs == 0


def test_hot_term_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(meetings, "TILE_ROWS", 50)
    term_sets = encode_term_sets(spark, [{0}] * 10, [{0}] * 2000)

    def count_right_rows(left, right):
        yield left.from_pydict({"rows": [len(right)]})

    cogroup = meetings.PrefixCogroup.first(term_sets.left, term_sets.right, [])
    row_counts = [
        count
        for (count,) in to_sorted_rows(cogroup.compare(count_right_rows, "rows long"))
    ]
    assert sum(row_counts) == 2000 and max(row_counts) < 400


@pytest.mark.parametrize("rows", [5, 900])
def test_tiled_dot_products_match_dense_matrix_product(rows):
    rng = np.random.default_rng(4)

    def build_input(side: str) -> tuple[pa.Table, np.ndarray]:
        weights = rng.random((rows, 60)) * (
            rng.random((rows, 60)) < 1 / np.arange(1, 61)
        )
        columns = {
            "tile": np.arange(rows) * 2 // rows,
            f"{side}_terms": [np.flatnonzero(row) for row in weights],
            f"{side}_weights": [row[row > 0] for row in weights],
        }
        return pa.table(columns), weights

    (left, a), (right, b) = build_input("left"), build_input("right")
    tiles = Tiles(left, right)
    terms = SharedElements(tiles, "terms")
    for block in tiles.blocks():
        actual = terms.dot(
            *block, tiles.values("left_weights"), tiles.values("right_weights")
        )
        np.testing.assert_allclose(actual, (a @ b.T)[block])


@settings(deadline=None, database=None, derandomize=True)
@given(
    arrays(float, (3, 9), elements=st.sampled_from([np.nan, -2.0, 0.0, 1.0, 1.5])),
    st.integers(1, 8),
    st.none() | arrays(int, 9, elements=st.integers(0, 4)).map(np.sort),
)
def test_top_k_per_row_breaks_ties_by_column_and_deduplicates_groups(scores, k, groups):
    expected = set()
    for row, values in enumerate(scores):
        best_column_by_group = {}
        for column in sorted(
            np.flatnonzero(~np.isnan(values)), key=lambda column: -values[column]
        ):
            best_column_by_group.setdefault(
                column if groups is None else groups[column], column
            )
        expected |= {
            (row, column) for column in list(best_column_by_group.values())[:k]
        }
    assert set(zip(*top_k_per_row(scores, k, groups))) == expected
