"""Tests comparing PartEnum signatures and the Jaccard join with brute force. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockpot.llm import candidates, jaccard_join, partenum
from stockpot.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from stockpot.llm.shingles import ShingleSets
from stockpot.operators import rows as row_operators
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_extra_columns
from tests.support import assert_same_rows, create_df, to_sorted_rows


def shingles(text: str, width: int) -> frozenset:
    words = text.split()
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def brute_force_jaccard_join(
    texts: list[str], width: int, percent: int
) -> list[tuple[int, int, float]]:
    shingle_sets = enumerate(shingles(text, width) for text in texts)
    pairs = (
        (a, b, set_a & set_b, set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, len(common) / len(union))
        for a, b, common, union in pairs
        if 100 * len(common) >= percent * len(union)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = prose(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words) or text


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Distinct texts: variants of one text, a chain of successive edits, and texts sharing a long passage."""
    rng = random.Random(2)
    base_text = prose(rng, 80)
    passage = prose(rng, 120)
    edit_chain = [prose(rng, 50)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(150)
    ]
    overlapping_texts = [
        f"{prose(rng, rng.randrange(12, 45))} {passage}" for _ in range(80)
    ]
    texts = list(
        {
            shingles(text, 2): text
            for text in (*variants, *edit_chain, *overlapping_texts)
        }.values()
    )
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_limits(monkeypatch, many_partitions):
    """Force the large-input code paths: many shards and blocks, with key broadcasting disabled."""
    monkeypatch.setattr(candidates, "SIGNATURES_PER_SHARD", 2000)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(row_operators, "BROADCAST_KEYS", -1)


def assert_similar_sets_share_enough_signatures(
    shingle_sets: ShingleSets, percent: int
) -> None:
    signatures = partenum.signatures(shingle_sets, percent)
    slacks = [{} for _ in shingle_sets.sizes]
    for signature, set_index, slack in zip(*(array.tolist() for array in signatures)):
        slacks[set_index][signature] = slack
    left_indices, right_indices, _ = shingle_sets.similar_pairs(percent)
    assert len(left_indices)
    for a, b in zip(left_indices, right_indices):
        shared_signatures = slacks[a].keys() & slacks[b].keys()
        slack_pairs = [
            (slacks[a][signature], slacks[b][signature])
            for signature in shared_signatures
        ]
        assert any(slack_pairs.count(pair) > max(pair) for pair in set(slack_pairs))


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_shared_signature_count_exceeds_slack_at_threshold(percent):
    rng, hash_arrays = np.random.default_rng(percent), []
    for size in [*range(1, 150), 999, 5000]:
        hashes = rng.integers(0, 2**64, size, np.uint64)
        max_distance = size + (-percent * size) // 100
        for offset in {0, max_distance // 2}:
            hash_arrays += np.sort(hashes[offset:]), np.sort(
                hashes[: size - max_distance + offset]
            )
    shingle_sets = ShingleSets.from_bytes([hashes.tobytes() for hashes in hash_arrays])
    assert_similar_sets_share_enough_signatures(shingle_sets, percent)


def test_sets_share_signatures_when_all_shingles_hash_to_one_partition():
    serialized_sets = [
        np.arange(start, 100, dtype=np.uint64).tobytes() for start in (1, 2)
    ]
    assert_similar_sets_share_enough_signatures(
        ShingleSets.from_bytes(serialized_sets), 90
    )


def test_unrelated_texts_share_no_signature(rng):
    texts = pa.array([prose(rng, 2 + i % 200) for i in range(1000)])
    signatures = partenum.signatures(ShingleSets.of_texts(texts, 3), 80).values
    assert len(np.unique(signatures)) == len(signatures)


def test_similar_pairs_match_brute_force(families):
    actual = ShingleSets.of_texts(pa.array(families), 2).similar_pairs(80)
    assert list(zip(*(array.tolist() for array in actual))) == brute_force_jaccard_join(
        families, 2, 80
    )


def test_finds_all_pairs_and_components_with_large_candidate_pools(
    spark, families, small_limits
):
    expected_pairs = brute_force_jaccard_join(families, 2, 80)
    components = list(range(len(families)))
    for a, b, _ in expected_pairs:
        low, high = sorted((components[a], components[b]))
        components = [low if label == high else label for label in components]
    duplicates = [text.upper().replace(" ", "\n") for text in families[:5] * 40]
    join = JaccardJoin.of(documents(spark, families + duplicates), width=2, percent=80)
    assert_same_rows(join.pairs(), expected_pairs)
    actual = to_sorted_rows(join.components(), "doc_id", "component_id")
    assert actual == list(enumerate(components + components[:5] * 40))


def test_shared_passage_produces_few_candidates(spark, rng):
    passage = prose(rng, 60)
    rows = [(i, f"{prose(rng, 140)} {passage}") for i in range(400)]
    pools_df = candidates.candidate_pools(
        create_df(spark, rows, "doc bigint, text string"), 3, 90, 1
    )
    assert pools_df.count() < 20


def test_deduplication_keeps_one_unmodified_row_per_component(spark, rng):
    text = prose(rng, 100)
    long_text = prose(rng, 100_000)
    expected = [
        (-5, text),
        (2, None),
        (3, None),
        (4, " "),
        (None, text),
        (None, text),
        (8, long_text),
    ]
    duplicates = [
        (-5, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (9, long_text[999:]),
    ]
    docs_df = with_extra_columns(
        create_df(spark, expected + duplicates, DOCUMENT_SCHEMA),
        "doc component_id n_rows",
    )
    docs_df = docs_df.select("doc", "doc_id", "text", "component_id", "n_rows")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, [("extra", *row, "extra", "extra") for row in expected]
    )
