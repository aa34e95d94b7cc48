"""Tests for sequence packing: best fit versus brute force, and lossless token round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockpot.llm import queries, tokenizing
from stockpot.llm.packing import assemble_sequences, best_fit, pack_documents
from stockpot.llm.tables import read_table
from stockpot.llm.tokenizing import TOKEN_TYPE, Vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import create_df, collect_as_dicts, to_sorted_rows


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_expected_token_ids(
    texts: list[str | None], filename: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def validate_and_get_sequence_lengths(pieces: list[dict], window: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit in ``window``."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(get_tokenizer_path(), by_word=True)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 17).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(case):
    window, lengths = case
    capacities = []
    for length, bin_index, offset in zip(
        lengths, *best_fit(np.array(lengths, int), window)
    ):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        assert (
            window - offset
            == capacities[bin_index]
            == min(capacity for capacity in capacities if capacity >= length)
        )
        capacities[bin_index] -= length


def test_by_word_encoding_matches_full_text_encoding_as_cache_fills(
    vocabulary, rng, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    encode = vocabulary.encoder()
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            prose(rng, 20),
            "".join(rng.choices("aΣ's \n\u0301.1", k=60)),
        ]
        ids, offsets = encode(pa.array(texts))
        assert [
            [*text_tokens, 1] for text_tokens in np.split(ids, offsets[1:-1])
        ] == compute_expected_token_ids(texts)


def test_plain_word_fast_path_preserves_token_ids(vocabulary, rng):
    characters = [*map(chr, range(0x21, 0x190)), *"aeioustn" * 20]
    suffixes = ["", ".", ",", "?", "?!", "'s"]
    words = [
        "".join(rng.choices(characters, k=3)) + rng.choice(suffixes)
        for _ in range(20_000)
    ]
    ids, _ = vocabulary.encoder()(pa.array([" ".join(words)]))
    assert [[*ids, 1]] == compute_expected_token_ids([" ".join(words)])


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"), by_word=True)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, rng, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *(prose(rng, rng.randrange(40)) for _ in range(200)),
    ]
    docs_df = with_extra_columns(
        documents(spark, texts), "start ids group repeat offset"
    )
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path(name), by_word=name == queries.TOKENIZER_FILE
    )
    packed_df = pack_documents(
        docs_df, vocabulary, end_id=1, window=96, group_text_bytes=50_000
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_as_dicts(assemble_sequences(packed_df, 7, 96))
    }
    pieces = collect_as_dicts(packed_df)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], TOKEN_TYPE)
        assert (
            piece["start"] == len(tokens_by_doc[piece["doc_id"]])
            and piece["start"] % 96 == 0
        )
        tokens_by_doc[piece["doc_id"]] += ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert tokens_by_doc == dict(enumerate(compute_expected_token_ids(texts, name)))
    assert len(validate_and_get_sequence_lengths(pieces, 96)) == len(sequences)
    for row in sequences.values():
        padding = 0 if row["length"].bit_count() == 1 else 96 - row["length"]
        assert (
            np.frombuffer(row["ids"], TOKEN_TYPE)[row["length"] :].tolist()
            == [7] * padding
        )


def test_tie_breaking_is_independent_of_partitioning(spark, vocabulary):
    docs_df = documents(spark, ["the same few words"] * 40)
    baseline_df, repartitioned_df = (
        pack_documents(df, vocabulary, 1, 12)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert to_sorted_rows(baseline_df) == to_sorted_rows(repartitioned_df)


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark, vocabulary):
    docs_df = create_df(spark, [(None, "egg")] * 300, DOCUMENT_SCHEMA).coalesce(1)
    pieces = collect_as_dicts(
        pack_documents(docs_df, vocabulary, 1, 1000, group_text_bytes=100)
    )
    assert (
        len(pieces) == 300
        and max(validate_and_get_sequence_lengths(pieces, 1000)) < 150
    )


def test_packs_corpus_with_under_one_percent_padding(spark, corpus):
    doc_ids, texts = zip(
        *to_sorted_rows(read_table(spark, corpus, "documents"), "doc_id", "text")
    )
    expected = dict(zip(doc_ids, compute_expected_token_ids(texts)))
    pieces = collect_as_dicts(queries.packed_pieces(spark, corpus))
    for piece in pieces:
        ids = expected[piece["doc_id"]]
        piece_tokens = np.array(ids[piece["start"] :][: piece["length"]], TOKEN_TYPE)
        assert (piece["doc_tokens"], piece["ids_crc32"]) == (
            len(ids),
            zlib.crc32(piece_tokens),
        )
    lengths = validate_and_get_sequence_lengths(pieces, 2048)
    assert sum(map(len, expected.values())) == sum(lengths) > 0.99 * 2048 * len(lengths)
