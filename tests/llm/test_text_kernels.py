"""Tests for word tokenization, batched text kernels and training data sampling."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.llm import words
from stockpot.llm.batches import CHUNK_BYTES, annotate, chunks, limit_arrow_batches
from stockpot.llm.sampling import SampleBound
from tests.llm.support import documents, prose
from tests.support import assert_same_rows, create_df

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("aZ9_ \t\n\x0b\x1c\x00\x7f\xa0É🍋", max_size=9), max_size=6
)
DETERMINISTIC_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    "alphabet, word",
    [
        (words.WHITESPACE_LOWER_TABLE, r"[^ \t-\r]+"),
        (words.ALPHANUMERIC_LOWER_TABLE, r"[0-9a-z\x80-\U0010ffff]+"),
    ],
    ids=["spaced", "alphanumeric"],
)
@DETERMINISTIC_SETTINGS
@given(TEXT_LIST_STRATEGY)
def test_tokenization_matches_regex(alphabet, word, texts):
    tokenized = words.TokenizedTexts.split(
        pa.array(["skipped", *texts], pa.string())[1:], alphabet
    )
    actual = pa.LargeListArray.from_arrays(
        tokenized.offsets, tokenized.vocabulary.take(tokenized.ids)
    )
    lowercase_texts = [(text or "").encode().lower().decode() for text in texts]
    assert actual.to_pylist() == [re.findall(word, text) for text in lowercase_texts]


def test_character_ngrams_do_not_cross_word_boundaries():
    word_indices, hashes = words.character_ngrams(pa.array(["a", "éab", "éa"]), [3])
    assert Counter(word_indices.tolist()) == {0: 1, 1: 3, 2: 2}
    assert len(set(hashes.tolist())) == 5


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["aa", "b" * 25, "", "cccc", "dddd", "e"])
    assert [len(texts[chunk]) for chunk in chunks(texts, 10)] == [2, 2, 2]


def test_arrow_batches_are_limited_to_about_chunk_size(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    limit_arrow_batches(spark)
    texts_df = spark.range(1000, numPartitions=1).selectExpr("repeat('x', 10000)")
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()).size
        < 1.1 * CHUNK_BYTES
    )


def test_annotate_overwrites_only_output_columns_and_repairs_invalid_utf8(spark):
    raw_df = create_df(
        spark, [(b"ab\xff", 1, "x"), (None, 2, "x")], "raw binary, `a.b` int, N string"
    )
    docs_df = raw_df.selectExpr("string(raw) AS body", "`a.b`", "N")
    result_df = annotate(
        docs_df, "body", lambda texts: [pc.utf8_length(texts)], "n bigint"
    )
    assert result_df.columns == ["body", "a.b", "n"]
    assert_same_rows(result_df.drop("body"), [(1, 3), (2, 0)])


@pytest.mark.parametrize("bound", [SampleBound(20, 10**6), SampleBound(10**6, 2000)])
def test_sample_respects_bounds_and_is_independent_of_partitioning(spark, rng, bound):
    texts = [*(prose(rng, 10) for _ in range(200)), *["hot copy"] * 100]
    examples_df = documents(spark, texts).select("text")
    sample = bound.draw(examples_df)["text"].to_pylist()
    assert 5 < len(sample) <= bound.rows and len("".join(sample)) <= bound.text_bytes
    assert len(set(sample)) == len(sample)
    assert bound.draw(examples_df.repartition(5))["text"].to_pylist() == sample
