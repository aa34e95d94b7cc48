"""A fastText-style quality classifier using supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into one embedding table. A document is
represented by the mean of its feature embeddings, which a softmax layer maps to class
probabilities. Embeddings and output layer are trained jointly by stochastic gradient descent
(Joulin et al., "Bag of tricks for efficient text classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockpot.llm.arrays import (
    hash_to_bucket,
    splitmix64,
    counts_to_offsets,
    concat_ranges,
    softmax,
    segment_sum,
)
from stockpot.llm.batches import annotate, chunks
from stockpot.llm.sampling import SampleBound
from stockpot.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    character_ngrams,
    hash_words,
)

TRAINING_SAMPLE = SampleBound(rows=5_000, text_bytes=16 << 20)

_BUCKET_BITS = 18
_NGRAM_SIZES = (3, 4)

# Two special features have reserved rows after the hash buckets. End-of-text occurs once per text,
# so its weight in the mean encodes text length. All bigrams of a repeated word share one feature,
# so repetition is detected even for out-of-vocabulary words.
_END_OF_TEXT = 1 << _BUCKET_BITS
_REPEATED_WORD = _END_OF_TEXT + 1
_TABLE_ROWS = _REPEATED_WORD + 1

# Training materializes every n-gram of every word, which takes far more memory than scoring.
_TRAINING_CHUNK_BYTES = 256 << 10


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with feature embeddings (``vectors``) and a bad/good ``output`` layer."""

    vectors: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        sample: SampleBound = TRAINING_SAMPLE,
        dimensions: int = 8,
        steps: int = 15_000,
        learning_rate: float = 1.0,
    ) -> QualityClassifier:
        """Train on a bounded ``sample`` of the documents labelled 1 (good) or 0 in ``labels``.

        Null labels are ignored. If no documents are labelled, every text scores 0.5.
        """
        labels = labels.select(
            id_column, (col(label_column).cast("int") == 1).alias("good")
        )
        examples = sample.draw_labelled(docs, labels, id_column, text_column)
        bags = list(_feature_bags(examples["text"].combine_chunks()))
        targets = examples["good"].to_numpy().astype(int)
        return cls(
            *_train_sgd(bags, targets, dimensions, steps if bags else 0, learning_rate)
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that a document is good. Null text is treated as empty."""
        # The output layer is linear, so it can be applied to the embeddings before mean pooling.
        logits = self.vectors @ self.output

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [softmax(_Features.of(texts).means(logits))[:, 1]]

        return annotate(docs, text_column, score_batch, "score double")


@dataclass(frozen=True)
class _Features:
    """Feature ids for a batch: ``subwords`` per vocabulary entry and ``others`` per text."""

    words: TokenizedTexts
    subword_entries: np.ndarray
    subwords: np.ndarray
    other_texts: np.ndarray
    others: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Features:
        words = TokenizedTexts.split(texts, WHITESPACE_TABLE)
        word_hashes = hash_words(words.vocabulary)
        word_ids, ngrams = character_ngrams(words.vocabulary, _NGRAM_SIZES)
        text_ids = words.owners
        same_text = text_ids[1:] == text_ids[:-1]
        first = words.ids[:-1][same_text]
        second = words.ids[1:][same_text]
        bigrams = hash_to_bucket(
            splitmix64(word_hashes)[first] + word_hashes[second], _BUCKET_BITS
        )
        bigrams[first == second] = _REPEATED_WORD
        return cls(
            words,
            np.concatenate((np.arange(len(word_hashes)), word_ids)),
            hash_to_bucket(np.concatenate((word_hashes, ngrams)), _BUCKET_BITS),
            np.concatenate((text_ids[1:][same_text], np.arange(len(texts)))),
            np.concatenate((bigrams, np.full(len(texts), _END_OF_TEXT))),
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Look up each text's features in ``table`` and mean-pool the rows."""
        words = self.words
        num_texts = len(self.words.counts)
        with_counts = np.column_stack((table, np.ones(len(table), table.dtype)))
        word_totals = segment_sum(
            self.subword_entries,
            with_counts.take(self.subwords, axis=0),
            len(words.vocabulary),
        )
        totals = segment_sum(
            words.owners, word_totals.take(words.ids, axis=0), num_texts
        )
        totals += segment_sum(
            self.other_texts, with_counts.take(self.others, axis=0), num_texts
        )
        return totals[:, :-1] / totals[:, -1:]

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and feature id of every feature occurrence."""
        sorted_subwords = self.subwords[np.argsort(self.subword_entries, kind="stable")]
        sizes = np.bincount(self.subword_entries)
        starts = counts_to_offsets(sizes)[self.words.ids]
        counts = sizes[self.words.ids]
        return (
            np.concatenate((np.repeat(self.words.owners, counts), self.other_texts)),
            np.concatenate(
                (sorted_subwords[concat_ranges(starts, counts)], self.others)
            ),
        )


def _feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature ids and their relative frequencies."""
    for chunk in chunks(texts, _TRAINING_CHUNK_BYTES):
        text_ids, feature_ids = _Features.of(texts[chunk]).occurrences()
        keys, counts = np.unique(
            text_ids * _TABLE_ROWS + feature_ids, return_counts=True
        )
        bounds = np.searchsorted(keys, np.arange(len(texts[chunk]) + 1) * _TABLE_ROWS)
        for bag in map(slice, bounds[:-1], bounds[1:]):
            frequencies = counts[bag] / counts[bag].sum()
            yield (keys[bag] % _TABLE_ROWS).astype(np.int32), frequencies.astype(
                np.float32
            )


def _train_sgd(
    bags: list, targets: np.ndarray, dimensions: int, steps: int, learning_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy with single-example SGD and linear learning rate decay."""
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_TABLE_ROWS, dimensions), np.float32)
    output = rng.normal(size=(dimensions, 2)).astype(np.float32)
    for step in range(steps):
        example_idx = rng.integers(len(bags))
        feature_ids, frequencies = bags[example_idx]
        bag_embeddings = embeddings.take(feature_ids, axis=0)
        mean = frequencies @ bag_embeddings
        error = softmax(mean @ output)
        error[targets[example_idx]] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[feature_ids] = bag_embeddings - np.outer(frequencies, output @ error)
        # Damp the update by the mean's squared norm so one outlier cannot destabilize the layer.
        output -= np.outer(mean, error) / (1 + mean @ mean)
    return embeddings, output
