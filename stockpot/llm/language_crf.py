"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from its affixes, its character n-grams and a lexicon, and learned
transition weights use context to resolve ambiguous words (King and Abney, "Labeling the languages
of words in mixed-language documents using weakly supervised methods", 2013). Only document-level
labels are available, so training splices runs of words from different documents into synthetic
code-switched sequences with known word-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockpot.llm.arrays import (
    hash_to_bucket,
    splitmix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    softmax,
    struct_lists,
    segment_sum,
)
from stockpot.llm.batches import annotate, sanitize_text
from stockpot.llm.chain import forward_backward
from stockpot.llm.sampling import SampleBound
from stockpot.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    TokenizedTexts,
    character_ngrams,
    hash_words,
)

UNDETERMINED = "und"
TRAINING_SAMPLE = SampleBound(rows=10_000, text_bytes=6 << 20)

_FEATURE_BITS = 18
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_LENGTHS = (3, 4)

# Minimum document frequency for a word to enter the lexicon. Its lexicon feature encodes the
# language that uses it most, and that language's share of its usage, bucketed by these thresholds.
_LEXICON_MIN_DOCUMENTS = 3
_LEXICON_SHARES = (0.6, 0.8, 0.95)

_RUN_WORDS = 24
_RUNS_PER_SEQUENCE = 4
_SEQUENCES_PER_STEP = 24

# Floor on potentials, so no single word rules out a language and long products do not underflow.
_LEAST_POTENTIAL = 1e-12


@dataclass(frozen=True)
class LanguageTagger:
    """A CRF tagger with per-language hashed feature ``weights`` and a ``transitions`` matrix."""

    languages: list[str]
    lexicon: pa.Table
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        sample: SampleBound = TRAINING_SAMPLE,
        steps: int = 300,
        learning_rate: float = 0.15,
    ) -> LanguageTagger:
        """Train on a bounded ``sample`` of the labelled documents that contain at least one letter.

        The sample is stratified to favour rare languages. If there are no usable documents, the
        model tags every text as ``und``.
        """
        examples = docs.select(
            sanitize_text(text_column).alias("text"),
            col(language_column).cast("string").alias("lang"),
        )
        examples = sample.draw_stratified(examples.where("lang IS NOT NULL"), "lang")
        words = _words_with_letters(examples["text"].combine_chunks())
        doc_languages = examples["lang"].to_numpy()
        languages = sorted(set(doc_languages[words.counts > 0])) or [UNDETERMINED]
        labels = np.searchsorted(languages, doc_languages)[words.owners]
        lexicon = _build_lexicon(words, labels, len(languages))
        steps = steps if len(languages) > 1 else 0
        trainer = _Trainer(words, labels, lexicon, len(languages))
        return cls(languages, lexicon, *trainer.descend(steps, learning_rate))

    def tag(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add each text's dominant language ``lang_pred``, its ``score`` and language ``spans``.

        The score is the expected fraction of words in that language, and ties are broken
        alphabetically. A span is a run of ``length`` words beginning at ``start`` whose most likely
        language is ``lang``. Only words containing a letter are counted; null texts and texts
        without letters are tagged ``und``, with score 0 and no spans.
        """
        span_type = "struct<lang string, start bigint, length bigint>"
        schema = f"lang_pred string, score double, spans array<{span_type}>"
        kernel = partial(
            _tag, self.languages, self.lexicon, self.weights, self.transitions
        )
        return annotate(docs, text_column, kernel, schema)


def _tag(
    languages: list[str],
    lexicon: pa.Table,
    weights: np.ndarray,
    transitions: np.ndarray,
    texts: pa.Array,
) -> list:
    words = _words_with_letters(texts)
    word_ids, features = _word_features(words.vocabulary, lexicon)
    emissions = segment_sum(
        word_ids, weights.take(features, axis=0), len(words.vocabulary)
    )
    potentials = (softmax(emissions) + _LEAST_POTENTIAL).take(words.ids, axis=0)
    doc_idx = words.owners
    marginals, _ = forward_backward(
        potentials, run_starts(doc_idx), np.exp(transitions)
    )

    label_names = pa.array([*languages, UNDETERMINED])
    scores = (
        segment_sum(doc_idx, marginals, len(texts))
        / np.maximum(words.counts, 1)[:, None]
    )
    doc_labels = np.where(words.counts > 0, scores.argmax(axis=1), len(languages))
    word_labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(run_starts(doc_idx, word_labels))
    spans = struct_lists(
        doc_idx[starts],
        len(texts),
        lang=label_names.take(word_labels[starts]),
        start=starts - words.offsets[doc_idx[starts]],
        length=np.diff(starts, append=len(word_labels)),
    )
    return [label_names.take(doc_labels), scores.max(axis=1).round(9), spans]


class _Trainer:
    """Maximises the conditional likelihood of spliced sequences using AdaGrad."""

    def __init__(
        self,
        words: TokenizedTexts,
        labels: np.ndarray,
        lexicon: pa.Table,
        languages: int,
    ):
        word_ids, features = _word_features(words.vocabulary, lexicon)
        self._features = features[np.argsort(word_ids, kind="stable")].astype(np.int32)
        self._feature_counts = np.bincount(word_ids, minlength=len(words.vocabulary))
        self._feature_starts = counts_to_offsets(self._feature_counts)
        self._ids = words.ids
        self._text_ends = words.offsets[1:]
        self._labels, self._languages = labels, languages
        self._by_language = np.argsort(labels, kind="stable")
        self._language_starts = counts_to_offsets(
            np.bincount(labels, minlength=languages)
        )
        self._random = np.random.default_rng(0)

    def descend(
        self, steps: int, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``steps`` gradient updates and return the feature and transition weights."""
        weights, weight_grad_sq = np.zeros(
            (2, 1 << _FEATURE_BITS, self._languages), np.float32
        )
        transitions, transition_grad_sq = np.zeros(
            (2, self._languages, self._languages)
        )

        def update(
            params: np.ndarray, grad_sq: np.ndarray, rows, gradient: np.ndarray
        ) -> None:
            grad_sq[rows] += gradient**2
            params[rows] -= learning_rate * gradient / np.sqrt(grad_sq[rows] + 1)

        for _ in range(steps):
            positions, is_start = self._spliced_sequences()
            ids = self._ids[positions]
            targets = np.eye(self._languages)[self._labels[positions]]
            features = self._features[
                concat_ranges(self._feature_starts[ids], self._feature_counts[ids])
            ]
            word_idx = offsets_to_segment_ids(
                counts_to_offsets(self._feature_counts[ids])
            )
            emissions = segment_sum(word_idx, weights.take(features, axis=0), len(ids))
            potentials = softmax(emissions) + _LEAST_POTENTIAL
            marginals, expected = forward_backward(
                potentials, is_start, np.exp(transitions)
            )

            active, inverse = np.unique(features, return_inverse=True)
            gradient = segment_sum(
                inverse, (marginals - targets).take(word_idx, axis=0), len(active)
            )
            update(weights, weight_grad_sq, active, gradient)
            observed = (targets[:-1].T * ~is_start[1:]) @ targets[1:]
            update(transitions, transition_grad_sq, slice(None), expected - observed)
        return weights.copy(), transitions

    def _spliced_sequences(self) -> tuple[np.ndarray, np.ndarray]:
        """Sample a mini-batch and return its word positions and a mask of sequence starts.

        Languages are sampled uniformly, regardless of how many documents they have.
        """
        n_runs = _SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE
        run_labels = self._random.integers(self._languages, size=n_runs)
        bounds = (
            self._language_starts[run_labels],
            self._language_starts[run_labels + 1],
        )
        starts = self._by_language[self._random.integers(*bounds)]
        remaining = (
            self._text_ends[np.searchsorted(self._text_ends, starts, side="right")]
            - starts
        )
        lengths = np.minimum(self._random.geometric(1 / _RUN_WORDS, n_runs), remaining)
        sequence_ids = np.repeat(np.arange(n_runs) // _RUNS_PER_SEQUENCE, lengths)
        return concat_ranges(starts, lengths), run_starts(sequence_ids)


def _words_with_letters(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.split(texts, ALPHANUMERIC_LOWER_TABLE)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return TokenizedTexts(
        words.ids, words.offsets, pc.utf8_lower(words.vocabulary)
    ).only(has_letter)


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray, languages: int
) -> pa.Table:
    """Map each frequent ``word`` to a ``code`` for its most likely language and confidence bin."""
    vocab_size = len(words.vocabulary)
    _, first_idx = np.unique(words.owners * vocab_size + words.ids, return_index=True)
    doc_freq = np.zeros((vocab_size, languages))
    np.add.at(doc_freq, (words.ids[first_idx], labels[first_idx]), 1)
    frequent_ids = np.flatnonzero(doc_freq.sum(axis=1) >= _LEXICON_MIN_DOCUMENTS)
    rates = doc_freq[frequent_ids] / np.maximum(doc_freq.sum(axis=0), 1)
    confidence_bins = np.searchsorted(
        _LEXICON_SHARES, rates.max(axis=1) / rates.sum(axis=1)
    )
    codes = 1 + rates.argmax(axis=1) + languages * confidence_bins
    return pa.table({"word": words.vocabulary.take(frequent_ids), "code": codes})


def _word_features(
    vocabulary: pa.Array, lexicon: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Extract word features as parallel arrays of vocabulary ids and hashed feature ids."""
    codes = lexicon["code"].take(pc.index_in(vocabulary, lexicon["word"])).fill_null(0)
    word_features = [splitmix64(splitmix64(codes.to_numpy()))]
    for length in _AFFIX_LENGTHS:
        for side, bounds in enumerate([(0, length), (-length, None)]):
            affixes = pc.utf8_slice_codeunits(vocabulary, *bounds).dictionary_encode()
            hashes = splitmix64(
                hash_words(affixes.dictionary) + np.uint64(2 * length + side)
            )
            word_features.append(hashes[affixes.indices.to_numpy()])
    word_ids, ngrams = character_ngrams(vocabulary, _NGRAM_SIZES)
    word_ids = np.concatenate(
        (word_ids, np.tile(np.arange(len(vocabulary)), len(word_features)))
    )
    return word_ids, hash_to_bucket(
        np.concatenate((ngrams, *word_features)), _FEATURE_BITS
    )
