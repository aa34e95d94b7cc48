"""Toxicity scoring with a classifier chain.

One linear model per category runs in sequence, and each takes the probabilities of the preceding
categories as extra features (Read et al., "Classifier chains for multi-label classification",
2011). Training uses out-of-fold probabilities, so later models learn how reliable the earlier ones
are on unseen text.

Text features are binary indicators for a document's words, stems, and stems that occur in several
word forms. They are not length-normalized, so a few abusive words are detected even in a long text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stockpot.llm.arrays import (
    hash_to_bucket,
    splitmix64,
    counts_to_offsets,
    run_starts,
)
from stockpot.llm.batches import annotate, chunks
from stockpot.llm.logistic import BinaryRows, LogisticModel
from stockpot.llm.sampling import SampleBound
from stockpot.llm.words import ALPHANUMERIC_LOWER_TABLE, TokenizedTexts, hash_words

TRAINING_SAMPLE = SampleBound(rows=12_000, text_bytes=40 << 20)

# Common English seed words for three categories of abuse. They are only used to categorize
# documents already labelled toxic; the words that indicate toxicity are learned from the data.
CATEGORY_SEEDS = {
    "insult": "idiot moron stupid dumb fool imbecile jerk loser".split(),
    "contempt": "disgusting filthy pathetic scum subhuman vermin worthless".split(),
    "threat": "kill murder shoot stab strangle".split(),
}

_FEATURE_BITS = 22
_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class ToxicityChain:
    """One model per category, in chain order. The last model makes the final prediction."""

    models: Mapping[str, LogisticModel]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        sample: SampleBound = TRAINING_SAMPLE,
        folds: int = 3,
    ) -> ToxicityChain:
        """Fit on a bounded ``sample`` of documents, using the 0/1 ``categories`` of ``labels``.

        Labels often have only one overall flag, so each entry of ``seeds`` prepends a derived
        category to the chain. Its positives are the documents that are positive in the last
        category and contain one of its seed words. Rows with a null label are ignored. If there are
        no labelled documents, every probability is 0.5 and nothing is filtered out.
        """
        flags = ((col(name).cast("int") == 1).alias(name) for name in categories)
        labels = labels.select(id_column, *flags)
        examples = sample.draw_labelled(docs, labels, id_column, text_column)
        features = _features(*examples["text"].chunks)
        targets = {name: examples[name].to_numpy().astype(bool) for name in categories}
        seed_targets = {
            name: targets[categories[-1]] & _has_any(features, seeds[name])
            for name in seeds
        }

        fold_ids = np.arange(len(examples)) % folds
        models = {}
        dense_features = np.ones((len(examples), 1))
        for name, target in (seed_targets | targets).items():
            models[name] = LogisticModel.fit(
                features, dense_features, target, fold_ids >= 0
            )
            if name != categories[-1]:
                dense_features = np.column_stack(
                    (
                        dense_features,
                        predict_out_of_fold(features, dense_features, target, fold_ids),
                    )
                )
        return cls(models)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add each category's probability as ``p_CATEGORY``. Null text is treated as empty."""
        schema = ", ".join(f"p_{name} double" for name in self.models)
        return annotate(docs, text_column, partial(_run_chain, self.models), schema)

    def remove_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the unmodified rows whose last-category probability is at most ``threshold``."""
        wrapped = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
        toxicity_score = col(f"p_{list(self.models)[-1]}")
        return self.score(wrapped).where(toxicity_score <= threshold).select("row.*")


def predict_out_of_fold(
    features: BinaryRows,
    dense_features: np.ndarray,
    target: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on all other folds."""
    probabilities = np.empty(len(fold_ids))
    for fold in np.unique(fold_ids):
        model = LogisticModel.fit(features, dense_features, target, fold_ids != fold)
        probabilities[fold_ids == fold] = model.probabilities(features, dense_features)[
            fold_ids == fold
        ]
    return probabilities


def _run_chain(
    models: Mapping[str, LogisticModel], texts: pa.Array
) -> list[np.ndarray]:
    features = _features(texts)
    intercept, predictions = np.ones(len(texts)), []
    for model in models.values():
        predictions.append(
            model.probabilities(features, np.column_stack((intercept, *predictions)))
        )
    return predictions


def _features(*arrays: pa.Array) -> BinaryRows:
    """Extract hashed word, stem and repeated-stem features for each text in ``arrays``.

    A harmless word may share a prefix with an abusive one by chance, but several in one text
    rarely do.
    """
    features = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int64)]
    for texts in (texts[chunk] for texts in arrays for chunk in chunks(texts, 1 << 20)):
        words = TokenizedTexts.split(
            pc.utf8_lower(texts), ALPHANUMERIC_LOWER_TABLE
        ).distinct()
        vocabulary = words.vocabulary
        row_bits = words.owners << _FEATURE_BITS
        lengths = pc.utf8_length(vocabulary).to_numpy()[words.ids]
        keys = [row_bits | _word_features(vocabulary)[words.ids]]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
            hashes = splitmix64(hash_words(stems.dictionary))[stems.indices.to_numpy()]
            stem_keys = np.sort(
                (row_bits | hash_to_bucket(hashes, _FEATURE_BITS)[words.ids])[
                    lengths > length
                ]
            )
            repeat_rows, repeat_stems = np.divmod(
                stem_keys[~run_starts(stem_keys)], 1 << _FEATURE_BITS
            )
            keys += stem_keys, repeat_rows << _FEATURE_BITS | hash_to_bucket(
                splitmix64(repeat_stems), _FEATURE_BITS
            )
        keys = np.sort(np.concatenate(keys))
        row_ids, feature_ids = np.divmod(keys[run_starts(keys)], 1 << _FEATURE_BITS)
        features.append(feature_ids.astype(np.int32))
        counts.append(np.bincount(row_ids, minlength=len(texts)))
    offsets = counts_to_offsets(np.concatenate(counts))
    return BinaryRows(np.concatenate(features), offsets, 1 << _FEATURE_BITS)


def _word_features(words: pa.Array) -> np.ndarray:
    return hash_to_bucket(hash_words(words), _FEATURE_BITS)


def _has_any(features: BinaryRows, words: Sequence[str]) -> np.ndarray:
    matching_rows, _ = features.entries(
        np.unique(_word_features(pa.array(words, pa.string())))
    )
    return np.bincount(matching_rows, minlength=len(features.offsets) - 1) > 0
