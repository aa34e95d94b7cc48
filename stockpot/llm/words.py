"""Vectorized word tokenization for batches of texts.

Words are dictionary-encoded as vocabulary indices, so expensive work runs once per distinct word.
"""

from __future__ import annotations

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stockpot.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    run_starts,
)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a byte table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


# Words are delimited either by ASCII whitespace or by any non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode(), lower=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(
    string.whitespace.encode(), lower=True
)
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the words ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Split ``texts`` using one of this module's translation tables. Null text has no words."""
        raw, bounds = _text_bytes(texts)
        raw = raw.translate(translation_table)
        in_word = np.frombuffer(raw, np.uint8) != ord(" ")
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        lengths = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(raw.translate(None, b" ")),
        ]
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            words.indices.to_numpy(), np.searchsorted(starts, bounds), words.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def only(self, vocab_mask: np.ndarray) -> TokenizedTexts:
        """Keep only the words whose vocabulary entry is true in ``vocab_mask``."""
        word_mask = vocab_mask[self.ids]
        return TokenizedTexts(
            self.ids[word_mask],
            counts_to_offsets(word_mask)[self.offsets],
            self.vocabulary,
        )

    def distinct(self) -> TokenizedTexts:
        """Deduplicate the words within each text, returning them in vocabulary order."""
        keys = np.sort(self.owners << 32 | self.ids)
        is_first = run_starts(keys)
        return TokenizedTexts(
            keys[is_first].astype(np.int32),
            counts_to_offsets(is_first)[self.offsets],
            self.vocabulary,
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def character_ngrams(
    words: pa.Array, sizes: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram, padding words with a space on both sides."""
    padded = (
        f" {'  '.join(words.to_numpy(zero_copy_only=False))} " if len(words) else ""
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    word_ids = offsets_to_segment_ids(
        counts_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    )
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    ngrams = []
    for size in range(1, max(sizes) + 1):
        hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
        if size in sizes:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            ngrams.append((word_ids[size - 1 :][within_word], hashes[within_word]))
    return tuple(map(np.concatenate, zip(*ngrams)))


def _text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]
