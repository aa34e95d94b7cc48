"""Encode texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stockpot.llm.arrays import counts_to_offsets
from stockpot.llm.words import WHITESPACE_TABLE, TokenizedTexts

TOKEN_TYPE = np.dtype("<u4")

# The concatenated token ids of all texts, and the offsets of the text boundaries.
Encoded = tuple[np.ndarray, np.ndarray]

_REMEMBERED_WORDS = 600_000
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_CLOSING_MARKS = ".,;:!?"
_PROBE_TEXT = "It's  two\twords,\nthen  more ."


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer ``definition``, serialized with the job so executors do not need the file.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. Tasks then encode each
    distinct word once, which produces the same ids several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if ``by_word`` fails validation."""
        vocabulary = cls(Path(path).read_text(encoding="utf-8"), by_word)
        if by_word:
            tokenizer = vocabulary._tokenizer()
            probe = pa.array([_PROBE_TEXT])
            if not np.array_equal(
                _CachedWordEncoder(tokenizer)(probe)[0], _encode(tokenizer, probe)[0]
            ):
                raise ValueError(
                    f"{path} keeps white space, so it cannot encode word by word"
                )
        return vocabulary

    def encoder(self) -> Callable[[pa.Array], Encoded]:
        """Return a per-task function that encodes full texts without adding special tokens."""
        tokenizer = self._tokenizer()
        return (
            _CachedWordEncoder(tokenizer)
            if self.by_word
            else lambda texts: _encode(tokenizer, texts)
        )

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_TYPE), counts_to_offsets(
        list(map(len, ids))
    )


class _CachedWordEncoder:
    """Encodes texts using a cache of token ids per word.

    When the cache is full, it evicts the least frequently used words down to half its capacity.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encode_word = _word_encoder(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> Encoded:
        if len(self._words) > _REMEMBERED_WORDS:
            most_used = np.argsort(self._uses, kind="stable")[-_REMEMBERED_WORDS // 2 :]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        words = TokenizedTexts.split(texts, WHITESPACE_TABLE)
        cache_indices = self._entries(words.vocabulary.cast(pa.string()))
        encoded = self._ids.take(cache_indices).take(words.ids)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            words.offsets
        ].astype(int)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses first."""
        # index_in builds its lookup table from the second argument, so pass the smaller one there.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        encoded = map(self._encode_word, new_words.to_numpy(zero_copy_only=False))
        self._ids = pa.concat_arrays([self._ids, pa.array(encoded, self._ids.type)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        return cache_indices


def _word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Return a single-word encoder that is three times faster than the tokenizer on plain words.

    The tokenizer spends most of its time on normalization and pre-tokenization. The fast path
    precomputes their output for each Latin letter and passes words made of those letters directly
    to the model. It is disabled if the tokenizer does not map letters independently or does not
    split off trailing punctuation.
    """

    def encode(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return encode
    letters = "".join(
        letter for letter in _LATIN_LETTERS if len(pre_tokenize(letter)) == 1
    )
    char_map = {ord(letter): pre_tokenize(letter)[0] for letter in letters}
    match_plain_word = re.compile(f"([{letters}]+)([{_CLOSING_MARKS}]?)").fullmatch
    punct_ids = {punct: encode(punct) for punct in ("", *_CLOSING_MARKS)}
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if any(map(match_plain_word, added_tokens)) or any(
        pre_tokenize(letters + punct)
        != [letters.translate(char_map), *pre_tokenize(punct)]
        for punct in punct_ids
    ):
        return encode
    tokenize = tokenizer.model.tokenize

    def encode_fast(word: str) -> list[int]:
        if match := match_plain_word(word):
            return [
                token.id for token in tokenize(match[1].translate(char_map))
            ] + punct_ids[match[2]]
        return encode(word)

    return encode_fast
