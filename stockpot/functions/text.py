"""Text normalization and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
)

# Unicode whitespace plus U+001C to U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"

# Possessive quantifiers prevent a stack overflow in the regex engine on very long tokens.
_TOKEN = rf"{_WORD_CHARACTER}++(?:['’.]{_WORD_CHARACTER}++)*+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Plain ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text for exact matching of names and answers."""
    return lower(strip(text))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order. Null input yields an empty array.

    A single apostrophe or period inside a token is kept (``baker's``, ``1.5``). There is no
    stemming or stop-word removal, so ``egg`` and ``eggs`` are different tokens.
    """
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_TOKEN), 0)


def has_token(text: Column | str) -> Column:
    """Check whether :func:`tokens` would return at least one token."""
    return coalesce(text, lit("")).rlike(_WORD_CHARACTER)


def shares_token(text: Column | str, other: Column | str) -> Column:
    """Check whether two texts share a token, which is enough to match a search clause."""
    return arrays_overlap(tokens(text), tokens(other))


def field_text(field: str) -> Column:
    """Return a recipe text field as a string, concatenating ingredients into one bag of words."""
    return array_join(field, " ") if field == "ingredients" else col(field)
