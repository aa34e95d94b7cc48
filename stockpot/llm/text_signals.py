"""Counts that tell prose from junk, in built-in functions only and without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 3

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_signals(text: Column) -> Column:
    """A struct of ``SIGNALS``, all 0 for a null or empty text.

    Words are separated by ASCII white space, and ``word_chars`` counts their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_dup_lines`` the lines that have a word
    and equal an earlier line. ``n_repeat_words`` are the words inside any three-word window that
    the text has more than once.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def signals(words: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            symbol_count(text),
            _let(lines, lambda lines: size(lines) - size(array_distinct(lines))),
            when(size(words) > _WINDOW_WORDS, _repeated_word_count(words)).otherwise(0),
        )
        return struct(
            *(n.cast("bigint").alias(name) for n, name in zip(counts, SIGNALS))
        )

    return _let(regexp_extract_all(text, lit(_WORD), 0), signals)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD))


def symbol_count(text: Column) -> Column:
    return regexp_count(text, lit(_SYMBOL))


def _repeated_word_count(words: Column) -> Column:
    """Sort the windows so that equal ones are neighbours, and count the places that those cover."""
    count = size(words) - (_WINDOW_WORDS - 1)
    names = [f"word{shift}" for shift in range(_WINDOW_WORDS)]
    shifted = (
        F.slice(words, shift + 1, count).alias(name) for shift, name in enumerate(names)
    )
    windows = sort_array(arrays_zip(*shifted, sequence(lit(1), count).alias("place")))

    def places_if_equal(a: Column, b: Column) -> Column:
        equal = lit(True)
        for name in reversed(names):
            equal &= a[name] == b[name]
        places = (
            window.place + shift for window in (a, b) for shift in range(_WINDOW_WORDS)
        )
        return when(equal, array(*places))

    def covered(windows: Column) -> Column:
        places = zip_with(windows, F.slice(windows, 2, count), places_if_equal)
        return size(array_distinct(flatten(array_compact(places))))

    return _let(windows, covered)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``use`` refers to it."""
    return transform(array(value), use)[0]
