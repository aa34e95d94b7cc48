"""Taking JSON of unknown shape apart while every piece stays JSON text.

Asked for a string, ``from_json`` returns other values as their JSON text, so ``5`` and ``"5"``
come out alike. These helpers tell them apart by also parsing a copy with a space behind every
quotation mark: there, and only there, does a value that was a string start with a space.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    from_json,
    lit,
    map_entries,
    md5,
    regexp,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Every number that a double may alter has an exponent or many digits.
_LONG_NUMBER = "[0-9](?:[eE]|[0-9.]{15})"

# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def is_one_object(text: Column | str) -> Column:
    """Whether ``text`` is exactly one JSON object.

    ``from_json`` ignores whatever follows the first value. Inside a list, with a closing marker
    behind it, leftover text is a syntax error. The marker holds the text's hash, so the text cannot
    bring along one of its own.
    """
    marker = xxhash64(text).cast("string")
    listed = concat(lit("["), text, lit(',{"end":"'), marker, lit('"}]'))
    objects = from_json(listed, "array<struct<end: string>>", _STRICT)
    ends = transform(
        objects, lambda one: when(one.isNotNull(), one["end"].eqNullSafe(marker))
    )
    return ends.eqNullSafe(lit([False, True]))


def get_json_array(text: Column | str, key: str) -> Column:
    """The elements of the list under an object's ``key``, each as JSON text; else null."""

    def elements(source: Column | str, as_json: Callable) -> Column:
        values = from_json(source, f"`{key}` array<string>", _STRICT)[key]
        marked = from_json(_mark_strings(source), f"` {key}` array<string>", _STRICT)[
            f" {key}"
        ]
        return zip_with(values, marked, as_json)

    return _with_exact_numbers(text, elements)


def members(text: Column | str) -> Column:
    """An object's top-level ``(key, value)`` pairs, values as JSON text; null for non-objects.

    Of a repeated key the last one counts.
    """

    def entries(source: Column | str) -> Column:
        return map_entries(from_json(source, "map<string, string>", _STRICT))

    def all_pairs(source: Column | str, as_json: Callable) -> Column:
        def member(entry: Column, marked: Column) -> Column:
            value = as_json(entry["value"], marked["value"])
            return struct(entry["key"].alias("key"), value.alias("value"))

        return zip_with(entries(source), entries(_mark_strings(source)), member)

    def last_of_each_key(pairs: Column) -> Column:
        def is_last(pair: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(pairs["key"], index + 2, size(pairs)), pair["key"]
            )

        return F.filter(pairs, is_last)

    return transform(array(_with_exact_numbers(text, all_pairs)), last_of_each_key)[0]


def get_json_string(text: Column | str, key: str) -> Column:
    """The value under an object's ``key`` if it is a string, else null."""
    marked = from_json(_mark_strings(text), f"` {key}` string", _STRICT)[f" {key}"]
    return when(
        marked.startswith(" "), from_json(text, f"`{key}` string", _STRICT)[key]
    )


def get_json_int(text: Column | str, key: str) -> Column:
    """The value under an object's ``key`` if it is a 32-bit integer literal, else null."""
    return from_json(text, f"`{key}` int", _STRICT)[key]


def json_type(text: Column) -> Column:
    """The JSON type of a value returned by :func:`list_under` or :func:`members`."""
    first = substring(text, 1, 1)
    return (
        when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first == "n", "null")
        .when(first.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _with_exact_numbers(text: Column | str, take_apart: Callable) -> Column:
    """Apply ``take_apart`` to the text and a function that turns its pieces back into JSON.

    The parser passes fractions through doubles. If that could alter one, all numbers get past it as
    strings that start with the text's digest, which none of its real strings can.
    """
    opening = concat(lit('"'), md5(text))
    quoted = regexp_replace(text, _NEXT_NUMBER, concat(lit("$1"), opening, lit('$2"')))

    def unquoted(value: Column, marked: Column) -> Column:
        return regexp_replace(
            _as_json(value, marked), concat(opening, lit('([^"]*)"')), "$1"
        )

    at_risk = regexp(text, lit(_LONG_NUMBER))
    return when(at_risk, take_apart(quoted, unquoted)).otherwise(
        take_apart(text, _as_json)
    )


def _mark_strings(text: Column | str) -> Column:
    return replace(text, lit('"'), lit('" '))


def _as_json(value: Column, marked: Column) -> Column:
    quoted = btrim(to_json(array(value)), lit("[]"))
    return (
        when(value.isNull(), "null")
        .when(marked.startswith(" "), quoted)
        .otherwise(value)
    )
