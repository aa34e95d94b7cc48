"""Normalization and set operations for ingredient and grocery names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    coalesce,
    size,
    sort_array,
    split,
    transform,
)

from stockpot.functions.text import fold, strip


def grocery_items(groceries: Column | str) -> Column:
    """Split comma-separated groceries and trim each item, keeping empty items and duplicates."""
    return transform(split(groceries, ","), strip)


def normalize(items: Column | str) -> Column:
    """Trim, lowercase, deduplicate and sort the elements of an array.

    Null elements are dropped and a null array becomes empty. Empty strings are kept.
    """
    non_null_items = array_compact(coalesce(items, array()))
    return sort_array(array_distinct(transform(non_null_items, fold)))


def name_set(items: Column | str) -> Column:
    """Apply :func:`normalize` and drop the empty string, which is not a valid name."""
    return array_remove(normalize(items), "")


def grocery_names(groceries: Column | str) -> Column:
    """Parse comma-separated groceries into a :func:`name_set`."""
    return name_set(split(groceries, ","))


def matched_count(available: Column | str, required: Column | str) -> Column:
    """Count the distinct names in ``required`` that are also in ``available``."""
    return size(array_intersect(required, available)).cast("bigint")


def missing_names(available: Column | str, required: Column | str) -> Column:
    """Return the sorted, distinct names in ``required`` that are not in ``available``."""
    return sort_array(array_except(required, available))
