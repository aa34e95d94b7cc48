"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockpot.plans import (
    audit,
    catalog,
    chat,
    ingest,
    ingredients,
    models,
    pantry,
    search,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            catalog,
            audit,
            search,
            pantry,
            chat,
            ingredients,
            models,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
