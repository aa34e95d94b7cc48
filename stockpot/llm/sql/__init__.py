"""Reference DuckDB SQL for the exact corpus queries. It is not meant to scale."""

from __future__ import annotations

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for query ``name``, which expects views named after the input tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
