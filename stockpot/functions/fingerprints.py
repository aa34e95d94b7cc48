"""Compact hash keys for joining and grouping on large values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, sha2, struct, to_json, unhex


def fingerprint(*values: Column | str) -> Column:
    """Compute a 32-byte SHA-256 digest of ``values``. Null and empty values hash differently."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    aliased_columns = (
        column.alias(str(position)) for position, column in enumerate(columns)
    )
    return unhex(sha2(to_json(struct(*aliased_columns)), 256))
