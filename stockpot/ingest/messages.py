"""Decode, parse and validate recipe messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnull,
    length,
    lit,
    make_valid_utf8,
    when,
)

from stockpot.operators.rows import add_column_once
from stockpot.schemas import RECIPE_SCHEMA, RECIPE_FIELDS, TEXT_FIELDS
from stockpot.sources.topic import doc_key

# The corrupt record column, ``fault``, is set for both malformed JSON and type mismatches.
_OPTIONS = {"columnNameOfCorruptRecord": "fault", "allowNonNumericNumbers": "false"}
_UNTYPED_RECIPE = ", ".join(f"{name} string" for name in RECIPE_FIELDS)


def message_text() -> Column:
    """Decode the message value as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(col("msg_value").cast("string"))


def with_recipe(df: DataFrame, text: Column) -> DataFrame:
    """Add the four recipe fields parsed from JSON ``text``. ``id`` is null for invalid input.

    Valid input starts with a complete object whose ``id`` is a 32-bit integer. Unknown keys are
    dropped, and a type mismatch in one field does not affect the others.
    """
    parsed = from_json(text, f"{RECIPE_SCHEMA}, fault string", _OPTIONS)
    is_well_formed = isnull("recipe.fault") | _untyped_object(text).isNotNull()
    return add_column_once(df, "recipe", parsed).select(
        *df.columns,
        when(is_well_formed, col("recipe.id")).alias("id"),
        *(f"recipe.{name}" for name in TEXT_FIELDS),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``doc_key`` and the recipe fields to a batch or streaming DataFrame of messages."""
    return with_recipe(messages.withColumn("doc_key", doc_key()), message_text())


def valid_messages(messages: DataFrame) -> DataFrame:
    """Return parsed messages with a non-null ``id``. Ingest performs no other validation."""
    return parse_messages(messages).where(col("id").isNotNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages dropped by :func:`valid_messages`, with ``doc_key`` and ``reason`` added."""
    untyped = _untyped_object(message_text())
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "no_value")
        .when(untyped.isNull(), "not_object")
        .when(untyped["id"].isNull(), "no_id")
        .otherwise("bad_id")
    )
    rejected = parse_messages(messages).where(col("id").isNull())
    return rejected.select("doc_key", *messages.columns, reason.alias("reason"))


def _untyped_object(text: Column) -> Column:
    """Parse all recipe fields as strings. Return null if ``text`` is not a well-formed object."""
    parsed = from_json(text, f"{_UNTYPED_RECIPE}, fault string", _OPTIONS)
    return when(parsed["fault"].isNull(), parsed)
