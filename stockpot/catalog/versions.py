"""Recipe versioning. Every delivery is stored as a document, so one id can have very many."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.names import name_set
from stockpot.operators.ordered import find_consecutive_runs
from stockpot.operators.rows import add_column_once, latest
from stockpot.schemas import TEXT_FIELDS
from stockpot.scratch import materialize

# Sort key for a recipe's documents, oldest first.
VERSION_ORDER_COLUMNS = ("indexed_at", "doc_key")


def current_recipes(documents: DataFrame, *columns: str) -> DataFrame:
    """Return the latest document per id, with ``VERSION_ORDER_COLUMNS`` and ``columns``."""
    return latest(
        documents.select("id", *VERSION_ORDER_COLUMNS, *columns),
        ["id"],
        VERSION_ORDER_COLUMNS,
    )


def recipe_names(documents: DataFrame) -> DataFrame:
    """Return the ``id`` and distinct ingredient ``names`` of each current recipe."""
    recipes = current_recipes(documents, "ingredients")
    return add_column_once(recipes, "names", name_set("ingredients")).select(
        "id", "names"
    )


def compact(documents: DataFrame) -> DataFrame:
    """Return the latest document per id, with counts of ``copies`` and distinct ``contents``."""
    dedup_keys = ["id", *TEXT_FIELDS]
    deduped_df = latest(
        documents.select(*dedup_keys, *VERSION_ORDER_COLUMNS),
        dedup_keys,
        VERSION_ORDER_COLUMNS,
        repeats=count("*"),
    )
    compacted_df = latest(
        deduped_df,
        ["id"],
        VERSION_ORDER_COLUMNS,
        copies=F.sum("repeats"),
        contents=count("*"),
    )
    return compacted_df.select(
        "id", "doc_key", *TEXT_FIELDS, "indexed_at", "copies", "contents"
    )


def version_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per recipe version and its validity interval.

    A version is a run of consecutive documents with the same id and content. Reverting to earlier
    content starts a new version.
    """
    content_hashes = struct(
        fingerprint("ingredients").alias("ingredients"),
        fingerprint("title", "instructions").alias("prose"),
    )
    hashed_df = materialize(
        documents.select("id", *VERSION_ORDER_COLUMNS, content_hashes.alias("content"))
    )
    ingredients_changed = col("content.ingredients") != col(
        "previous.content.ingredients"
    )
    return find_consecutive_runs(
        hashed_df, ["id"], VERSION_ORDER_COLUMNS, "content"
    ).select(
        "id",
        col("run").alias("version"),
        "doc_key",
        col("indexed_at").alias("valid_from"),
        col("next.indexed_at").alias("valid_to"),
        col("length").alias("copies"),
        coalesce(ingredients_changed, lit(False)).alias("ingredients_changed"),
    )
