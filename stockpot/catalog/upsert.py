"""Maintain a table with one row per recipe id by upserting messages into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from stockpot.catalog.versions import current_recipes
from stockpot.ingest.messages import valid_messages
from stockpot.operators.rows import latest
from stockpot.schemas import RECIPE_SCHEMA, TEXT_FIELDS
from stockpot.sources.batch_tables import UpsertTable

# Sort key for a recipe's messages, oldest first.
MESSAGE_ORDER_COLUMNS = ("as_of", "msg_partition", "msg_offset")

RECIPE_COLUMNS = ("id", "doc_key", *TEXT_FIELDS, "as_of")


def recipe_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table at ``path``. ``action`` marks each row as kept, inserted or updated."""
    schema = f"{RECIPE_SCHEMA}, doc_key string, as_of timestamp, action string"
    return UpsertTable(spark, path, schema, key=("id",))


def load_documents(table: UpsertTable, documents: DataFrame) -> None:
    """Initialize an empty table with the latest document for each id."""
    recipes = current_recipes(documents, *TEXT_FIELDS).withColumnRenamed(
        "indexed_at", "as_of"
    )
    table.upsert(recipes.withColumn("action", lit("kept")), batch=0)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per id, with the earliest timestamp as ``first_seen``."""
    recipes = valid_messages(messages).withColumnRenamed("msg_ts", "as_of")
    versions = recipes.select(*RECIPE_COLUMNS, "msg_partition", "msg_offset")
    return latest(versions, ["id"], MESSAGE_ORDER_COLUMNS, first_seen=F.min("as_of"))


def merge_messages(table: UpsertTable, messages: DataFrame) -> None:
    """Upsert messages: insert new ids and replace whole rows if the message is strictly newer.

    This makes the merge idempotent.
    """
    existing_df = table.read().select("id", col("as_of").alias("stored_as_of"))
    is_new = isnull("stored_as_of")
    changes = (
        latest_messages(messages)
        .join(existing_df, "id", "left")
        .where(is_new | (col("as_of") > col("stored_as_of")))
        .select(
            *RECIPE_COLUMNS,
            when(is_new, "inserted").otherwise("updated").alias("action"),
        )
    )
    table.upsert(changes, table.next_batch())
