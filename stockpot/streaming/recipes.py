"""Streaming jobs that maintain the latest recipes, the inverted index and hourly message volume.

``lateness`` is a watermark delay such as ``"14 days"``: how far a message may lag newer ones.
It bounds Spark's state. With ``None``, no message is dropped as late and state is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.catalog.upsert import MESSAGE_ORDER_COLUMNS, latest_messages
from stockpot.ingest.messages import parse_messages, valid_messages
from stockpot.operators.rows import latest
from stockpot.schemas import MESSAGE_KEY, RECIPE_SCHEMA
from stockpot.scratch import materialize
from stockpot.search.postings import PostingsStore
from stockpot.sources.batch_tables import UpsertTable
from stockpot.streaming.sinks import for_each_batch
from stockpot.streaming.watermarks import deduplicate_stream


def latest_recipe_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each recipe's latest message and earliest timestamp (``first_seen``)."""
    schema = (
        f"{RECIPE_SCHEMA}, doc_key string, as_of timestamp, first_seen timestamp, "
        "msg_partition int, msg_offset bigint"
    )
    return UpsertTable(spark, path, schema, key=("id",))


def keep_newest_recipes(
    messages: DataFrame, table: UpsertTable, checkpoint: str
) -> StreamingQuery:
    """Upsert each micro-batch into ``table``. Duplicates and arrival order have no effect."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(latest_messages(batch_df))
        existing_df = table.read(before=batch_id, matching=incoming_df.select("id"))
        combined_df = incoming_df.unionByName(existing_df).withColumnRenamed(
            "first_seen", "seen"
        )
        merged_df = latest(
            combined_df, ["id"], MESSAGE_ORDER_COLUMNS, first_seen=F.min("seen")
        )
        table.upsert(merged_df.drop("seen"), batch_id)

    return for_each_batch(messages, checkpoint, upsert_batch)


def keep_index_current(
    messages: DataFrame,
    index: PostingsStore,
    checkpoint: str,
    lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages and add each valid one to ``index`` as a separate document."""

    def index_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.add(valid_messages(batch_df), batch_id)

    deduplicated_df = deduplicate_stream(messages, MESSAGE_KEY, "msg_ts", lateness)
    return for_each_batch(deduplicated_df, checkpoint, index_batch)


def hourly_rate_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of metrics per UTC hour. ``alert`` flags a rejection rate above 50%."""
    schema = (
        "window_start timestamp, messages bigint, rejected bigint, value_bytes bigint, "
        "alert boolean"
    )
    return UpsertTable(spark, path, schema, key=("window_start",))


def watch_hourly_rates(
    messages: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    lateness: str | None = None,
) -> StreamingQuery:
    """Aggregate distinct messages by event-time hour and upsert the metrics into ``table``."""
    message_stats_df = parse_messages(messages).select(
        *MESSAGE_KEY,
        "msg_ts",
        isnull("id").alias("rejected"),
        length("msg_value").alias("size"),
    )
    hourly_df = (
        deduplicate_stream(message_stats_df, MESSAGE_KEY, "msg_ts", lateness)
        .groupBy(window("msg_ts", "1 hour"))
        .agg(
            count("*").alias("messages"),
            count_if("rejected").alias("rejected"),
            zeroifnull(F.sum("size")).alias("value_bytes"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("alert", 2 * col("rejected") > col("messages"))
        .drop("window")
    )
    return for_each_batch(hourly_df, checkpoint, table.upsert, output_mode="update")
