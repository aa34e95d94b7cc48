"""Sessionize the chat stream.

Sessions are stored in a table rather than in Spark's session window state, so an open session can
be queried and a late message can extend it or merge it with the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.functions.answers import message_kind
from stockpot.functions.periods import period_number, seconds_between
from stockpot.sources.batch_tables import UpsertTable
from stockpot.streaming.sinks import for_each_batch
from stockpot.streaming.watermarks import deduplicate_stream


def create_session_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of sessions with their message and start command counts."""
    schema = (
        "user_id bigint, session_start timestamp, session_end timestamp, "
        "messages bigint, starts bigint"
    )
    return UpsertTable(spark, path, schema, key=("user_id", "session_start"))


def track_sessions(
    chat: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    lateness: str | None = None,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Maintain sessions in ``table``. Inactivity longer than ``gap_seconds`` ends a session."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Messages in one time bucket of ``gap_seconds`` always share a session. Pre-aggregating
        # them leaves at most one interval per bucket, even for heavily skewed users.
        intervals_df = batch_df.groupBy(
            "user_id", period_number("ts", gap_seconds).alias("period")
        ).agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("messages"),
            count_if("is_start").alias("starts"),
        )
        existing_df = table.read(before=batch_id, matching=batch_df.select("user_id"))
        table.upsert(
            _compute_session_changes(
                intervals_df.drop("period"), existing_df, gap_seconds
            ),
            batch_id,
        )

    events_df = chat.where(isnotnull("user_id")).select(
        "event_id", "user_id", "ts", (message_kind("text") == "start").alias("is_start")
    )
    return for_each_batch(
        deduplicate_stream(events_df, ["event_id"], "ts", lateness),
        checkpoint,
        upsert_batch,
    )


def _compute_session_changes(
    intervals_df: DataFrame, existing_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return sessions created or updated by ``intervals_df``, plus tombstones for replaced ones."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        intervals_df.withColumn("is_new", lit(True))
        .unionByName(existing_df.withColumn("is_new", lit(False)))
        .withColumn(
            "after_pause", seconds_between(previous_end, "session_start") > gap_seconds
        )
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("first_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
            F.sum("starts").alias("starts"),
            F.max("is_new").alias("changed"),
            collect_list(when(~col("is_new"), col("session_start"))).alias(
                "old_starts"
            ),
        )
    )
    return (
        merged_df.where("changed")
        .withColumn(
            "session_start", explode(array_union(array("first_start"), "old_starts"))
        )
        .withColumn("deleted", col("session_start") != col("first_start"))
        .select(*existing_df.columns, "deleted")
    )
