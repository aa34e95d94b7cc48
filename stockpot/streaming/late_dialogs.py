"""Run the bot over a chat stream that may contain duplicate or arbitrarily late messages.

The job stores every distinct message and the few steps of each dialog. A micro-batch rewinds each
of its users to the timestamp of their earliest new message, restores the dialog that was open then,
and reprocesses the messages from that point. The cost therefore scales with actual lateness rather
than with the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.chat.dialogs import dialog_events, sessionize_events
from stockpot.chat.replies import REPLY, reply_to_requests
from stockpot.chat.rules import ANSWER, LAST_STAGE, QUESTIONS
from stockpot.schemas import REQUEST_SCHEMA
from stockpot.scratch import materialize, materialize_table
from stockpot.search.index import Searchable
from stockpot.sources.batch_tables import AppendTable, UpsertTable
from stockpot.streaming.sinks import for_each_batch

_MOVE_SCHEMA = "user_id bigint, ts timestamp, event_id bigint, text string, move int"
_DIALOG_SCHEMA = (
    "start_event_id bigint, user_id bigint, ended_at timestamp, "
    "steps array<struct<ts: timestamp, event_id: bigint, text: string, move: int>>"
)


def request_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of requests completed by the messages received so far."""
    return UpsertTable(spark, path, REQUEST_SCHEMA, key=("request_id",))


def reply_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of replies, with one row per request that has not been retracted."""
    return UpsertTable(spark, path, REPLY, key=("request_id",))


def track_requests(
    chat: DataFrame, checkpoint: str, on_changes: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Call ``on_changes`` with each micro-batch's changed requests and batch ID.

    Each request is new, updated, or marked ``deleted`` because a late message invalidated it.
    """
    spark = chat.sparkSession
    history_table = AppendTable(spark, f"{checkpoint}/messages", _MOVE_SCHEMA)
    dialog_table = UpsertTable(
        spark, f"{checkpoint}/dialog-steps", _DIALOG_SCHEMA, key=("start_event_id",)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_ts = timestamp_micros(
            lit(batch_df.agg(F.min(unix_micros("ts"))).first()[0])
        )
        recent_df = history_table.read(before=batch_id).where(col("ts") >= min_ts)
        history_table.append(
            batch_df.distinct().join(recent_df, "event_id", "left_anti"), batch_id
        )
        new_events_df = history_table.read_batches([batch_id])
        cutoffs_df = materialize_table(
            new_events_df.groupBy("user_id").agg(F.min("ts").alias("since"))
        )

        ended_at = col("ended_at")
        candidates_df = dialog_table.read(before=batch_id).where(
            ended_at.isNull() | (ended_at >= min_ts)
        )
        previous_df = materialize(
            candidates_df.join(cutoffs_df, "user_id").where(
                "nvl(ended_at >= since, true)"
            )
        )
        restored_df = previous_df.select("user_id", "since", inline("steps")).where(
            "ts < since"
        )
        replayed_df = recent_df.join(cutoffs_df, "user_id").where("ts >= since")
        sessionized_df = sessionize_events(
            restored_df.unionByName(replayed_df)
            .drop("since")
            .unionByName(new_events_df)
        )
        current_df = materialize(sessionized_df.select(candidates_df.columns))

        on_changes(
            _changes(
                _extract_requests(previous_df),
                _extract_requests(current_df),
                "request_id",
            ),
            batch_id,
        )
        dialog_table.upsert(
            _changes(previous_df, current_df, "start_event_id"), batch_id
        )

    return for_each_batch(dialog_events(chat), checkpoint, process_batch)


def reply_continuously(
    chat: DataFrame,
    documents: Callable[[], DataFrame],
    index: Searchable,
    table: UpsertTable,
    checkpoint: str,
) -> StreamingQuery:
    """Maintain one reply per request in ``table``, recomputing it only if the request changes.

    ``documents`` is called for each micro-batch, so new replies use the current catalog.
    """

    def upsert_replies(changes_df: DataFrame, batch_id: int) -> None:
        changes_df = materialize(changes_df)
        replies_df = reply_to_requests(
            changes_df.where("NOT deleted"), documents(), index
        )
        tombstones_df = changes_df.where("deleted").select("request_id", "deleted")
        table.upsert(
            replies_df.unionByName(tombstones_df, allowMissingColumns=True), batch_id
        )

    return track_requests(chat, checkpoint, upsert_replies)


def _extract_requests(dialogs_df: DataFrame) -> DataFrame:
    steps = col("steps")
    final_step = get("steps", LAST_STAGE)
    answers = (
        steps[n]["text"].alias(question)
        for n, question in enumerate(QUESTIONS, start=1)
    )
    return dialogs_df.where(final_step.move == ANSWER).select(
        final_step.event_id.alias("request_id"),
        "user_id",
        final_step.ts.alias("requested_at"),
        *answers,
    )


def _changes(old_df: DataFrame, new_df: DataFrame, key_col: str) -> DataFrame:
    """Return the inserted and updated rows of ``new_df``, plus tombstones for removed keys."""
    before_df, after_df = (
        df.select(key_col, struct(*new_df.columns).alias(name))
        for name, df in (("was", old_df), ("now", new_df))
    )
    changed_df = before_df.join(after_df, key_col, "full").where("NOT was <=> now")
    return changed_df.selectExpr(
        "inline(array(nvl(now, was)))", "now IS NULL AS deleted"
    )
