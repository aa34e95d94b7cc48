"""Track dialogs over an ordered chat stream, with one state row per user.

Each micro-batch is appended to its users' open dialogs and sessionized like a stored log. This
distributes a skewed user's events across many tasks, which Spark's keyed state cannot do.

Messages may arrive in any order within a micro-batch, but a user's messages must be ordered across
micro-batches, as in a topic keyed by user. A message no newer than the user's last is dropped as a
duplicate. For sources without this ordering guarantee, use :mod:`stockpot.streaming.late_dialogs`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.chat.dialogs import (
    dialog_events,
    sessionize_events,
    requests_from_dialogs,
    with_timeouts,
)
from stockpot.chat.rules import ANSWER, QUESTIONS, START
from stockpot.functions.periods import seconds_between
from stockpot.scratch import materialize
from stockpot.sources.batch_tables import UpsertTable
from stockpot.streaming.sinks import for_each_batch


def dialog_state_table(spark: SparkSession, checkpoint: str) -> UpsertTable:
    """Return the per-user state table: ``last`` message and open ``answers`` (null if idle)."""
    schema = "user_id bigint, last struct<ts: timestamp, event_id: bigint>, answers array<string>"
    return UpsertTable(spark, f"{checkpoint}/dialogs", schema, key=("user_id",))


def follow_dialogs(
    chat: DataFrame,
    checkpoint: str,
    on_requests: Callable[[DataFrame, int], None],
    timeout_seconds: int | None = None,
) -> StreamingQuery:
    """Call ``on_requests`` with each micro-batch's completed requests and batch ID.

    With ``timeout_seconds``, a dialog is abandoned when its user is inactive for longer than that
    in event time. The user's state is evicted once the stream has advanced by the same amount, so
    no message may lag an earlier micro-batch by more than the timeout.
    """
    state_table = dialog_state_table(chat.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = materialize(
            state_table.read(before=batch_id, matching=batch_df.select("user_id"))
        )
        events_df = _filter_new_moves(batch_df, state_df).unionByName(
            _restore_open_dialogs(state_df)
        )
        if timeout_seconds is None:
            dialogs_df = materialize(sessionize_events(events_df))
            changes_df = _build_user_states(events_df, dialogs_df)
        else:
            full_state_df = state_table.read(before=batch_id)
            events_df = materialize(
                events_df.where(~_is_expired("ts", full_state_df, timeout_seconds))
            )
            dialogs_df = materialize(
                sessionize_events(with_timeouts(events_df, timeout_seconds))
            )
            changes_df = _add_expiry_tombstones(
                _build_user_states(events_df, dialogs_df),
                full_state_df,
                timeout_seconds,
            )
        on_requests(requests_from_dialogs(dialogs_df), batch_id)
        state_table.upsert(changes_df, batch_id)

    return for_each_batch(dialog_events(chat), checkpoint, process_batch)


def _filter_new_moves(events_df: DataFrame, state_df: DataFrame) -> DataFrame:
    is_newer = "last IS NULL OR struct(ts, event_id) > last"
    return (
        events_df.distinct()
        .join(state_df, "user_id", "left")
        .where(is_newer)
        .select(events_df.columns)
    )


def _restore_open_dialogs(state_df: DataFrame) -> DataFrame:
    """Reconstruct the events of each open dialog, ending at its user's last message."""
    exploded_texts = posexplode(array_prepend("answers", lit(None).cast("string")))
    return state_df.select("*", exploded_texts.alias("step", "text")).select(
        "user_id",
        "last.ts",
        (col("last.event_id") - size("answers") + col("step")).alias("event_id"),
        "text",
        when(col("step") == 0, START).otherwise(ANSWER).alias("move"),
    )


def _build_user_states(events_df: DataFrame, dialogs_df: DataFrame) -> DataFrame:
    answers = array_compact(array(*QUESTIONS)).alias("answers")
    latest_events_df = events_df.groupBy("user_id").agg(
        F.max(struct("ts", "event_id")).alias("last")
    )
    open_dialogs_df = dialogs_df.where("outcome = 'open'").select("user_id", answers)
    return latest_events_df.join(open_dialogs_df, "user_id", "left")


def _is_expired(
    event_time_col: str, state_df: DataFrame, timeout_seconds: int
) -> Column:
    """Check if ``event_time_col`` lags the latest event in ``state_df`` by over the timeout."""
    latest_ts = state_df.agg(F.max("last.ts")).scalar()
    return zeroifnull(seconds_between(event_time_col, latest_ts)) > timeout_seconds


def _add_expiry_tombstones(
    changes_df: DataFrame, state_df: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Add a tombstone to ``changes_df`` for each user inactive for longer than the timeout."""
    changes_df = materialize(changes_df)
    is_expired = _is_expired("last.ts", changes_df, timeout_seconds)
    inactive_df = state_df.where(is_expired).join(changes_df, "user_id", "left_anti")
    return changes_df.unionByName(inactive_df).withColumn("deleted", is_expired)
