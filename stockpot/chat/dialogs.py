"""Sessionize a chat log into dialogs and search requests.

A message's meaning depends on all earlier messages from the same user, and one automated user can
account for much of the log. To avoid skew, the log is split into evenly sized slices regardless
of user boundaries. A first pass computes the end state of each slice's last user for every
possible initial stage. Chaining these results on the driver gives each slice its actual start
state, and a second pass labels the messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from stockpot.chat.rules import (
    ANSWER,
    CANCEL,
    IDLE,
    LAST_STAGE,
    OTHER,
    QUESTIONS,
    START,
    DialogStateMachine,
)
from stockpot.functions.answers import command_name, message_kind
from stockpot.functions.periods import period_number, seconds_between
from stockpot.operators.ordered import SLICE_COLUMN, OrderedGroups

_STATE_MACHINE_COLUMNS = ("user_id", "event_id", "move")

# Maps each output column to its response time percentile.
_DELAY_PERCENTILES = {"median_seconds": 50, "p90_seconds": 90}


def classify_messages(chat: DataFrame) -> DataFrame:
    """Return the ``kind`` of each distinct message and its ``command`` name, if any."""
    kind = message_kind("text").alias("kind")
    command = command_name("text").alias("command")
    return chat.select("event_id", kind, command).distinct()


def dialog_events(chat: DataFrame) -> DataFrame:
    """Return messages with a non-null ``user_id``, with their dialog event type in ``move``."""
    event_types = {"start": START, "cancel": CANCEL, "text": ANSWER}
    lookup = map_from_arrays(lit(list(event_types)), lit(list(event_types.values())))
    event_type = coalesce(try_element_at(lookup, message_kind("text")), lit(OTHER))
    user_messages = chat.where(col("user_id").isNotNull())
    return user_messages.select(
        "user_id", "ts", "event_id", "text", event_type.alias("move")
    )


def with_timeouts(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Insert a cancel event in each gap between a user's events that exceeds ``timeout_seconds``.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last
    timestamps are compared.
    """
    resumed_at = lead("first").over(Window.partitionBy("user_id").orderBy("first"))
    gap_seconds = seconds_between("last", resumed_at)
    timeouts = (
        events.groupBy("user_id", period_number("ts", timeout_seconds))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .withColumn("pause", gap_seconds)
        .where(col("pause") > timeout_seconds)
        .selectExpr("user_id", "last + INTERVAL 1 MICROSECOND AS ts", "0L AS event_id")
    )
    return events.unionByName(
        timeouts.withColumn("move", lit(CANCEL)), allowMissingColumns=True
    )


def build_dialogs(chat: DataFrame) -> DataFrame:
    """Return one row per started dialog with its answers, answer times, outcome and end time."""
    return sessionize_events(dialog_events(chat).distinct())


def sessionize_events(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated :func:`dialog_events` into dialogs, as in :func:`build_dialogs`.

    ``steps`` holds the events (at most five) that started, answered or cancelled each dialog.
    """
    stage, event_type = col("stage"), col("move")
    is_ignored = (stage != IDLE) & event_type.isin(OTHER, START)
    step = when(~is_ignored, struct("ts", "event_id", "text", "move"))

    def get_answer_field(number: int, column: str) -> Column:
        return F.max(when((event_type == ANSWER) & (stage == number), col(column)))

    questions = list(enumerate(QUESTIONS, start=1))
    dialogs = (
        _label_messages(events)
        .where((stage != IDLE) | (event_type == START))
        .groupBy("start_event_id", "user_id")
        .agg(
            F.min("ts").alias("started_at"),
            count_if(event_type == ANSWER).alias("answers"),
            count_if(is_ignored).alias("ignored"),
            sort_array(collect_list(step)).alias("steps"),
            F.max(when(event_type == CANCEL, col("ts"))).alias("cancelled_at"),
            array(*(get_answer_field(number, "ts") for number, _ in questions)).alias(
                "answered_at"
            ),
            get_answer_field(LAST_STAGE, "event_id").alias("request_id"),
            get_answer_field(LAST_STAGE, "ts").alias("requested_at"),
            *(
                get_answer_field(number, "text").alias(question)
                for number, question in questions
            ),
        )
    )
    outcome = (
        when(isnotnull("request_id"), "completed")
        .when(isnotnull("cancelled_at"), "cancelled")
        .otherwise("open")
    )
    ended_at = coalesce("requested_at", "cancelled_at")
    return dialogs.withColumns({"outcome": outcome, "ended_at": ended_at})


def completed_requests(chat: DataFrame) -> DataFrame:
    """Return one search request per completed dialog, using its last answer's id and timestamp."""
    return requests_from_dialogs(build_dialogs(chat))


def requests_from_dialogs(dialogs: DataFrame) -> DataFrame:
    """Extract :func:`completed_requests` from already sessionized dialogs."""
    completed_df = dialogs.where(isnotnull("request_id"))
    return completed_df.select("request_id", "user_id", "requested_at", *QUESTIONS)


def funnel(chat: DataFrame) -> DataFrame:
    """Return funnel counts and response time percentiles for each question.

    The percentiles are exact, computed from cumulative counts over the distinct response times.
    """
    asked_at = F.slice(array_prepend("answered_at", col("started_at")), 1, LAST_STAGE)
    delay = seconds_between("asked_at", get("answered_at", col("question")))
    delay_counts = (
        build_dialogs(chat)
        .select(
            "outcome", "answered_at", posexplode(asked_at).alias("question", "asked_at")
        )
        .where(isnotnull("asked_at"))
        .groupBy("question", delay.alias("delay"))
        .agg(
            count("*").alias("reached"),
            count(delay).alias("answered"),
            count_if(delay.isNull() & (col("outcome") == "cancelled")).alias(
                "cancelled"
            ),
            count_if(delay.isNull() & (col("outcome") == "open")).alias("waiting"),
        )
    )
    groups = OrderedGroups.of(delay_counts, ["question"], ["delay"])
    sum_answered = (F.sum, col("answered"))
    ranked_df = (
        groups.preceding(faster=sum_answered).following(slower=sum_answered).rows
    )
    running_count = zeroifnull("faster") + col("answered")
    total_count = running_count + zeroifnull("slower")
    count_columns = ["reached", "answered", "cancelled", "waiting"]
    summary = ranked_df.groupBy("question").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        *(
            F.min(
                when(100 * running_count >= percent * total_count, col("delay"))
            ).alias(name)
            for name, percent in _DELAY_PERCENTILES.items()
        ),
    )
    steps = chat.sparkSession.tvf.posexplode(lit(list(QUESTIONS))).toDF(
        "question", "step"
    )
    return (
        steps.join(summary, "question", "left")
        .fillna(0, count_columns)
        .drop("question")
    )


def _label_messages(events: DataFrame) -> DataFrame:
    """Add the ``stage`` before each message and the ``start_event_id`` of the latest dialog."""
    sliced_df = OrderedGroups.of(events, ["user_id"], ["ts", "event_id"]).rows
    start_states = _slice_start_states(sliced_df)

    @arrow_udf("stage bigint, start_event_id bigint")
    def label_events(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        state = None
        for slice_ids, *event_columns in batches:
            machine = DialogStateMachine(
                *(column.to_numpy() for column in event_columns)
            )
            state, *labels = machine.follow(state or start_states[slice_ids[0].as_py()])
            yield pa.StructArray.from_arrays(labels, ["stage", "start_event_id"])

    # Labels depend on preceding rows, so mark the UDF nondeterministic to block predicate pushdown.
    labels = label_events.asNondeterministic()(SLICE_COLUMN, *_STATE_MACHINE_COLUMNS)
    return sliced_df.withColumn("labels", labels).select(*events.columns, "labels.*")


def _slice_start_states(sliced_df: DataFrame) -> dict[int, tuple]:
    """Compute each slice's start state. Only five rows per slice are collected to the driver."""

    def compute_end_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end_states = []
        for batch in batches:
            user_ids = batch["user_id"].to_numpy()
            if not end_states:
                slice_id, first_user_id = batch[SLICE_COLUMN][0].as_py(), int(
                    user_ids[0]
                )
                end_states = [
                    (first_user_id, stage, None) for stage in range(LAST_STAGE + 1)
                ]
            last_user_rows = batch.slice(user_ids.searchsorted(user_ids[-1]))
            machine = DialogStateMachine(
                *(last_user_rows[name].to_numpy() for name in _STATE_MACHINE_COLUMNS)
            )
            end_states = [machine.follow(state)[0] for state in end_states]
        if end_states:
            rows = [
                [slice_id, first_user_id, stage, *state]
                for stage, state in enumerate(end_states)
            ]
            yield pa.record_batch({"trial": pa.array(rows, pa.list_(pa.int64()))})

    transitions = sliced_df.select(SLICE_COLUMN, *_STATE_MACHINE_COLUMNS).mapInArrow(
        compute_end_states, "trial array<bigint>"
    )
    end_states = {tuple(row.trial[:3]): row.trial[3:] for row in transitions.collect()}
    start_states = {}
    user_id, stage, dialog_id = None, IDLE, None
    for slice_id, first_user_id in sorted({key[:2] for key in end_states}):
        start_states[slice_id] = (user_id, stage, dialog_id)
        user_id, stage, new_dialog_id = end_states[
            slice_id, first_user_id, stage if user_id == first_user_id else IDLE
        ]
        dialog_id = dialog_id if new_dialog_id is None else new_dialog_id
    return start_states
