"""Tests for batch and streaming dialog processing. All chat messages are synthetic."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, get, lit

from stockpot.chat.dialogs import completed_requests, build_dialogs
from stockpot.chat.rules import IDLE, QUESTIONS, DialogStateMachine, next_stage
from stockpot.chat.usage import active_users
from stockpot.plans import streams
from stockpot.plans import chat as chat_queries
from stockpot.schemas import CHAT_MESSAGE_SCHEMA, DOCUMENT_SCHEMA, REQUEST_SCHEMA
from stockpot.sources.batch_tables import AppendTable
from stockpot.streaming import late_dialogs
from stockpot.streaming.dialogs import dialog_state_table, follow_dialogs
from stockpot.streaming.replay import Replay, run_replay
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    collect_as_dicts,
    to_sorted_rows,
    run_micro_batches,
    run_reference_sql,
)

CONVERSATION_CASES = [
    (
        ["/start", "egg, milk", "lunch", "20", "none"],
        [("egg, milk", "lunch", "20", "none")],
    ),
    (["egg", "lunch", "20", "none"], []),
    (["/start", "egg", "lunch"], []),
    (["/start", "egg", "/cancel", "lunch", "20", "none"], []),
    (
        ["/start", "egg", "/cancel", "/start", "rice", "", "5", "keto"],
        [("rice", "", "5", "keto")],
    ),
    (
        ["/start", "egg", "/start", "/help", None, "tea", "soon", "/"],
        [("egg", "tea", "soon", "/")],
    ),
    (["/start", *"abcdx", "/start", *"efgh"], [tuple("abcd"), tuple("efgh")]),
]
EXPECTED_REQUESTS = [
    (user_id, *request)
    for user_id, (_, requests) in enumerate(CONVERSATION_CASES)
    for request in requests
]


@pytest.fixture(scope="module")
def chat(spark):
    """Return duplicated messages in reverse order, with adjacent pairs sharing a timestamp."""
    rows = [
        (100 * user_id + turn, user_id, make_timestamp(turn // 2), text)
        for user_id, (texts, _) in enumerate(CONVERSATION_CASES)
        for turn, text in enumerate(texts)
    ]
    return create_df(spark, 2 * rows[::-1], CHAT_MESSAGE_SCHEMA)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_vectorised_state_machine_matches_sequential_loop(actions_by_user):
    messages = []
    for user_id, actions in enumerate(actions_by_user):
        expected_stages = accumulate(actions, next_stage, initial=IDLE)
        messages += [
            (user_id, action, stage) for action, stage in zip(actions, expected_stages)
        ]
    user_ids, actions, expected_stages = np.array(messages).T
    _, actual_stages, _ = DialogStateMachine(
        user_ids, np.arange(len(user_ids)), actions
    ).follow((-1, 3, 99))
    assert actual_stages.tolist() == expected_stages.tolist()


def test_conversations_in_batch(chat, many_partitions):
    assert_same_rows(
        completed_requests(chat).select("user_id", *QUESTIONS), EXPECTED_REQUESTS
    )


def test_conversations_across_micro_batches_and_restart(spark, chat, work):
    replay = Replay.by_time(chat, "ts")
    table = AppendTable(spark, work.path("requests"), REQUEST_SCHEMA)
    start_query = partial(
        follow_dialogs, replay.stream(), work.checkpoint, table.append
    )
    run_replay(start_query, replay, restart=True)
    assert_same_rows(table.read().select("user_id", *QUESTIONS), EXPECTED_REQUESTS)


def test_dialog_can_span_multiple_partitions(spark, many_partitions):
    texts = ["/start", "a", *[None] * 30_000, "b", "c", *["/start"] * 70_000, "d", "e"]
    rows = [(turn, 1, make_timestamp(), text) for turn, text in enumerate(texts)]
    chat_df = create_df(spark, rows, CHAT_MESSAGE_SCHEMA)
    result_df = build_dialogs(chat_df).select("start_event_id", "ignored", *QUESTIONS)
    assert_same_rows(result_df, [(0, 100_000, "a", "b", "c", "d")])


def test_deduplicates_messages_across_micro_batches(spark, work):
    messages = [
        (turn, 1, make_timestamp(turn), text)
        for turn, text in enumerate(["/start", *"abcd"])
    ]
    table = AppendTable(spark, work.path("requests"), REQUEST_SCHEMA)
    start_query = partial(
        follow_dialogs, checkpoint=work.checkpoint, on_requests=table.append
    )
    run_micro_batches(
        work, CHAT_MESSAGE_SCHEMA, [messages[:3], messages[1:], messages], start_query
    )
    assert to_sorted_rows(table.read(), *QUESTIONS) == [tuple("abcd")]


def test_late_messages_insert_update_and_retract_requests(spark, work):
    def make_messages(user_id: int, *texts: str) -> list[tuple]:
        return [
            (10 * user_id + turn, user_id, make_timestamp(days=turn), text)
            for turn, text in enumerate(texts)
        ]

    inserted = make_messages(1, "/start", *"abcd")
    shifted = make_messages(2, "/start", *"abcde")
    retracted = make_messages(3, "/start", "/cancel", *"abcd")
    updated = make_messages(4, "/start", "x", "/cancel", "/start", *"abcd")
    late_rows = [inserted[0], shifted[1], retracted[1], *updated[2:5]]
    on_time_rows = [
        row for row in inserted + shifted + retracted + updated if row not in late_rows
    ]
    table = late_dialogs.request_table(spark, work.path("requests"))
    start_query = partial(
        late_dialogs.track_requests, checkpoint=work.checkpoint, on_changes=table.upsert
    )
    run_micro_batches(
        work,
        CHAT_MESSAGE_SCHEMA,
        [on_time_rows, late_rows + on_time_rows[::2]],
        start_query,
    )
    expected_first_batch = [(25, *"bcde"), (35, *"abcd"), (47, *"xbcd")]
    assert (
        to_sorted_rows(table.read(before=1), "request_id", *QUESTIONS)
        == expected_first_batch
    )
    assert to_sorted_rows(table.read(), "request_id", *QUESTIONS) == [
        (request_id, *"abcd") for request_id in (14, 24, 47)
    ]


def test_late_cancel_retracts_reply(spark, work):
    documents_df = create_df(spark, [("doc", 7, "Stew", ["a"])], DOCUMENT_SCHEMA)
    work.index.catch_up(documents_df)
    messages = [
        (turn, 1, make_timestamp(turn), text)
        for turn, text in enumerate(["/start", "/cancel", *"abcd"])
    ]
    table = late_dialogs.reply_table(spark, work.path("replies"))

    def start_query(chat_stream):
        reply_args = lambda: documents_df, work.index, table, work.checkpoint
        return late_dialogs.reply_continuously(chat_stream, *reply_args)

    run_micro_batches(
        work, CHAT_MESSAGE_SCHEMA, [messages[:1] + messages[2:], messages], start_query
    )
    assert (
        to_sorted_rows(table.read(before=1), "id") == [(7,)] and table.read().isEmpty()
    )


def test_crash_after_write_does_not_duplicate_requests(spark, chat, work):
    replay = Replay.by_time(chat, "ts")
    table = AppendTable(spark, work.path("requests"), REQUEST_SCHEMA)

    def append_and_crash(requests_df, batch_id):
        table.append(requests_df, batch_id)
        if not requests_df.isEmpty():
            raise OSError("power cut")

    start_query = partial(follow_dialogs, replay.stream(), work.checkpoint)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_replay(partial(start_query, append_and_crash), replay)
    run_replay(partial(start_query, table.append), replay)
    assert_same_rows(table.read().select("user_id", *QUESTIONS), EXPECTED_REQUESTS)


def test_inactivity_timeout_expires_dialog_and_evicts_state(spark, work):
    def make_dialog(user_id: int, gap_seconds: float) -> list[tuple]:
        time_offsets = [0, 0, gap_seconds, gap_seconds, gap_seconds]
        return [
            (10 * user_id + turn, user_id, make_timestamp(time_offsets[turn]), text)
            for turn, text in enumerate(["/start", *"abcd"])
        ]

    within_timeout = make_dialog(1, 1800)
    timed_out = make_dialog(2, 1800.000001)
    batches = [
        within_timeout[:2] + timed_out[:2],
        within_timeout[2:] + timed_out[2:],
        [(99, 3, make_timestamp(days=1), "hi")],
    ]
    table = AppendTable(spark, work.path("requests"), REQUEST_SCHEMA)
    start_query = partial(
        follow_dialogs, checkpoint=work.checkpoint, on_requests=table.append
    )
    run_micro_batches(
        work, CHAT_MESSAGE_SCHEMA, batches, partial(start_query, timeout_seconds=1800)
    )
    assert to_sorted_rows(table.read(), "user_id") == [(1,)]
    assert to_sorted_rows(
        dialog_state_table(spark, work.checkpoint).read(), "user_id"
    ) == [(3,)]


@pytest.mark.parametrize(
    "query", [chat_queries.chat_replies, streams.chat_replies_stream]
)
def test_each_completed_dialog_is_answered_with_its_best_match(odd, query):
    requests = run_reference_sql("dialog_requests", odd.folder).to_pylist()
    hits = brute_force.compute_search_hits(requests, collect_as_dicts(odd.documents))
    cards = dict(to_sorted_rows(run_reference_sql("recipe_card", odd.folder)))
    replies = to_sorted_rows(query(odd.spark, odd.folder))
    expected_keys = sorted(
        (request["request_id"], request["user_id"]) for request in requests
    )
    assert [reply[:2] for reply in replies] == expected_keys
    for request_id, _, *match, reply in replies:
        assert tuple(match) == (hits[request_id] or [(None, None, None)])[0]
        assert (
            reply == f"Best match: {cards[match[0]]}"
            if match[0]
            else reply.startswith("Sorry")
        )


def test_active_user_estimates_are_within_tolerance_above_sketch_capacity(spark):
    """Days 0, 3 and 30 each have 60,000 users, with 50% overlap from one to the next."""
    visits_df = spark.range(180_000).selectExpr(
        "int(id div 60000) AS n", "id % 60000 AS user"
    )
    events_df = visits_df.select(
        (col("user") + 30_000 * col("n")).alias("user_id"),
        get(
            lit(
                [
                    make_timestamp(days=0),
                    make_timestamp(days=3),
                    make_timestamp(days=30),
                ]
            ),
            col("n"),
        ).alias("ts"),
    )
    estimates = to_sorted_rows(active_users(events_df))
    exact_counts = [
        (60_000, 60_000, 60_000),
        (60_000, 90_000, 90_000),
        (60_000, 60_000, 90_000),
    ]
    assert [row[1:] for row in estimates] == [
        pytest.approx(counts, rel=0.05) for counts in exact_counts
    ]
    assert (
        to_sorted_rows(active_users(events_df.union(events_df).repartition(3)))
        == estimates
    )
