"""Test streaming jobs with late-arriving and duplicate rows. All messages are synthetic."""

from __future__ import annotations

import json
from functools import partial

import pyarrow.parquet as pq

from stockpot.plans import ingest, streams
from stockpot.schemas import CHAT_MESSAGE_SCHEMA, LANDED_MESSAGE_SCHEMA, REQUEST_SCHEMA
from stockpot.search.postings import (
    postings,
    compute_term_statistics,
    aggregate_term_totals,
)
from stockpot.streaming import alerts, recipes, sessions
from stockpot.streaming.replay import Replay, run_replay
from stockpot.streaming.sinks import for_each_batch
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_timestamp,
    create_df,
    make_message_row,
    to_sorted_rows,
    run_micro_batches,
    run_reference_sql,
)


def test_replay_delivers_rows_exactly_once_in_order(odd, work):
    replay = Replay.by_time(odd.chat, "ts")
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(to_sorted_rows(batch_df, "ts", "event_id"))

    run_replay(
        partial(for_each_batch, replay.stream(), work.checkpoint, collect_batch),
        replay,
        restart=True,
    )
    assert len(batches) == replay.parts
    assert sum(batches, []) == to_sorted_rows(odd.chat, "ts", "event_id")


def test_multi_file_table_is_replayed_in_file_order(spark, tmp_path):
    for file_index, values in enumerate([range(4), range(4, 5), range(5, 9)]):
        pq.write_table(
            create_arrow_table(list(zip(values)), "n int"),
            tmp_path / f"{file_index}.parquet",
        )
    replay = Replay.as_stored(spark.read.parquet(str(tmp_path)))
    staged_df = spark.read.parquet(f"{replay.folder}/waiting")
    assert to_sorted_rows(staged_df) == [(n, n // 3) for n in range(9)]


def test_streaming_ingest_matches_batch_ingest(odd):
    stream_result = streams.ingest_stream(odd.spark, odd.folder)
    batch_result = run_reference_sql("ingest_batch", odd.folder)
    assert_same_rows(
        stream_result.drop("batch_id"), batch_result.drop_columns("batch_id")
    )
    assert stream_result.select("batch_id").distinct().count() > 2


def test_incremental_index_matches_full_rebuild(odd):
    rebuilt_stats = compute_term_statistics(
        aggregate_term_totals(postings(ingest.message_parse(odd.spark, odd.folder)))
    )
    assert_same_rows(
        streams.term_stats_stream(odd.spark, odd.folder), rebuilt_stats.drop("idf")
    )


def test_hourly_rates_deduplicate_and_count_late_messages_by_event_time(spark, work):
    first_message = make_message_row(1, b'{"id":1}')
    late_message = make_message_row(3, None, make_timestamp(3599))
    batches = [
        [first_message, make_message_row(2, b"{}", make_timestamp(days=400))],
        [first_message],
        [late_message, first_message],
    ]
    table = recipes.hourly_rate_table(spark, work.path("hours"))
    job = partial(recipes.watch_hourly_rates, table=table, checkpoint=work.checkpoint)
    run_micro_batches(work, LANDED_MESSAGE_SCHEMA, batches, job)
    assert to_sorted_rows(table.read()) == [
        (make_timestamp(), 2, 1, 8, False),
        (make_timestamp(days=400), 1, 1, 2, True),
    ]


def test_late_messages_merge_sessions_and_extend_session_start(spark, work):
    batches = [
        [
            (1, 7, make_timestamp(0), "/start"),
            (2, 7, make_timestamp(3600), None),
            (3, 7, make_timestamp(5401), "hi"),
        ],
        [
            (4, 7, make_timestamp(1800), "/start"),
            (1, 7, make_timestamp(0), "/start"),
            (5, None, make_timestamp(4500), "hi"),
        ],
        [(6, 7, make_timestamp(-1800), "hi")],
    ]
    table = sessions.create_session_table(spark, work.path("sessions"))
    job = partial(sessions.track_sessions, table=table, checkpoint=work.checkpoint)
    run_micro_batches(work, CHAT_MESSAGE_SCHEMA, batches, job)
    expected = [
        (7, make_timestamp(-1800), make_timestamp(3600), 4, 2),
        (7, make_timestamp(5401), make_timestamp(5401), 1, 0),
    ]
    assert to_sorted_rows(table.read()) == expected


def test_alerts_count_only_recipes_published_after_request(spark, work):
    def make_recipe_message(
        offset: int, seconds: int, recipe_id: int, *ingredients: str
    ) -> tuple:
        payload = json.dumps({"id": recipe_id, "ingredients": ingredients}).encode()
        return make_message_row(offset, payload, make_timestamp(seconds))

    request_rows = [
        (1, 7, make_timestamp(0), "egg, Fig"),
        (2, 7, make_timestamp(20), "fig,egg"),
        (3, 8, make_timestamp(99), "egg"),
    ]
    batches = [
        [
            make_recipe_message(1, 20, 5, "egg"),
            make_recipe_message(2, 30, 6, "egg", "ham"),
            make_recipe_message(3, 30, 9),
        ],
        [
            make_recipe_message(4, 40, 5, "fig", " EGG"),
            make_recipe_message(5, 10, 8, "fig"),
        ],
    ]
    store = alerts.AlertStore(spark, work.path("alerts"))
    requests = create_df(spark, request_rows, REQUEST_SCHEMA)
    job = partial(
        alerts.raise_alerts, requests=requests, store=store, checkpoint=work.checkpoint
    )
    run_micro_batches(work, LANDED_MESSAGE_SCHEMA, batches, job)
    assert to_sorted_rows(store.read()) == [
        (1, 7, 2, 8, make_timestamp(10)),
        (2, 7, 1, 5, make_timestamp(40)),
    ]
