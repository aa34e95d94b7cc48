"""Queries that replay a table through a streaming job and return the job's output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockpot.audit.catalog import count_copies_by_store, with_lake_copies
from stockpot.audit.topic import message_positions
from stockpot.catalog.upsert import RECIPE_COLUMNS
from stockpot.ingest import drill
from stockpot.ingest.job import Continuous, run_ingest
from stockpot.operators.rows import union_all
from stockpot.plans.workspace import Workspace
from stockpot.schemas import LANDED_MESSAGE_SCHEMA, REQUEST_SCHEMA
from stockpot.search.postings import PostingsStore
from stockpot.sources.batch_tables import AppendTable
from stockpot.sources.tables import Tables
from stockpot.streaming import (
    alerts,
    dialogs,
    late_dialogs,
    recipes,
    requests,
    sessions,
)
from stockpot.streaming.replay import Replay, run_replay, run_stateful_replay
from stockpot.streaming.sinks import for_each_batch

DIALOG_TIMEOUT_SECONDS = 1800


def topic_scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from its earliest offset, appending every delivery to a table."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "landing")
    table = AppendTable(spark, workspace.path("messages"), LANDED_MESSAGE_SCHEMA)
    messages = replay.topic().read_stream()
    run_replay(
        partial(for_each_batch, messages, workspace.checkpoint, table.append), replay
    )
    return message_positions(table.read())


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream, across a restart, and read the catalog."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "ingest")
    job = partial(
        run_ingest,
        replay.topic(),
        workspace.lake,
        workspace.catalog,
        Continuous(workspace.checkpoint),
    )
    run_replay(job, replay, restart=True)
    return with_lake_copies(workspace.catalog.read(), workspace.lake.read())


def ingest_sink_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail each sink once during streaming ingest and count the copies in both after recovery."""

    def run_recovery_trial(sink: str) -> DataFrame:
        replay = _create_replay(spark, data_dir, "topic_messages")
        workspace = Workspace.new(spark, "recovery")
        drill.recover_stream(
            sink, replay, workspace.lake, workspace.catalog, workspace.checkpoint
        )
        copy_counts = count_copies_by_store(
            workspace.lake.read(), workspace.catalog.read()
        )
        return copy_counts.select(lit(sink).alias("failed_sink"), "*")

    return union_all(map(run_recovery_trial, drill.SINKS))


def catalog_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each recipe from the topic stream, across a restart."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "newest")
    table = recipes.latest_recipe_table(spark, workspace.path("recipes"))
    job = partial(
        recipes.keep_newest_recipes,
        replay.topic().read_stream(),
        table,
        workspace.checkpoint,
    )
    run_replay(job, replay, restart=True)
    return table.read().select(*RECIPE_COLUMNS, "first_seen")


def term_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally index the topic stream, across a restart, and return the term statistics."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "index")
    index = PostingsStore(spark, workspace.path("postings"))
    messages = replay.topic().read_stream()
    lateness = replay.lateness("msg_ts")
    job = partial(
        recipes.keep_index_current, messages, index, workspace.checkpoint, lateness
    )
    run_stateful_replay(job, replay, restart=True)
    return index.statistics().drop("idf")


def topic_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message and reject counts for the topic stream."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "rates")
    table = recipes.hourly_rate_table(spark, workspace.path("hours"))
    messages = replay.topic().read_stream()
    lateness = replay.lateness("msg_ts")
    job = partial(
        recipes.watch_hourly_rates, messages, table, workspace.checkpoint, lateness
    )
    run_stateful_replay(job, replay)
    return table.read()


def recipe_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts for streamed recipes that are covered by an earlier request's groceries."""
    replay = _create_replay(spark, data_dir, "topic_messages")
    workspace = Workspace.new(spark, "alerts")
    store = alerts.AlertStore(spark, workspace.path("store"))
    past_requests = Tables(spark, data_dir).requests
    messages = replay.topic().read_stream()
    run_replay(
        partial(
            alerts.raise_alerts, messages, past_requests, store, workspace.checkpoint
        ),
        replay,
    )
    return store.read()


def dialog_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requests from the chat stream, preserving dialog state across a restart."""
    replay = _create_chat_replay(spark, data_dir)
    workspace = Workspace.new(spark, "dialogs")
    table = AppendTable(spark, workspace.path("requests"), REQUEST_SCHEMA)
    job = partial(
        dialogs.follow_dialogs, replay.stream(), workspace.checkpoint, table.append
    )
    run_replay(job, replay, restart=True)
    return table.read()


def dialog_late_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requests from the chat stream in arrival order, correcting them for late messages."""
    replay = _create_replay(spark, data_dir, "chat_messages")
    workspace = Workspace.new(spark, "late-dialogs")
    table = late_dialogs.request_table(spark, workspace.path("requests"))
    job = partial(
        late_dialogs.track_requests, replay.stream(), workspace.checkpoint, table.upsert
    )
    run_replay(job, replay, restart=True)
    return table.read()


def dialog_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requests from the chat stream, expiring dialogs after 30 minutes of inactivity."""
    replay = _create_chat_replay(spark, data_dir)
    workspace = Workspace.new(spark, "expiring-dialogs")
    table = AppendTable(spark, workspace.path("requests"), REQUEST_SCHEMA)
    chat = replay.stream()
    job = partial(dialogs.follow_dialogs, chat, workspace.checkpoint, table.append)
    run_replay(partial(job, timeout_seconds=DIALOG_TIMEOUT_SECONDS), replay)
    return table.read()


def chat_replies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to each request in the chat stream exactly once, across a restart."""
    replay = _create_chat_replay(spark, data_dir)
    workspace = Workspace.new(spark, "bot")
    documents = Tables(spark, data_dir).documents
    workspace.index.catch_up(documents)
    table = late_dialogs.reply_table(spark, workspace.path("replies"))
    chat = replay.stream()
    job = partial(
        late_dialogs.reply_continuously,
        chat,
        lambda: documents,
        workspace.index,
        table,
        workspace.checkpoint,
    )
    run_replay(job, replay, restart=True)
    return table.read()


def chat_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the chat stream by user, including late messages."""
    replay = _create_replay(spark, data_dir, "chat_messages")
    workspace = Workspace.new(spark, "sessions")
    table = sessions.create_session_table(spark, workspace.path("sessions"))
    lateness = replay.lateness("ts")
    job = partial(
        sessions.track_sessions, replay.stream(), table, workspace.checkpoint, lateness
    )
    run_stateful_replay(job, replay)
    return table.read()


def trending_groceries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten groceries in the request stream per seven-day window, sliding daily."""
    replay = _create_replay(spark, data_dir, "search_requests")
    workspace = Workspace.new(spark, "trends")
    table = requests.trend_table(spark, workspace.path("trends"))
    stream = replay.stream()
    lateness = replay.lateness("requested_at")
    job = partial(
        requests.track_trending_groceries, stream, table, workspace.checkpoint, lateness
    )
    run_stateful_replay(job, replay)
    return table.read()


def request_followup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed request to the streamed pantry checks that follow within 30 minutes."""
    request_replay = _create_replay(spark, data_dir, "search_requests")
    check_replay = _create_replay(spark, data_dir, "pantry_checks")
    workspace = Workspace.new(spark, "followups")
    log = requests.followup_log(spark, workspace.path("log"))
    lateness = (
        request_replay.lateness("requested_at"),
        check_replay.lateness("checked_at"),
    )
    streams = (request_replay.stream(), check_replay.stream())
    job = partial(requests.log_followups, *streams, log, workspace.checkpoint, lateness)
    run_stateful_replay(job, request_replay, check_replay)
    return requests.resolve_followups(log)


def _create_replay(spark: SparkSession, data_dir: str, table: str) -> Replay:
    return Replay.as_stored(Tables(spark, data_dir).read(table))


def _create_chat_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.by_time(Tables(spark, data_dir).chat, "ts")
