"""Queries over the chat log and request history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpot.chat import dialogs, usage
from stockpot.chat.replies import reply_to_chat
from stockpot.plans.workspace import Workspace
from stockpot.sources.tables import Tables


def chat_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as start, cancel, other command, plain text or no text."""
    return dialogs.classify_messages(Tables(spark, data_dir).chat)


def dialog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract completed search requests from the chat log."""
    return dialogs.completed_requests(Tables(spark, data_dir).chat)


def dialog_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every started dialog with its progress and outcome."""
    return dialogs.build_dialogs(Tables(spark, data_dir).chat).select(
        "start_event_id",
        "user_id",
        "started_at",
        "answers",
        "ignored",
        "outcome",
        "ended_at",
    )


def dialog_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user drop-off and response time for each dialog question."""
    return dialogs.funnel(Tables(spark, data_dir).chat)


def chat_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bot's reply to every completed dialog in the chat log."""
    tables = Tables(spark, data_dir)
    replies = reply_to_chat(tables.chat, tables.documents)
    return Workspace.new(spark, "chat").store(replies, "replies")


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active user counts."""
    return usage.active_users(Tables(spark, data_dir).chat)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by week since first request."""
    return usage.weekly_retention(Tables(spark, data_dir).requests)


def request_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests by meal type, time limit and diet, with all subtotals."""
    tables = Tables(spark, data_dir)
    return usage.preference_cube(tables.requests, tables.diet_rules)


def request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that repeat or reword the user's previous request within ten minutes."""
    return usage.quick_retries(Tables(spark, data_dir).requests)
