"""End-to-end bot pipeline from chat messages to formatted replies."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockpot.chat.dialogs import completed_requests
from stockpot.scratch import materialize
from stockpot.search.index import Searchable
from stockpot.search.ranking import HIT_COLUMNS, answer_requests

REPLY = "request_id bigint, user_id bigint, doc_key string, id int, score double, reply string"


def reply_to_requests(
    requests: DataFrame, documents: DataFrame, index: Searchable | None = None
) -> DataFrame:
    """Return exactly one row per request, with the ``REPLY`` schema."""
    replies = answer_requests(requests, documents, index)
    return replies.select("request_id", "user_id", *HIT_COLUMNS, "reply")


def reply_to_chat(
    chat: DataFrame, documents: DataFrame, index: Searchable | None = None
) -> DataFrame:
    """Return exactly one row per completed dialog, with the ``REPLY`` schema."""
    return reply_to_requests(materialize(completed_requests(chat)), documents, index)
