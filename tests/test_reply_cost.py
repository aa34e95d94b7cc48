"""Test that replying to a batch of requests avoids unnecessary shuffles of the catalog."""

from __future__ import annotations

from stockpot.chat.replies import reply_to_requests
from stockpot.operators import bands
from stockpot.operators.meetings import PrefixCogroup
from stockpot.schemas import CHAT_MESSAGE_SCHEMA, DOCUMENT_SCHEMA, REQUEST_SCHEMA
from stockpot.search import stored_index
from stockpot.streaming import late_dialogs
from tests.support import make_timestamp, create_df, to_sorted_rows, run_micro_batches

DOCUMENTS = [
    ("doc:1", 1, "Omelette", ["egg", "salt"]),
    ("doc:2", 2, "Soup", ["leek", "salt"]),
]


def test_shuffles_text_only_for_top_matches(spark, work, capsys):
    documents = create_df(spark, DOCUMENTS, DOCUMENT_SCHEMA)
    work.index.catch_up(documents)
    requests = create_df(
        spark,
        [(1, 7, make_timestamp(), "leek, salt"), (2, 7, make_timestamp(), "tofu")],
        REQUEST_SCHEMA,
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        replies = reply_to_requests(requests, documents, work.index)
        replies.explain("formatted")
        assert to_sorted_rows(replies, "request_id", "id") == [(1, 2), (2, None)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin LeftSemi" in capsys.readouterr().out


def test_streaming_replies_do_not_replicate_catalog_per_term(spark, work, monkeypatch):
    monkeypatch.delattr(PrefixCogroup, "first")
    documents = create_df(spark, DOCUMENTS, DOCUMENT_SCHEMA)
    work.index.catch_up(documents)
    table = late_dialogs.reply_table(spark, work.path("replies"))
    # Synthetic chat messages.
    texts = ["/start", "leek, salt", "dinner", "30", "none"]
    messages = [(n, 7, make_timestamp(n), text) for n, text in enumerate(texts)]

    def start_query(chat_stream):
        storage_args = (work.index, table, work.checkpoint)
        return late_dialogs.reply_continuously(
            chat_stream, lambda: documents, *storage_args
        )

    run_micro_batches(work, CHAT_MESSAGE_SCHEMA, [messages], start_query)
    assert to_sorted_rows(table.read(), "request_id", "id") == [(4, 2)]


def test_stream_repartitions_catalog_into_bands_only_when_it_grows(
    spark, work, monkeypatch
):
    partitioned_row_counts = []
    original_bands = bands._bands

    def bands_spy(df, num_bands):
        if "right_terms" in df.columns:
            partitioned_row_counts.append(df.count())
        return original_bands(df, num_bands)

    monkeypatch.setattr(bands, "_bands", bands_spy)
    monkeypatch.setattr(stored_index, "SCAN_FILTER_TERMS", 0)
    catalog_snapshots = iter(
        [DOCUMENTS, DOCUMENTS, [*DOCUMENTS, ("doc:3", 3, "Leeks", ["leek"])]]
    )
    table = late_dialogs.reply_table(spark, work.path("replies"))
    # Synthetic chat messages.
    dialogs = [
        ["/start", grocery, "dinner", "30", "none"]
        for grocery in ("leek", "egg", "leek")
    ]
    batches = [
        [
            (n, 7, make_timestamp(n), text)
            for n, text in enumerate(texts, start=10 * batch_id)
        ]
        for batch_id, texts in enumerate(dialogs)
    ]

    def load_and_index_catalog():
        documents = create_df(spark, next(catalog_snapshots), DOCUMENT_SCHEMA)
        work.index.catch_up(documents)
        return documents

    def start_query(chat_stream):
        storage_args = (work.index, table, work.checkpoint)
        return late_dialogs.reply_continuously(
            chat_stream, load_and_index_catalog, *storage_args
        )

    run_micro_batches(work, CHAT_MESSAGE_SCHEMA, batches, start_query)
    assert to_sorted_rows(table.read(), "request_id", "id") == [
        (4, 2),
        (14, 1),
        (24, 3),
    ]
    assert partitioned_row_counts == [2, 3]
