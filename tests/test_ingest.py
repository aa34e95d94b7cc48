"""Tests for ingestion and its sinks. All messages, valid or malformed, are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from stockpot.audit.catalog import count_copies_by_store
from stockpot.catalog import lake_files
from stockpot.ingest import publish
from stockpot.ingest.job import (
    Bounded,
    Continuous,
    SinkFailure,
    ingest_messages,
    run_ingest,
)
from stockpot.ingest.messages import rejected_messages, valid_messages
from stockpot.ingest.refresh import run_refresh
from stockpot.schemas import LANDED_MESSAGE_SCHEMA, RECIPE_FIELDS
from stockpot.sources.batch_tables import AppendTable, UpsertTable
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import KafkaTopic
from stockpot.sources.weekly import WeeklyTable
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    make_message_row,
    to_sorted_rows,
)

VALID_PAYLOADS = {
    b'{"id":1,"title":"A","ingredients":["egg"],"instructions":"x"}': (
        1,
        "A",
        ["egg"],
        "x",
    ),
    b'{"id":0,"ingredients":[]}': (0, None, [], None),
    b'{"id":7,"title":"A","items":[{"name":"egg"}],"fault":"none"}': (
        7,
        "A",
        None,
        None,
    ),
    b'{"id":8,"ingredients":{"id":1},"instructions":"x"}': (8, None, None, "x"),
    b'{"id":9,"ingredients":[{"a": 1},2,null]}': (
        9,
        None,
        ['{"a":1}', "2", None],
        None,
    ),
    b'{"id":10,"title":42}': (10, "42", None, None),
    b" {'id':-14} junk": (-14, None, None, None),
    b'{"id":16,"title":"Caf\xe9 pie"}': (16, "Caf\ufffd pie", None, None),
}
REJECTED_PAYLOADS_BY_REASON = {
    "no_value": [None, b""],
    "not_object": [
        b" ",
        b"text",
        b"null",
        b'[{"id":1}]',
        b'{"id":1,',
        b'{"id":1,"title":"\\u0"}',
    ],
    "no_id": [b"{}", b'{"id":null}', b'{"ID":1}', b'{"source":{"id":1}}'],
    "bad_id": [b'{"id":"4"}', b'{"id":5.0}', b'{"id":true}', b'{"id":2147483648}'],
}


def create_messages_df(spark, payloads, first_offset: int = 0):
    rows = [
        make_message_row(offset, payload)
        for offset, payload in enumerate(payloads, start=first_offset)
    ]
    return create_df(spark, rows, LANDED_MESSAGE_SCHEMA)


def create_recipe_messages_df(spark, *ids: int):
    """Create one message per recipe id, using the id as its offset."""
    return create_df(
        spark,
        [make_message_row(n, b'{"id":%d}' % n) for n in ids],
        LANDED_MESSAGE_SCHEMA,
    )


def read_stored_recipes(work) -> list[tuple]:
    """Return the stored (batch_id, id) rows, asserting that the lake and catalog match."""
    lake_rows = to_sorted_rows(work.lake.read(), "batch_id", "id")
    assert lake_rows == to_sorted_rows(work.catalog.read(), "batch_id", "id")
    return lake_rows


def test_valid_messages_preserve_parseable_fields(spark):
    parsed_df = valid_messages(create_messages_df(spark, VALID_PAYLOADS)).select(
        *RECIPE_FIELDS
    )
    assert_same_rows(parsed_df, list(VALID_PAYLOADS.values()))
    assert rejected_messages(create_messages_df(spark, VALID_PAYLOADS)).isEmpty()


@pytest.mark.parametrize("reason", REJECTED_PAYLOADS_BY_REASON)
def test_rejected_messages_preserve_raw_payload(spark, reason):
    rejected_df = rejected_messages(
        create_messages_df(spark, REJECTED_PAYLOADS_BY_REASON[reason])
    ).select("msg_value", "reason")
    assert_same_rows(
        rejected_df,
        [(payload, reason) for payload in REJECTED_PAYLOADS_BY_REASON[reason]],
    )


def test_lake_writes_json_lines_without_null_fields(spark, work):
    ingest_messages(
        create_messages_df(spark, [b'{"id":1,"title":"A"}']),
        "first",
        work.lake,
        work.catalog,
    )
    files = Path(work.lake.path, "batch_id=first").rglob("*.json")
    assert [json.loads(file.read_text()) for file in files] == [{"id": 1, "title": "A"}]


def test_batch_without_valid_messages_writes_nothing(spark, work):
    assert (
        ingest_messages(
            create_messages_df(spark, [b"{}", None]), "a", work.lake, work.catalog
        )
        == 0
    )
    assert list(Path(work.folder).iterdir()) == []


def test_deduplication_keeps_messages_in_their_original_batch(spark, work):
    assert (
        ingest_messages(
            create_recipe_messages_df(spark, 1, 2, 2), "a", work.lake, work.catalog
        )
        == 2
    )
    ingest_messages(
        create_recipe_messages_df(spark, 2, 3), "b", work.lake, work.catalog
    )
    # Message 1 has expired from the topic by the time the first batch id is reused.
    ingest_messages(
        create_recipe_messages_df(spark, 2, 3, 4), "a", work.lake, work.catalog
    )
    assert read_stored_recipes(work) == [("a", 1), ("a", 2), ("a", 4), ("b", 3)]


def test_unreadable_catalog_does_not_block_lake_writes(spark, work):
    Path(work.catalog.path).write_text("not a table")
    with pytest.raises(SinkFailure, match="the catalog sink failed"):
        ingest_messages(
            create_recipe_messages_df(spark, 1), "a", work.lake, work.catalog
        )
    assert to_sorted_rows(work.lake.read(), "id") == [(1,)]


@pytest.mark.parametrize(
    "sink, store, method, copies",
    [("lake", Lake, "write", (0, 1)), ("catalog", Catalog, "append", (1, 0))],
)
def test_stream_writes_to_healthy_sink_then_fails_and_recovers(
    spark, work, sink, store, method, copies
):
    def run_stream() -> None:
        mode = Continuous(work.checkpoint, until_drained=True)
        run_ingest(work.topic, work.lake, work.catalog, mode).awaitTermination()

    create_recipe_messages_df(spark, 1).write.parquet(work.topic.path)
    with patch.object(store, method, side_effect=OSError("disk full")):
        with pytest.raises(
            StreamingQueryException, match=f"the {sink} sink failed: disk full"
        ):
            run_stream()
    assert_same_rows(
        count_copies_by_store(work.lake.read(), work.catalog.read()), [(1, *copies)]
    )

    create_recipe_messages_df(spark, 1, 2).write.mode("append").parquet(work.topic.path)
    run_stream()
    batch_id = Continuous(work.checkpoint).batch_id
    assert read_stored_recipes(work) == [(batch_id(0), 1), (batch_id(1), 2)]


def test_stream_skips_messages_ingested_by_bounded_run(spark, work):
    create_recipe_messages_df(spark, 1).write.parquet(work.topic.path)
    run_ingest(work.topic, work.lake, work.catalog, Bounded("a"))
    mode = Continuous(work.checkpoint, until_drained=True)
    run_ingest(work.topic, work.lake, work.catalog, mode).awaitTermination()
    assert read_stored_recipes(work) == [("a", 1)]


def test_incremental_refresh_adds_only_new_fetches(spark, work):
    defaults_df = create_df(
        spark, [(0, 99, "Toast"), (1, None, "No id")], SCHEMAS["default_recipes"]
    )
    fetches = [
        (1, make_timestamp(), 200, '{"recipes":[{"id":1},{"id":1}]}'),
        (2, make_timestamp(days=7), 503, None),
    ]
    for landed_fetches in (fetches[:1], fetches):
        responses_df = create_df(spark, landed_fetches, SCHEMAS["api_responses"])
        run_refresh(responses_df, defaults_df, work.topic, work.lake, work.catalog)
    assert work.topic.read().count() == 4
    assert read_stored_recipes(work) == [
        ("2025-03-02", 1),
        ("2025-03-02", 1),
        ("2025-03-09", 99),
    ]


def test_all_default_recipes_are_published_for_each_failed_fetch(spark):
    fetches = [
        (1, make_timestamp(), 200, '{"recipes":[{"id":1}]}'),
        (2, make_timestamp(), 503, None),
        (3, make_timestamp()),
    ]
    responses_df = create_df(spark, fetches, SCHEMAS["api_responses"])
    defaults_df = create_df(
        spark, [(slot, slot) for slot in range(3000)], SCHEMAS["default_recipes"]
    )
    records_df = publish.records_or_defaults(responses_df, defaults_df)
    assert to_sorted_rows(records_df.groupBy("fetch_id").count()) == [
        (1, 1),
        (2, 3000),
        (3, 3000),
    ]


def test_rerun_modifies_no_files_and_new_week_skips_old_partitions(spark, work):
    def get_file_mtimes() -> dict[Path, int]:
        paths = Path(work.folder).rglob("*part-*")
        return {path: path.stat().st_mtime_ns for path in paths}

    ingest_messages(
        create_recipe_messages_df(spark, 1, 2), "a", work.lake, work.catalog, work.index
    )
    mtimes_before = get_file_mtimes()
    ingest_messages(
        create_recipe_messages_df(spark, 1, 2), "a", work.lake, work.catalog, work.index
    )
    assert get_file_mtimes() == mtimes_before

    for path in Path(work.folder).rglob("week=2025-03-02/part-*"):
        # Corrupt the old week's partition so that any attempt to read it fails.
        path.write_text("unreadable")
    mtimes_before = get_file_mtimes()
    next_week_df = create_df(
        spark,
        [make_message_row(3, b'{"id":3}', make_timestamp(days=7))],
        LANDED_MESSAGE_SCHEMA,
    )
    for _ in range(2):
        ingest_messages(next_week_df, "a", work.lake, work.catalog)
    assert (
        mtimes_before.items() < get_file_mtimes().items()
        and work.lake.read().count() == 3
    )


def test_replay_during_catalog_outage_does_not_duplicate_lake_records(spark, work):
    ingest_messages(create_recipe_messages_df(spark, 1), "a", work.lake, work.catalog)
    with patch.object(Catalog, "stored_schema", side_effect=OSError("unreachable")):
        with pytest.raises(SinkFailure, match="the catalog sink failed"):
            ingest_messages(
                create_recipe_messages_df(spark, 1), "b", work.lake, work.catalog
            )
    ingest_messages(create_recipe_messages_df(spark, 1), "b", work.lake, work.catalog)
    assert read_stored_recipes(work) == [("a", 1)]


def test_crash_between_lake_data_and_key_writes_creates_no_duplicates(spark, work):
    ingest_messages(create_recipe_messages_df(spark, 1), "a", work.lake, work.catalog)
    with patch.object(WeeklyTable, "append", side_effect=OSError("power cut")):
        with pytest.raises(SinkFailure):
            ingest_messages(
                create_recipe_messages_df(spark, 1, 2), "a", work.lake, work.catalog
            )
    ingest_messages(
        create_recipe_messages_df(spark, 1, 2, 3), "a", work.lake, work.catalog
    )
    assert read_stored_recipes(work) == [("a", 1), ("a", 2), ("a", 3)]


def test_catalog_is_restored_from_lake(spark, work):
    for batch_id, ids in [("a", [1, 2]), ("b/c d+=%20", [3]), ("a", [4])]:
        ingest_messages(
            create_recipe_messages_df(spark, *ids), batch_id, work.lake, work.catalog
        )
    restored = Catalog(spark, work.path("restored"))
    for _ in range(2):
        lake_files.restore(lake_files.read_objects(spark, work.lake.path), restored)
    assert to_sorted_rows(restored.read(), "batch_id", "id") == read_stored_recipes(
        work
    )
    assert len(set(to_sorted_rows(restored.read(), "doc_key"))) == 4


class RecordingConnector:
    """Fake Spark reader or writer that records its options, since tests have no Kafka broker."""

    def __init__(self):
        self.settings = {}
        self.load = Mock()
        self.save = Mock()

    def options(self, **settings):
        self.settings |= settings
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def format(self, name):
        return self.options(format=name)

    def mode(self, name):
        return self.options(mode=name)


def test_kafka_reads_from_earliest_offset_and_writes_to_configured_topic(spark):
    session = Mock(read=RecordingConnector(), readStream=RecordingConnector())
    outgoing_df = Mock(**{"select.return_value.write": RecordingConnector()})
    topic = KafkaTopic(
        session, "broker.invalid:9092", "soups", {"kafka.client.id": "tests"}
    )
    topic.read()
    topic.read_stream()
    topic.publish(outgoing_df)
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": topic.brokers,
        **topic.options,
    }
    read_options = dict(
        common_options,
        subscribe="soups",
        startingOffsets="earliest",
        includeHeaders=True,
    )
    assert session.readStream.settings == read_options
    assert session.read.settings == {**read_options, "endingOffsets": "latest"}
    assert outgoing_df.select().write.settings == {
        **common_options,
        "topic": "soups",
        "mode": "append",
    }
    outgoing_df.select().write.save.assert_called_once_with()


def test_catalog_setup_rejects_incompatible_table_without_modifying_it(spark, work):
    spark.range(3).write.parquet(work.catalog.path)
    with pytest.raises(ValueError, match="is no catalog"):
        work.catalog.ensure()
    assert spark.read.parquet(work.catalog.path).count() == 3


def test_kafka_rows_match_landed_message_schema(spark):
    columns = "topic partition offset timestamp timestampType key value headers".split()
    # Tests have no Kafka broker, so mock the connector's output.
    with patch.object(
        DataFrameReader,
        "load",
        return_value=create_recipe_messages_df(spark, 5).toDF(*columns),
    ):
        messages_df = KafkaTopic(spark, "broker.invalid:9092").read()
    assert messages_df.schema == create_recipe_messages_df(spark).schema
    assert to_sorted_rows(valid_messages(messages_df), "doc_key", "id") == [
        ("recipes:0:5", 5)
    ]


def test_append_table_ignores_replayed_batch(spark, work):
    table = AppendTable(spark, work.path("numbers"), "id bigint")
    for batch_id, value in [(0, 1), (1, 2), (1, 3)]:
        table.append(spark.range(value, value + 1), batch_id)
    assert to_sorted_rows(table.read()) == [(1,), (2,)]
    with pytest.raises(ValueError, match="batches after 0"):
        table.append(spark.range(1), 0)


def test_upsert_table_reads_are_consistent_across_snapshots(spark, work):
    schema = "key int, batch int"
    table = UpsertTable(
        spark, work.path("table"), schema, key=("key",), snapshot_every=2
    )
    for batch_id, keys in enumerate([[1, 2], [2, 3], [3], [], [1]]):
        table.upsert(
            create_df(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
    assert to_sorted_rows(table.read()) == [(1, 4), (2, 1), (3, 2)]
    assert to_sorted_rows(table.read(before=3)) == [(1, 0), (2, 1), (3, 2)]
    assert to_sorted_rows(
        table.read(before=1, matching=create_df(spark, [(2,)], "key int"))
    ) == [(2, 0)]
