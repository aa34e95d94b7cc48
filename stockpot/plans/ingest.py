"""Ingestion queries covering API responses, the topic, the lake and the catalog.

Queries that write use new stores under the checkpoint directory and return the data they read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    zeroifnull,
)

from stockpot.audit.catalog import count_copies_by_store, with_lake_copies
from stockpot.audit.topic import lake_batch_report, message_listing, message_positions
from stockpot.chat.dialogs import completed_requests
from stockpot.functions.json_text import get_json_int
from stockpot.functions.periods import utc_day
from stockpot.ingest import drill, publish
from stockpot.ingest.job import Bounded, as_documents, rescan_into_catalog, run_ingest
from stockpot.ingest.messages import (
    message_text,
    parse_messages,
    rejected_messages,
    valid_messages,
)
from stockpot.ingest.refresh import refresh_report, run_refresh, weekly_batch_id
from stockpot.ingest.responses import unnest_records
from stockpot.ingest.service import DATED_REPLY, serve_weeks
from stockpot.operators.rows import union_all
from stockpot.plans.workspace import Workspace
from stockpot.schemas import RECIPE_FIELDS
from stockpot.scratch import materialize
from stockpot.sources.batch_tables import AppendTable
from stockpot.sources.tables import Tables
from stockpot.sources.topic import deduplicate_messages


def response_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode API responses into one row per record, preserving all keys."""
    records = unnest_records(Tables(spark, data_dir).responses)
    return records.select("fetch_id", "pos", "id", _count_json_keys("record"), "record")


def fallback_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each fetch publishes and flag fallbacks to the default recipes."""
    tables = Tables(spark, data_dir)
    records = publish.records_or_defaults(tables.responses, tables.defaults)
    return records.groupBy("fetch_id", "from_default").agg(count("*").alias("records"))


def fetch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fetch's records, or the default recipes if it failed, and read them back."""
    tables = Tables(spark, data_dir)
    topic = Workspace.new(spark, "publish").topic
    publish.publish_fetches(tables.responses, tables.defaults, topic)
    return publish.published_records(topic).select(
        "fetch_id",
        "pos",
        "from_default",
        get_json_int("record", "id").alias("id"),
        col("record").alias("payload"),
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the catalog to a topic and parse the messages as a consumer would."""
    topic = Workspace.new(spark, "republish").topic
    publish.publish_recipes(Tables(spark, data_dir).documents, topic)
    return parse_messages(topic.read()).select(
        "topic",
        isnotnull("msg_key").alias("has_key"),
        message_text().alias("payload"),
        _count_json_keys(message_text()),
        *RECIPE_FIELDS,
    )


def topic_scan_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every message delivery in the topic, from the earliest offset to the latest."""
    return message_positions(Tables(spark, data_dir).topic.read())


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct message as text, replacing invalid bytes."""
    return message_listing(Tables(spark, data_dir).topic.read())


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recipe from each distinct message that has an id."""
    messages = deduplicate_messages(Tables(spark, data_dir).topic.read())
    return valid_messages(messages).select("doc_key", *RECIPE_FIELDS)


def valid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that pass and fail id validation in each partition."""
    parsed = parse_messages(deduplicate_messages(Tables(spark, data_dir).topic.read()))
    return parsed.groupBy("msg_partition").agg(
        count("id").alias("kept"), count_if(isnull("id")).alias("dropped")
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages with their raw bytes and list the rejection reasons."""
    rejected = rejected_messages(
        deduplicate_messages(Tables(spark, data_dir).topic.read())
    )
    quarantined = Workspace.new(spark, "quarantine").store(rejected, "messages")
    size = length("msg_value").cast("bigint").alias("value_bytes")
    return quarantined.select("doc_key", "msg_ts", size, "reason")


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic as one batch, simulate a scheduler retry, and read the catalog."""
    topic = Tables(spark, data_dir).topic
    workspace = Workspace.new(spark, "ingest")
    for _ in range(2):
        run_ingest(topic, workspace.lake, workspace.catalog, Bounded())
    return with_lake_copies(workspace.catalog.read(), workspace.lake.read())


def ingest_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in weekly batches and count rows per batch in the lake and the catalog."""
    topic = Tables(spark, data_dir).topic
    workspace = Workspace.new(spark, "fanout")
    run_ingest(
        topic, workspace.lake, workspace.catalog, Bounded(weekly_batch_id("msg_ts"))
    )
    return count_copies_by_store(
        workspace.lake.read(), workspace.catalog.read(), "batch_id"
    )


def sink_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recipe's copies per store after a bounded run with one sink unavailable."""

    def run_with_outage(failed_sink: str) -> DataFrame:
        workspace = Workspace.new(spark, f"{failed_sink}-outage")
        with drill.outage(failed_sink, workspace.lake, workspace.catalog) as stores:
            run_ingest(Tables(spark, data_dir).topic, *stores)
        copy_counts = count_copies_by_store(
            workspace.lake.read(), workspace.catalog.read()
        )
        return copy_counts.select(lit(failed_sink).alias("failed_sink"), "*")

    return union_all(map(run_with_outage, drill.SINKS))


def ingest_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic twice into a copy of the catalog without indexing duplicates."""
    tables = Tables(spark, data_dir)
    catalog = Workspace.new(spark, "rescan").catalog
    catalog.append(tables.documents)
    for _ in range(2):
        rescan_into_catalog(tables.topic, catalog)
    return catalog.read().select("doc_key", *RECIPE_FIELDS, "batch_id")


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's recipes to a new catalog in weekly batches."""
    catalog = Workspace.new(spark, "append").catalog
    catalog.append(
        as_documents(Tables(spark, data_dir).topic.read(), weekly_batch_id("msg_ts"))
    )
    return catalog.read().select("doc_key", *RECIPE_FIELDS, "batch_id")


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job from responses to both stores, retry it, and report on each week."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.new(spark, "refresh")
    for _ in range(2):
        run_refresh(
            tables.responses,
            tables.defaults,
            workspace.topic,
            workspace.lake,
            workspace.catalog,
        )
    return refresh_report(
        tables.responses, workspace.topic, workspace.lake, workspace.catalog
    )


def ingest_and_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot's replies, served from a stored index that each weekly ingest extends.

    Finishes by re-ingesting the whole topic, which is a no-op for every store.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace.new(spark, "service")
    catalog = workspace.catalog
    replies = AppendTable(spark, workspace.path("replies"), DATED_REPLY)
    catalog.append(tables.documents)
    workspace.index.catch_up(tables.documents)
    requests = completed_requests(tables.chat)
    serve_weeks(
        requests, tables.topic.read(), workspace.lake, catalog, workspace.index, replies
    )
    run_ingest(
        tables.topic,
        workspace.lake,
        catalog,
        Bounded(weekly_batch_id("msg_ts")),
        workspace.index,
    )
    return replies.read()


def lake_write_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lake from the catalog, one batch per indexing week, and read it back."""
    documents = Tables(spark, data_dir).documents
    lake = Workspace.new(spark, "lake").lake
    weekly_batches = documents.withColumn("batch_id", weekly_batch_id("indexed_at"))
    lake.write(weekly_batches.hint("rebalance", "batch_id"))
    return lake.read().select("batch_id", *RECIPE_FIELDS)


def lake_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic to the lake by week, replay the first batch, and count lines per week."""
    messages = Tables(spark, data_dir).topic.read()
    lake = Workspace.new(spark, "weekly-lake").lake
    batch_id = weekly_batch_id("msg_ts")
    recipes = materialize(
        as_documents(messages, batch_id).hint("rebalance", "batch_id")
    )
    lake.write(recipes)
    if written_batch_ids := lake.batch_ids():
        lake.write(recipes.where(col("batch_id") == min(written_batch_ids)))
    return lake_batch_report(messages, batch_id, lake)


def empty_batch_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic in daily batches, skipping the lake write for days with no valid messages."""
    topic = Tables(spark, data_dir).topic
    workspace = Workspace.new(spark, "daily-ingest")
    batch_id = utc_day("msg_ts").cast("string")
    run_ingest(topic, workspace.lake, workspace.catalog, Bounded(batch_id))
    return lake_batch_report(topic.read(), batch_id, workspace.lake).drop(
        "lines_with_ingredients"
    )


def _count_json_keys(json_col: Column | str) -> Column:
    keys = array_distinct(json_object_keys(json_col))
    return zeroifnull(array_size(keys)).cast("bigint").alias("n_keys")
