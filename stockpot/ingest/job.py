"""Batch and streaming ingestion from the topic into the lake and the catalog."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stockpot.ingest.messages import valid_messages
from stockpot.schemas import RECIPE_FIELDS
from stockpot.scratch import short_lived_tables
from stockpot.search.stored_index import StoredIndex
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.sources.topic import Topic, deduplicate_messages
from stockpot.sources.weekly import Batch

log = logging.getLogger(__name__)

# Default batch ID for scheduled runs.
SCHEDULED_BATCH_ID = "airflow_batch_0"


@dataclass(frozen=True)
class Bounded:
    """Batch mode: read all available messages and stop.

    ``batch_id`` may be a low-cardinality expression that assigns messages to batches, e.g. by week.
    """

    batch_id: str | Column = SCHEDULED_BATCH_ID


@dataclass(frozen=True)
class Continuous:
    """Streaming mode: consume the topic, resuming from ``checkpoint`` after a restart.

    With ``until_drained`` the query stops once it has caught up, which suits scheduled runs.
    """

    checkpoint: str
    until_drained: bool = False

    def batch_id(self, epoch_id: int) -> str:
        """Build a batch ID that includes the checkpoint hash, as epoch IDs are per checkpoint."""
        return f"stream_{hashlib.sha256(self.checkpoint.encode()).hexdigest()[:8]}_{epoch_id}"


class SinkFailure(RuntimeError):
    """One or more sinks failed to write a batch. A retry completes the missing writes."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"the {sink} sink failed: {e}" for sink, e in errors.items())
        )
        self.errors = dict(errors)


def run_ingest(
    topic: Topic,
    lake: Lake,
    catalog: Catalog,
    mode: Bounded | Continuous = Bounded(),
    index: StoredIndex | None = None,
) -> int | StreamingQuery:
    """Ingest the topic. Returns the number of valid recipes, or the running query if continuous.

    With an ``index``, the next search in it finds the new recipes.
    """
    if isinstance(mode, Bounded):
        return ingest_messages(topic.read(), mode.batch_id, lake, catalog, index)

    def ingest_micro_batch(messages: DataFrame, epoch_id: int) -> None:
        ingest_messages(messages, mode.batch_id(epoch_id), lake, catalog, index)

    writer = topic.read_stream().writeStream.foreachBatch(ingest_micro_batch)
    if mode.until_drained:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", mode.checkpoint).start()


def rescan_into_catalog(
    topic: Topic, catalog: Catalog, batch_id: str = "rescan"
) -> None:
    """Backfill missing catalog documents from a full topic scan, without writing to the lake."""
    with short_lived_tables(catalog.spark):
        catalog.add(Batch.of(as_documents(topic.read(), batch_id)))


def as_documents(messages: DataFrame, batch_id: str | Column) -> DataFrame:
    """Deduplicate messages and convert the valid ones to catalog documents."""
    return valid_messages(deduplicate_messages(messages)).select(
        "doc_key",
        *RECIPE_FIELDS,
        lit(batch_id).alias("batch_id"),
        col("msg_ts").alias("published_at"),
    )


def ingest_messages(
    messages: DataFrame,
    batch_id: str | Column,
    lake: Lake,
    catalog: Catalog,
    index: StoredIndex | None = None,
) -> int:
    """Write valid messages to the lake, catalog and optional ``index``, and return their count.

    Writes are idempotent: each sink skips messages it already has, so a message is stored once,
    in the batch that first wrote it. If one sink fails, the others are still written before
    :class:`SinkFailure` is raised.
    """
    sinks = {"lake": lake, "catalog": catalog} | ({"index": index} if index else {})
    errors: dict[str, Exception] = {}
    with short_lived_tables(messages.sparkSession):
        documents = as_documents(messages, batch_id)
        if isinstance(batch_id, Column):
            # Rebalance to avoid writing one small file per task per batch.
            documents = documents.hint("rebalance", "batch_id")
        batch = Batch.of(documents)
        log.info("valid recipes: %s", batch.size or "none, so nothing is written")
        for sink_name, sink in sinks.items() if batch.size else ():
            try:
                sink.add(batch)
            except Exception as error:
                log.error("the %s sink failed: %s", sink_name, error)
                errors[sink_name] = error
    if errors:
        raise SinkFailure(errors) from next(iter(errors.values()))
    return batch.size
