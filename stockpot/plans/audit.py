"""Health and data quality queries for the source, the topic and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockpot.audit import catalog, source, topic
from stockpot.plans.workspace import Workspace
from stockpot.sources.tables import Tables


def topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a listing of all messages and return per-partition and total counts."""
    listing = topic.message_listing(Tables(spark, data_dir).topic.read())
    return topic.listing_totals(
        Workspace.new(spark, "topic-audit").store(listing, "listing")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges missing from the landed log, across all topics."""
    return topic.offset_gaps(Tables(spark, data_dir).read("topic_messages"))


def index_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the catalog's indexing lag for each topic partition."""
    tables = Tables(spark, data_dir)
    return topic.index_lag(tables.topic.read(), tables.documents)


def message_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly percentiles of message size."""
    return topic.weekly_message_sizes(Tables(spark, data_dir).topic.read())


def catalog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of searchable documents."""
    return catalog.document_count(Tables(spark, data_dir).documents)


def catalog_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of five catalog documents."""
    return catalog.sample_documents(Tables(spark, data_dir).documents)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of five catalog documents, each with the total document count."""
    total_docs = catalog_count(spark, data_dir).scalar()
    return catalog_sample(spark, data_dir).withColumn("total_docs", total_docs)


def batch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe count and indexing timestamp of each batch."""
    batches = Tables(spark, data_dir).documents.groupBy("batch_id")
    return batches.agg(
        count("*").alias("recipes"), F.max("indexed_at").alias("indexed_at")
    )


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per batch, the documents missing text needed for search or replies."""
    return catalog.batch_completeness(Tables(spark, data_dir).documents)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in API payloads, including when each was first seen."""
    return source.key_profile(Tables(spark, data_dir).responses)


def fetch_health_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes and new recipe counts by week."""
    return source.weekly_health(Tables(spark, data_dir).responses)


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which every fetch failed."""
    return source.find_outages(Tables(spark, data_dir).responses)
