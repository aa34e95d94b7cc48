"""Scheduled job that publishes landed API responses and ingests them in weekly batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    to_date,
)

from stockpot.functions.periods import week_start
from stockpot.ingest.job import Bounded, run_ingest
from stockpot.ingest.publish import fetch_time, publish_fetches, published_records
from stockpot.ingest.responses import read_fetches
from stockpot.search.stored_index import StoredIndex
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.sources.topic import Topic


def weekly_batch_id(timestamp: Column | str) -> Column:
    """Return the weekly batch ID: the UTC week's start date (Sunday) as ``yyyy-MM-dd``."""
    return week_start(timestamp).cast("string")


def run_refresh(
    responses: DataFrame,
    defaults: DataFrame,
    topic: Topic,
    lake: Lake,
    catalog: Catalog,
    index: StoredIndex | None = None,
) -> None:
    """Publish ``responses`` to the topic and ingest it into the sinks. Safe to retry."""
    publish_fetches(responses, defaults, topic)
    mode = Bounded(weekly_batch_id(coalesce(fetch_time(), "msg_ts")))
    run_ingest(topic, lake, catalog, mode, index)


def refresh_report(
    responses: DataFrame, topic: Topic, lake: Lake, catalog: Catalog
) -> DataFrame:
    """Report fetch counts and topic, lake and catalog record counts for each week with a fetch."""
    batch_id = weekly_batch_id("fetched_at").alias("batch_id")
    fetch_counts = (
        read_fetches(responses)
        .groupBy(batch_id)
        .agg(
            count("*").alias("fetches"),
            count_if(~col("succeeded")).alias("fallback_fetches"),
        )
    )
    topic_counts = (
        published_records(topic).groupBy(batch_id).agg(count("*").alias("published"))
    )
    lake_counts = lake.read().groupBy("batch_id").agg(count("*").alias("lake_rows"))
    catalog_counts = (
        catalog.read()
        .groupBy("batch_id")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct("id").alias("distinct_ids"),
            count_if(isnull("ingredients")).alias("null_ingredients"),
        )
    )
    report = fetch_counts
    for counts in (topic_counts, lake_counts, catalog_counts):
        report = report.join(counts, "batch_id", "left")
    return report.fillna(0).select(
        to_date("batch_id").alias("week_start"), *report.columns[1:]
    )
