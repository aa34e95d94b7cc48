"""Reports on topic contents, offset gaps and catalog indexing lag."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from stockpot.functions.periods import week_start
from stockpot.ingest.messages import message_text, parse_messages
from stockpot.operators.ordered import OrderedGroups
from stockpot.operators.rows import join_skewed
from stockpot.schemas import MESSAGE_KEY
from stockpot.scratch import materialize
from stockpot.sources.lake import Lake
from stockpot.sources.topic import deduplicate_messages

SIZE_PERCENTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def message_positions(topic_df: DataFrame) -> DataFrame:
    """Return the topic position, timestamp and size of each delivered message."""
    size = length("msg_value").cast("bigint").alias("value_bytes")
    return topic_df.select(
        *MESSAGE_KEY, "msg_ts", isnotnull("msg_key").alias("has_key"), size
    )


def message_listing(topic_df: DataFrame) -> DataFrame:
    """Return every distinct message, valid or not, with its decoded ``text`` and size."""
    return deduplicate_messages(topic_df).select(
        *MESSAGE_KEY,
        message_text().alias("text"),
        length("msg_value").cast("bigint").alias("value_bytes"),
        is_valid_utf8(col("msg_value").cast("string")).alias("valid_utf8"),
    )


def listing_totals(listing: DataFrame) -> DataFrame:
    """Aggregate a :func:`message_listing` by partition, adding a ``total`` row even if empty."""
    metrics = {
        "messages": count("*"),
        "null_values": count_if(isnull("value_bytes")),
        "undecodable": count_if(~col("valid_utf8")),
        "value_bytes": zeroifnull(F.sum("value_bytes")),
    }
    scope = col("msg_partition").cast("string").alias("scope")
    subtotals = listing.groupBy(scope).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    total_exprs = (zeroifnull(F.sum(name)).alias(name) for name in metrics)
    return subtotals.unionByName(
        subtotals.agg(lit("total").alias("scope"), *total_exprs)
    )


def offset_gaps(topic_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    offsets = deduplicate_messages(topic_df.select(*MESSAGE_KEY, "msg_ts"))
    groups = OrderedGroups.of(offsets, ["topic", "msg_partition"], ["msg_offset"])
    return (
        groups.preceding(previous=(F.max, col("msg_offset")))
        .rows.where("previous + 1 < msg_offset")
        .selectExpr(
            "topic",
            "msg_partition",
            "previous + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous - 1 AS missing",
            "msg_ts AS resumed_at",
        )
    )


def index_lag(topic_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the valid messages per partition that are ``indexed``, ``pending`` and ``skipped``.

    A pending message also counts as skipped if a later offset in its partition is indexed.
    """
    indexed_keys = documents.select("doc_key", lit(True).alias("stored"))
    is_valid = col("id").isNotNull()
    messages = materialize(
        parse_messages(deduplicate_messages(topic_df))
        .join(indexed_keys, "doc_key", "left")
        .select(
            "msg_partition",
            "msg_offset",
            "msg_ts",
            (is_valid & isnotnull("stored")).alias("indexed"),
            (is_valid & isnull("stored")).alias("pending"),
        )
    )
    max_indexed_offsets = messages.groupBy("msg_partition").agg(
        F.max(when(col("indexed"), col("msg_offset"))).alias("front")
    )
    is_pending = col("pending")
    return (
        join_skewed(messages, max_indexed_offsets, "msg_partition", "left")
        .groupBy("msg_partition")
        .agg(
            count("*").alias("messages"),
            count_if("indexed").alias("indexed"),
            count_if(is_pending).alias("pending"),
            count_if(is_pending & (col("msg_offset") < col("front"))).alias("skipped"),
            F.min(when(is_pending, col("msg_ts"))).alias("oldest_pending_ts"),
        )
    )


def lake_batch_report(topic_df: DataFrame, batch_id: Column, lake: Lake) -> DataFrame:
    """Return message and lake line counts per batch, and whether the batch exists in the lake."""
    batches = deduplicate_messages(topic_df).groupBy(batch_id.alias("batch_id"))
    line_counts = (
        lake.read()
        .groupBy("batch_id")
        .agg(
            count("*").alias("lake_lines"),
            count("ingredients").alias("lines_with_ingredients"),
        )
    )
    lake_batch_ids = pa.table({"batch_id": pa.array(lake.batch_ids(), pa.string())})
    written_df = topic_df.sparkSession.createDataFrame(lake_batch_ids).withColumn(
        "written", lit(True)
    )
    return (
        batches.agg(count("*").alias("messages"))
        .join(line_counts, "batch_id", "left")
        .join(written_df, "batch_id", "left")
        .fillna(0)
        .fillna(False)
    )


def weekly_message_sizes(topic_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return approximate weekly message size percentiles, with rank error <= ``1 / accuracy``."""
    size = length("msg_value").cast("bigint").alias("size")
    sizes = deduplicate_messages(
        topic_df.select(*MESSAGE_KEY, "msg_ts", size).dropna(subset="size")
    )
    weekly_stats = sizes.groupBy(week_start("msg_ts").alias("week_start")).agg(
        count("*").alias("messages"),
        F.max("size").alias("max_bytes"),
        percentile_approx("size", list(SIZE_PERCENTILES.values()), accuracy).alias(
            "sizes"
        ),
    )
    percentiles = (
        col("sizes")[index].alias(name) for index, name in enumerate(SIZE_PERCENTILES)
    )
    return weekly_stats.select("week_start", "messages", "max_bytes", *percentiles)
