"""Streaming views of requests: trending groceries and follow-up checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.functions.names import grocery_names
from stockpot.functions.periods import period_number, seconds_between
from stockpot.operators.rows import top_k_per_group
from stockpot.sources.batch_tables import AppendTable, UpsertTable
from stockpot.streaming.sinks import for_each_batch
from stockpot.streaming.watermarks import apply_watermark


def trend_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of top groceries per seven-day window, ranked by request count."""
    schema = "window_start timestamp, rank bigint, grocery string, requests bigint"
    return UpsertTable(spark, path, schema, key=("window_start", "rank"))


def track_trending_groceries(
    requests: DataFrame,
    table: UpsertTable,
    checkpoint: str,
    lateness: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the top ``k`` groceries by request count over a seven-day window sliding daily.

    Counts only increase, so a window's new top k comes from its old top k and the updated counts.
    """

    def update_rankings(updates_df: DataFrame, batch_id: int) -> None:
        top_k_df = table.read(
            before=batch_id, matching=updates_df.select("window_start")
        ).drop("rank")
        candidates_df = (
            updates_df.unionByName(top_k_df)
            .groupBy("window_start", "grocery")
            .agg(F.max("requests").alias("requests"))
        )
        ranked_df = top_k_per_group(
            candidates_df, ["window_start"], [desc("requests"), "grocery"], k
        )
        table.upsert(ranked_df, batch_id)

    counts_df = (
        apply_watermark(requests, "requested_at", lateness)
        .select("requested_at", explode(grocery_names("groceries")).alias("grocery"))
        .groupBy(window("requested_at", "7 days", "1 day"), "grocery")
        .agg(count("*").alias("requests"))
        .select(col("window.start").alias("window_start"), "grocery", "requests")
    )
    return for_each_batch(counts_df, checkpoint, update_rankings, output_mode="update")


def followup_log(spark: SparkSession, path: str) -> AppendTable:
    """Return the log with one row per request (null ``check_id``) and one per follow-up check."""
    schema = "request_id bigint, user_id bigint, check_id bigint, delay_seconds double"
    return AppendTable(spark, path, schema)


def log_followups(
    requests: DataFrame,
    checks: DataFrame,
    log: AppendTable,
    checkpoint: str,
    lateness: tuple[str | None, str | None] = (None, None),
    within_seconds: int = 1800,
    lanes: int = 8,
) -> StreamingQuery:
    """Join each request to the same user's checks in the following ``within_seconds``.

    Either side may arrive first. ``lateness`` holds the watermark delays for requests and checks.
    The join key includes a time bucket as well as the user, spreading a skewed user across tasks.
    For bursts within a bucket, checks are salted into ``lanes`` and requests replicated to each.
    """
    requests_df = apply_watermark(requests, "requested_at", lateness[0])
    time_bucket = period_number("requested_at", within_seconds)
    replicated_requests_df = requests_df.select(
        "request_id",
        "user_id",
        "requested_at",
        explode(array(time_bucket, time_bucket + 1)).alias("period"),
    ).withColumn("lane", explode(sequence(lit(0), lit(lanes - 1))))
    salted_checks_df = apply_watermark(checks, "checked_at", lateness[1]).select(
        "check_id",
        "user_id",
        "checked_at",
        period_number("checked_at", within_seconds).alias("period"),
        pmod(F.hash("check_id"), lit(lanes)).alias("lane"),
    )
    delay = seconds_between("requested_at", "checked_at").alias("delay_seconds")
    matched_df = (
        replicated_requests_df.join(salted_checks_df, ["user_id", "period", "lane"])
        .where("checked_at >= requested_at")
        .where(f"checked_at <= requested_at + INTERVAL {within_seconds} SECONDS")
        .select("request_id", "user_id", "check_id", delay)
    )
    entries_df = matched_df.unionByName(
        requests_df.select("request_id", "user_id"), allowMissingColumns=True
    )
    return for_each_batch(entries_df, checkpoint, log.append)


def resolve_followups(log: AppendTable) -> DataFrame:
    """Return all request-check pairs so far, plus one row for each unmatched request."""
    entries_df = log.read()
    matched_df = entries_df.where(isnotnull("check_id"))
    return matched_df.unionByName(
        entries_df.join(matched_df, "request_id", "left_anti")
    )
