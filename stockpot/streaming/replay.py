"""Replay a stored table through a streaming job as a sequence of micro-batches.

A replay backfills a streaming job from a landed log using the same code that runs in production.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile_approx,
    size,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.scratch import new_scratch_path
from stockpot.sources import files
from stockpot.sources.topic import FileTopic

MIN_PARTS = 3

# Each part is processed as one micro-batch.
ROWS_PER_PART = 50_000_000

# Minimum rows per state partition, to amortize the files each one commits in every micro-batch.
_ROWS_PER_STATE_PARTITION = 10_000


@dataclass(frozen=True)
class Replay:
    """A table split into staged ``parts``, each moved to an inbox directory on delivery."""

    spark: SparkSession
    folder: str
    schema: str
    parts: int
    rows: int

    @classmethod
    def as_stored(cls, table: DataFrame) -> Replay:
        """Replay a Parquet table ordered by file path and row index, preserving late arrivals."""
        with_metadata_df = table.select(
            "*", "_metadata.file_path", "_metadata.row_index"
        )
        row_count = table.count()
        # This unpartitioned window processes only one row per file.
        row_offset = F.sum("count").over(Window.orderBy("file_path")) - col("count")
        offsets_df = (
            with_metadata_df.groupBy("file_path")
            .count()
            .select("file_path", row_offset.alias("earlier"))
        )
        part = expr(
            f"(earlier + row_index) * {_part_count(row_count)} div {row_count or 1} AS part"
        )
        return cls._stage(
            with_metadata_df.join(offsets_df, "file_path").select(*table.columns, part),
            row_count,
        )

    @classmethod
    def by_time(cls, table: DataFrame, event_time_col: str) -> Replay:
        """Replay a table in event-time order. Rows with equal timestamps are in the same part."""
        row_count = table.count()
        event_micros = unix_micros(event_time_col)
        num_parts = _part_count(row_count)
        quantiles = [part / num_parts for part in range(1, num_parts)]
        boundaries = table.select(
            percentile_approx(event_micros, quantiles, 100 * num_parts)
        ).first()[0] or [0]
        part = size(F.filter(lit(boundaries), lambda boundary: boundary < event_micros))
        return cls._stage(table.withColumn("part", part), row_count)

    @classmethod
    def _stage(cls, table: DataFrame, row_count: int) -> Replay:
        """Write ``table`` to a staging directory, partitioned by ``part``."""
        replay_path = new_scratch_path(table.sparkSession, "replay")
        table.write.partitionBy("part").parquet(f"{replay_path}/waiting")
        files.make_folder(table.sparkSession, f"{replay_path}/inbox")
        schema = table.drop("part").schema.toDDL()
        return cls(
            table.sparkSession, replay_path, schema, _part_count(row_count), row_count
        )

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/inbox")

    def topic(self) -> FileTopic:
        """Return the delivered rows of a replayed message log as a topic."""
        return FileTopic(self.spark, f"{self.folder}/inbox")

    def lateness(self, event_time_col: str) -> str:
        """Compute a watermark delay that drops no rows. Call this before delivering any part."""
        reader = self.spark.read.schema(f"{self.schema}, part int")
        staged_df = reader.parquet(f"{self.folder}/waiting")
        event_seconds = unix_seconds(event_time_col)
        time_ranges = (
            staged_df.groupBy("part")
            .agg(F.min(event_seconds), F.max(event_seconds))
            .collect()
        )
        latest_ts, delay = -math.inf, 0
        for _, min_ts, max_ts in sorted(time_ranges):
            latest_ts, delay = max(latest_ts, max_ts), max(delay, latest_ts - min_ts)
        return f"{delay + 1} seconds"

    def deliver(self, part: int) -> None:
        """Atomically move a part to the inbox, skipping it if empty or already delivered."""
        staged_path = f"{self.folder}/waiting/part={part}"
        if files.exists(self.spark, staged_path):
            files.rename(self.spark, staged_path, f"{self.folder}/inbox/{part}")


def feed_micro_batches(
    query: StreamingQuery, parts: Iterable[int], *replays: Replay
) -> None:
    """Deliver ``parts`` to a running query, one micro-batch each, and then stop it."""
    try:
        for part in parts:
            for replay in replays:
                replay.deliver(part)
            # The first call can return early if a source poll began just before the delivery.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()


def run_replay(
    start_query: Callable[[], StreamingQuery], *replays: Replay, restart: bool = False
) -> None:
    """Run a job over all parts of ``replays``. With ``restart``, stop halfway and resume."""
    num_parts = max(replay.parts for replay in replays)
    midpoint = (num_parts + 1) // 2
    for parts in (
        (range(midpoint), range(midpoint, num_parts))
        if restart
        else (range(num_parts),)
    ):
        feed_micro_batches(start_query(), parts, *replays)


def run_stateful_replay(
    start_query: Callable[[], StreamingQuery], *replays: Replay, restart: bool = False
) -> None:
    """Run a stateful job with :func:`run_replay`, sizing state store partitions to the input."""
    spark = replays[0].spark
    rows_per_batch = sum(replay.rows // replay.parts for replay in replays)
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        rows_per_batch // _ROWS_PER_STATE_PARTITION,
    )
    conf = spark.conf
    conf_key = "spark.sql.shuffle.partitions"

    def start_with_partition_limit() -> StreamingQuery:
        original_partitions = conf.get(conf_key)
        conf.set(conf_key, min(int(original_partitions), max_partitions))
        try:
            return start_query()
        finally:
            conf.set(conf_key, original_partitions)

    run_replay(start_with_partition_limit, *replays, restart=restart)


def _part_count(row_count: int) -> int:
    return max(MIN_PARTS, math.ceil(row_count / ROWS_PER_PART))
