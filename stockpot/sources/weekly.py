"""Weekly partitioning for looking up existing documents without a full table scan.

All deliveries of a message have the same timestamp. Stores therefore partition their keys by the
week of ``published_at``, and a batch is deduplicated against only the matching partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, collect_set, count, lit

from stockpot.functions.periods import week_start
from stockpot.scratch import materialize_table
from stockpot.sources import files

_UNDATED_PARTITION = "undated"


def published_week() -> Column:
    """Return a document's week partition value, or ``undated`` if ``published_at`` is null."""
    return coalesce(week_start("published_at").cast("string"), lit(_UNDATED_PARTITION))


@dataclass(frozen=True)
class Batch:
    """Materialized ``documents`` with unique keys, plus their row count and week partitions."""

    documents: DataFrame
    size: int
    weeks: Collection[str]

    @classmethod
    def of(cls, documents: DataFrame) -> Batch:
        if "published_at" not in documents.columns:
            documents = documents.withColumn(
                "published_at", lit(None).cast("timestamp")
            )
        observation = Observation()
        size = count("*").alias("size")
        weeks = collect_set(published_week()).alias("weeks")
        materialized_df = materialize_table(
            documents.observe(observation, size, weeks), "batch"
        )
        return cls(
            materialized_df, observation.get["size"], set(observation.get["weeks"])
        )

    def missing_from(self, existing_df: DataFrame | None) -> DataFrame | None:
        """Return documents whose ``doc_key`` is not in ``existing_df``, or None if none are new."""
        new_batch = self
        if existing_df is not None:
            # Semi-join first so Spark can broadcast a small batch's keys and not shuffle the store.
            duplicates_df = existing_df.select("doc_key").join(
                self.documents, "doc_key", "left_semi"
            )
            new_batch = Batch.of(
                self.documents.join(duplicates_df, "doc_key", "left_anti")
            )
        return new_batch.documents if new_batch.size else None


@dataclass(frozen=True)
class WeeklyTable:
    """An append-only Parquet table partitioned by the week of ``published_at``."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame) -> None:
        with_week_df = df.withColumn("week", published_week())
        with_week_df.write.partitionBy("week").mode("append").parquet(self.path)

    def create(self) -> None:
        """Persist the schema in an empty Parquet file that sorts before all data files."""
        empty_df = files.create_empty_df(self.spark, self.schema)
        empty_df.write.mode("append").parquet(f"{self.path}/week=0")

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, self.schema)
        return self._scan(self.path)

    def read_weeks(self, weeks: Collection[str]) -> DataFrame | None:
        """Read partitions that may hold duplicates for ``weeks``, or return None if none exist.

        Undated rows could belong to any week.
        """
        partition_names = {f"week={week}" for week in (*weeks, _UNDATED_PARTITION)}
        paths = [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name in partition_names
            or _UNDATED_PARTITION in weeks
            or not name.startswith("week=")
        ]
        return self._scan(*paths) if paths else None

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
