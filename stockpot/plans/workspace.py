"""Isolated scratch storage for queries that write data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockpot.scratch import new_scratch_path
from stockpot.search.stored_index import StoredIndex
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.sources.topic import FileTopic


@dataclass(frozen=True)
class Workspace:
    """A directory for one run's topic, lake, catalog, index, checkpoint and output tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> Workspace:
        """Create an empty workspace under the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    @property
    def topic(self) -> FileTopic:
        return FileTopic(self.spark, self.path("topic"))

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.path("lake"))

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self.path("catalog"))

    @property
    def index(self) -> StoredIndex:
        return StoredIndex(self.spark, self.path("index"))

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")
