"""The catalog: a searchable table with one document per ingested message."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp
from pyspark.sql.types import StructType

from stockpot.schemas import CATALOG_SCHEMA
from stockpot.sources import files
from stockpot.sources.weekly import Batch, WeeklyTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Catalog:
    """An append-only Parquet table keyed by ``doc_key``. Supports a single writer at a time.

    Batches are often only a few dozen rows, so it is partitioned by publication week, not by batch.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has been created. An empty directory does not count."""
        return bool(files.list_names(self.spark, self.path))

    def ensure(self) -> bool:
        """Create the table if it does not exist, and return whether it was created.

        An existing table is never modified. Raises ``ValueError`` if its schema is incompatible.
        """
        if not self.exists():
            self._table.create()
            log.info("created the catalog at %s", self.path)
            return True
        stored_types = {
            column.name: column.dataType.simpleString()
            for column in self.stored_schema()
        }
        stored_types.setdefault("published_at", "timestamp")
        expected_types = files.create_empty_df(self.spark, CATALOG_SCHEMA).dtypes
        conflicts = [
            name for name, dtype in expected_types if stored_types.get(name) != dtype
        ]
        if conflicts:
            raise ValueError(
                f"the table at {self.path} is no catalog: it differs in {conflicts}"
            )
        log.info("the catalog at %s already exists", self.path)
        return False

    def register(self, table: str) -> None:
        """Register the catalog in Spark SQL as ``table``, unless that table already exists."""
        self.ensure()
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(
                table,
                self.path,
                "parquet",
                StructType.fromDDL(CATALOG_SCHEMA),
                recursiveFileLookup="true",
            )

    def stored_schema(self) -> StructType:
        """Return the schema inferred from the table's Parquet files."""
        return self.spark.read.parquet(self.path, recursiveFileLookup=True).schema

    def read(self) -> DataFrame:
        """Read all documents, or return an empty DataFrame if the catalog does not exist."""
        return self._table.read()

    def append(self, documents: DataFrame) -> None:
        """Append documents that are known to be new, creating the table if needed."""
        empty_df = files.create_empty_df(self.spark, CATALOG_SCHEMA)
        aligned_df = empty_df.unionByName(documents, allowMissingColumns=True).select(
            empty_df.columns
        )
        indexed_at = coalesce("indexed_at", current_timestamp())
        self._checked_table.append(aligned_df.withColumn("indexed_at", indexed_at))

    def add(self, batch: Batch) -> None:
        """Append the batch's new documents. Idempotent: replaying a batch writes no files."""
        if (
            new_docs := batch.missing_from(self._checked_table.read_weeks(batch.weeks))
        ) is not None:
            self.append(new_docs)

    @property
    def _table(self) -> WeeklyTable:
        return WeeklyTable(self.spark, self.path, CATALOG_SCHEMA)

    @cached_property
    def _checked_table(self) -> WeeklyTable:
        """The table, created or validated once per instance rather than on every write."""
        self.ensure()
        return self._table
