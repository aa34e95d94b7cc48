"""Parquet tables written in numbered batches, which makes replaying a batch idempotent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockpot.operators.rows import latest
from stockpot.sources import files


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, batch: int) -> None:
        """Append ``df`` unless this batch number has already been written.

        Only the latest batch is ever replayed. Repeating an older number means a stream was started
        with a new checkpoint on an existing table, so this raises instead of silently losing rows.
        """
        if (
            not files.write_if_absent(df, self._folder(batch))
            and batch < self.batches()[-1]
        ):
            raise ValueError(f"{self.path} already holds batches after {batch}")

    def batches(self) -> list[int]:
        """List the stored batch numbers in ascending order."""
        dir_names = files.list_names(self.spark, self.path)
        return [int(dir_name.removeprefix("batch-")) for dir_name in dir_names]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered lower than ``before``."""
        return self.read_batches(
            [b for b in self.batches() if before is None or b < before]
        )

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the rows of the given batches."""
        if not batches:
            return files.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch-{batch:012d}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, supporting inserts, updates and deletes.

    Each batch writes only its changed rows. A full snapshot is written every ``snapshot_every``
    batches, which bounds how much a reader has to merge. Cleanup of old files is left to the
    storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 32

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert ``df`` unless this batch number has already been written.

        ``df`` must have at most one row per key. An optional ``deleted`` column flags keys to delete.
        """
        self._changes.append(
            df.withColumn("changed_in", lit(batch).cast("bigint")), batch
        )
        _, pending_batches = self._parts(before=batch + 1)
        if len(pending_batches) >= self.snapshot_every:
            self._snapshots.append(self.read(before=batch + 1), batch)

    def next_batch(self) -> int:
        """Return the highest stored batch number plus one, or 0 if there are no batches."""
        return max(self._changes.batches(), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch number ``before``.

        ``matching`` is an optional filter on a subset of the key columns, applied before the merge.
        """
        snapshot_batches, pending_batches = self._parts(before)
        snapshot = self._snapshots.read_batches(snapshot_batches)
        changes = self._changes.read_batches(pending_batches)
        if matching is not None:
            key_filter = matching.distinct()
            snapshot = snapshot.join(
                key_filter, key_filter.columns, "left_semi"
            ).select(snapshot.columns)
            changes = changes.join(key_filter, key_filter.columns, "left_semi")
        if len(pending_batches) > 1:
            changes = latest(changes, self.key, ["changed_in"])
        unchanged = snapshot.join(changes, list(self.key), "left_anti").select(
            snapshot.columns
        )
        return unchanged.unionByName(
            changes.where("deleted IS NOT TRUE").select(snapshot.columns)
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes after it."""
        snapshots, changes = (
            [batch for batch in table.batches() if before is None or batch < before]
            for table in (self._snapshots, self._changes)
        )
        return snapshots[-1:], [
            batch for batch in changes if batch > max(snapshots, default=-1)
        ]

    @property
    def _changes(self) -> AppendTable:
        schema = f"{self.schema}, changed_in bigint, deleted boolean"
        return AppendTable(self.spark, f"{self.path}/changes", schema)

    @property
    def _snapshots(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/snapshots", self.schema)
