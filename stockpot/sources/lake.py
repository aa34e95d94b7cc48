"""The data lake: recipes stored as JSON Lines, partitioned by batch."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, zeroifnull

from stockpot.schemas import RECIPE_SCHEMA, RECIPE_FIELDS
from stockpot.sources import files
from stockpot.sources.weekly import Batch, WeeklyTable, published_week

_SCHEMA = f"{RECIPE_SCHEMA}, batch_id string, part string"
_KEYS_SCHEMA = "doc_key string, batch_id string, published_at timestamp"


@dataclass(frozen=True)
class Lake:
    """A lake at any location that Spark can write to, such as an object store bucket.

    Records are partitioned as ``batch_id=ID/part=PART``. They do not identify their source message,
    so ingested keys are tracked in the hidden ``_keys`` directory.
    """

    spark: SparkSession
    path: str

    def add(self, batch: Batch) -> None:
        """Write the batch's new documents. Idempotent: replaying a batch writes no files.

        A ``part`` is named after its week and the number of keys already committed for that batch
        and week. Keys are committed last, so a retry after a crash overwrites only the uncommitted
        partition.
        """
        keys_table = WeeklyTable(self.spark, f"{self.path}/_keys", _KEYS_SCHEMA)
        committed_keys = keys_table.read_weeks(batch.weeks)
        if (new_docs := batch.missing_from(committed_keys)) is None:
            return
        records = new_docs.withColumn("week", published_week())
        offset = lit(0)
        if committed_keys is not None:
            key_counts = committed_keys.groupBy(
                "batch_id", published_week().alias("week")
            ).count()
            records = records.join(key_counts, ["batch_id", "week"], "left")
            offset = zeroifnull("count")
        self.write(records.withColumn("part", concat_ws("-", "week", offset)))
        keys_table.append(new_docs.select("doc_key", "batch_id", "published_at"))

    def write(self, recipes: DataFrame) -> None:
        """Write recipes partitioned by ``batch_id`` and ``part``, overwriting matching partitions.

        If there is no ``part`` column, each batch is written as a single partition.
        """
        part = col("part") if "part" in recipes.columns else lit("whole")
        records = recipes.select(*RECIPE_FIELDS, "batch_id", part.alias("part"))
        write_json_lines(records, self.path, "batch_id", "part")

    def read(self) -> DataFrame:
        """Read every recipe in the lake, with its ``batch_id``."""
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, _SCHEMA).drop("part")
        return self.spark.read.schema(_SCHEMA).json(self.path).drop("part")

    def batch_ids(self) -> list[str]:
        """List the ids of the batches that have data in the lake."""
        dir_names = files.list_names(self.spark, self.path)
        return [unquote(dir_name.removeprefix("batch_id=")) for dir_name in dir_names]


def write_json_lines(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` as JSON Lines using dynamic partition overwrite, omitting null fields."""
    (
        df.write.partitionBy(*partition_cols)
        .mode("overwrite")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=True)
        .json(path)
    )
