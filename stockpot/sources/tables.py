"""Readers for the recipe service's input tables in the landing zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockpot import schemas
from stockpot.sources import files
from stockpot.sources.topic import FileTopic

SCHEMAS = {
    "api_responses": "fetch_id bigint, fetched_at timestamp, http_status int, body string",
    "default_recipes": f"slot bigint, {schemas.RECIPE_SCHEMA}",
    "topic_messages": schemas.LANDED_MESSAGE_SCHEMA,
    "recipe_docs": schemas.DOCUMENT_SCHEMA,
    "lake_objects": "object_name string, written_at timestamp, body string",
    "chat_messages": schemas.CHAT_MESSAGE_SCHEMA,
    "search_requests": schemas.REQUEST_SCHEMA,
    "pantry_checks": (
        "check_id bigint, user_id bigint, checked_at timestamp, doc_key string, have array<string>"
    ),
    "recipe_labels": "doc_key string, meal_type string, prep_minutes int, held_out boolean",
    "diet_rules": "diet string, banned_term string",
    "spelling_reviews": "review_id bigint, spelling_a string, spelling_b string, same_food boolean",
    "cook_swaps": (
        "swap_id bigint, user_id bigint, tried_at timestamp, doc_key string, "
        "ingredient string, stand_in string, accepted boolean"
    ),
}

# Tables smaller than _REPARTITION_MIN_BYTES are not worth a shuffle. Tables with at least
# _ROW_GROUP_BYTES per core already have a row group for every core.
_REPARTITION_MIN_BYTES = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Tables:
    """A directory that holds each table in ``SCHEMAS`` as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its fixed schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning it if needed to use all cores.

        The shuffle is skipped if the table is tiny or its scan already has enough parallelism.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_files, size_bytes = files.get_file_count_and_size(
            self.spark, self.path(name)
        )
        if (
            num_files < num_cores
            and _REPARTITION_MIN_BYTES <= size_bytes < num_cores * _ROW_GROUP_BYTES
        ):
            return df.repartition(num_cores)
        return df

    @property
    def topic(self) -> FileTopic:
        return FileTopic(self.spark, self.path("topic_messages"))

    @property
    def responses(self) -> DataFrame:
        return self.read_spread("api_responses")

    @property
    def defaults(self) -> DataFrame:
        return self.read("default_recipes")

    @property
    def documents(self) -> DataFrame:
        return self.read("recipe_docs")

    @property
    def lake_objects(self) -> DataFrame:
        return self.read_spread("lake_objects")

    @property
    def chat(self) -> DataFrame:
        return self.read("chat_messages")

    @property
    def requests(self) -> DataFrame:
        return self.read("search_requests")

    @property
    def checks(self) -> DataFrame:
        return self.read_spread("pantry_checks")

    @property
    def labels(self) -> DataFrame:
        return self.read("recipe_labels")

    @property
    def diet_rules(self) -> DataFrame:
        return self.read("diet_rules")
