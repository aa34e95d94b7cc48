"""Message topic sources backed by Kafka or by landed Parquet files.

Both return rows that match ``schemas.LANDED_MESSAGE_SCHEMA``. Reads do not commit offsets,
so an audit never interferes with an ingest job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_element_at,
)

from stockpot.schemas import LANDED_MESSAGE_SCHEMA, MESSAGE_KEY
from stockpot.sources import files

RECIPES_TOPIC = "recipes"

_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "msg_ts_type",
    "key": "msg_key",
    "value": "msg_value",
    "headers": "msg_headers",
}

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Interface for reading from and publishing to a topic."""

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def read_stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append one keyless message for each row of ``msg_value`` and ``msg_headers``."""


@dataclass(frozen=True)
class FileTopic:
    """A topic in a Parquet message log. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    name: str = RECIPES_TOPIC

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return files.create_empty_df(self.spark, LANDED_MESSAGE_SCHEMA)
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages above the current maximum offset, using one topic partition per task."""
        max_offset = self.read().agg(F.max("msg_offset")).first()[0]
        first_offset = 0 if max_offset is None else max_offset + 1
        row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages_df.select(
            lit(self.name).alias("topic"),
            spark_partition_id().alias("msg_partition"),
            (row_index + first_offset).alias("msg_offset"),
            current_timestamp().alias("msg_ts"),
            lit(0).alias("msg_ts_type"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            "msg_headers",
        ).write.mode("append").parquet(self.path)

    def _load(self, reader) -> DataFrame:
        log_df = (
            reader.schema(LANDED_MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        return log_df.where(col("topic") == self.name)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. The session needs the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector, e.g. credentials or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    brokers: str
    name: str = RECIPES_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._load(self.spark.read.option("endingOffsets", "latest"))

    def read_stream(self) -> DataFrame:
        return self._load(self.spark.readStream)

    def publish(self, messages_df: DataFrame) -> None:
        records_df = messages_df.select(
            col("msg_value").alias("value"), col("msg_headers").alias("headers")
        )
        self._connect(records_df.write.mode("append").option("topic", self.name)).save()

    def _load(self, reader) -> DataFrame:
        reader.options(
            subscribe=self.name, startingOffsets="earliest", includeHeaders=True
        )
        return self._connect(reader).load().withColumnsRenamed(_KAFKA_COLUMNS)

    def _connect(self, reader_or_writer):
        options = {"kafka.bootstrap.servers": self.brokers, **self.options}
        return reader_or_writer.format("kafka").options(**options)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset."""
    return messages_df.dropDuplicates(list(MESSAGE_KEY))


def doc_key() -> Column:
    """Build a message's document key, formatted as ``topic:partition:offset``."""
    return concat_ws(":", *MESSAGE_KEY)


def build_headers(**values: Column) -> Column:
    """Build message headers from ``values``, encoding each value as text."""
    return array(
        *(
            struct(
                lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in values.items()
        )
    ).cast("array<struct<key: string, value: binary>>")


def get_header(name: str) -> Column:
    """Return the string value of the last header called ``name``, or null if it is absent."""
    matching_headers = F.filter("msg_headers", lambda header: header["key"] == name)
    return try_element_at(matching_headers, lit(-1))["value"].cast("string")
