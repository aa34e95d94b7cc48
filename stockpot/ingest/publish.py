"""Publish recipes and fetched records to the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
)

from stockpot.ingest.messages import message_text
from stockpot.ingest.responses import read_fetches
from stockpot.schemas import RECIPE_FIELDS
from stockpot.sources.topic import Topic, get_header, build_headers

# Number of salt buckets for joining failed fetches to the replicated default recipes.
_DEFAULT_COPIES = 64


def publish_recipes(recipes: DataFrame, topic: Topic) -> None:
    """Publish each row as a JSON message containing the four recipe fields."""
    value = _recipe_json().cast("binary")
    topic.publish(
        recipes.select(value.alias("msg_value"), build_headers().alias("msg_headers"))
    )


def records_or_defaults(responses: DataFrame, defaults: DataFrame) -> DataFrame:
    """Return each fetch's records, falling back to all default recipes if it has none.

    Output columns are ``fetch_id``, ``fetched_at``, ``from_default``, ``pos`` and ``record``.
    Default recipes use their ``slot`` as ``pos``.
    """
    fetched = transform(
        "records",
        lambda record, pos: struct(
            pos.cast("bigint").alias("pos"), record.alias("record")
        ),
    )
    default = array(struct(col("slot").alias("pos"), _recipe_json().alias("record")))
    default_salt = explode(sequence(lit(0), lit(_DEFAULT_COPIES - 1)))
    salted_defaults = defaults.select(
        default_salt.alias("copy"), default.alias("default")
    )
    # Successful fetches get negative salts, which avoid skew and never match a default recipe.
    id_hash = F.hash("fetch_id")
    succeeded = col("succeeded")
    salt = when(succeeded, id_hash.bitwiseOR(-(1 << 31))).otherwise(
        pmod(id_hash, _DEFAULT_COPIES)
    )
    fetches = (
        read_fetches(responses)
        .withColumn("copy", salt)
        .join(salted_defaults, "copy", "left")
    )
    records = inline(when(succeeded, fetched).otherwise(col("default")))
    return fetches.select(
        "fetch_id", "fetched_at", (~succeeded).alias("from_default"), records
    )


def publish_fetches(responses: DataFrame, defaults: DataFrame, topic: Topic) -> None:
    """Publish the output of :func:`records_or_defaults`, skipping records already in the topic.

    Headers identify each message's source fetch, so a retry completes an interrupted run without
    publishing duplicates.
    """
    unpublished = records_or_defaults(responses, defaults).join(
        published_records(topic), ["fetch_id", "pos"], "left_anti"
    )
    headers = build_headers(
        fetch_id=col("fetch_id"),
        fetched_at=unix_micros("fetched_at"),
        pos=col("pos"),
        from_default=col("from_default"),
    )
    value = col("record").cast("binary")
    topic.publish(
        unpublished.select(value.alias("msg_value"), headers.alias("msg_headers"))
    )


def published_records(topic: Topic) -> DataFrame:
    """Read records sent by :func:`publish_fetches`, in the :func:`records_or_defaults` schema."""
    records = topic.read().select(
        get_header("fetch_id").try_cast("bigint").alias("fetch_id"),
        fetch_time().alias("fetched_at"),
        get_header("from_default").try_cast("boolean").alias("from_default"),
        get_header("pos").try_cast("bigint").alias("pos"),
        message_text().alias("record"),
    )
    return records.where(col("fetch_id").isNotNull())


def fetch_time() -> Column:
    """Return the ``fetched_at`` header as a timestamp, or null for other producers' messages."""
    return timestamp_micros(get_header("fetched_at").try_cast("bigint"))


def _recipe_json() -> Column:
    return to_json(struct(*RECIPE_FIELDS), {"ignoreNullFields": "false"})
