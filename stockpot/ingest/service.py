"""End-to-end weekly pipeline: answer requests from the stored index, then ingest new recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stockpot.chat.replies import reply_to_requests
from stockpot.ingest.job import ingest_messages
from stockpot.ingest.refresh import weekly_batch_id
from stockpot.scratch import new_scratch_path, short_lived_tables
from stockpot.search.stored_index import StoredIndex
from stockpot.sources import files
from stockpot.sources.batch_tables import AppendTable
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake

DATED_REPLY = (
    "request_id bigint, user_id bigint, visible_docs bigint, "
    "doc_key string, id int, score double, reply string"
)


def serve_weeks(
    requests: DataFrame,
    messages: DataFrame,
    lake: Lake,
    catalog: Catalog,
    index: StoredIndex,
    reply_table: AppendTable,
) -> None:
    """For each week in order, reply to its ``requests`` and then ingest its ``messages``.

    Replies follow the ``DATED_REPLY`` schema and use only documents ingested in earlier weeks,
    whose count is recorded in ``visible_docs``.
    """
    spark = requests.sparkSession
    weekly_requests = _partition_by_week(requests, "requested_at")
    weekly_messages = _partition_by_week(messages, "msg_ts")
    for batch_number, week in enumerate(
        sorted(weekly_requests.keys() | weekly_messages.keys())
    ):
        if week in weekly_requests:
            with short_lived_tables(spark):
                replies = reply_to_requests(
                    weekly_requests[week], catalog.read(), index
                )
                indexed_count = lit(index.members.count()).cast("bigint")
                reply_table.append(
                    replies.withColumn("visible_docs", indexed_count), batch_number
                )
        if week in weekly_messages:
            ingest_messages(weekly_messages[week], week, lake, catalog, index)


def _partition_by_week(df: DataFrame, timestamp_col: str) -> dict[str, DataFrame]:
    """Write ``df`` partitioned by week and return a DataFrame per partition to avoid full scans."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "weeks")
    df.withColumn("week", weekly_batch_id(timestamp_col)).write.partitionBy(
        "week"
    ).parquet(path)
    return {
        name.removeprefix("week="): spark.read.schema(df.schema).parquet(
            f"{path}/{name}"
        )
        for name in files.list_names(spark, path)
    }
