"""Start streaming queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockpot.scratch import materialize, short_lived_tables


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` and call ``handle`` with each non-empty micro-batch and its batch ID.

    Each batch is computed exactly once, as stateful operators require, however often ``handle``
    reads it. After a failure, the last batch is replayed with the same batch ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        if not materialized_df.isEmpty():
            with short_lived_tables(materialized_df.sparkSession):
                handle(materialized_df, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", checkpoint).start()
