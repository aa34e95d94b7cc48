"""DataFrame helpers for grouping and joining on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    max_by,
    row_number,
    struct,
)

from stockpot.scratch import materialize_table

# Broadcast threshold. This many numeric keys take tens of megabytes per executor.
BROADCAST_KEYS = 2_000_000


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a skewed group stays small.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = rows.withColumn("rank", rank).where(col("rank") <= k)
    return ranked_df.withColumn("rank", col("rank").cast("bigint"))


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row of each group by ``order``, with any group-level ``aggregates``.

    With map-side partial aggregation, a skewed group shuffles only one row per task.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("newest")
    agg_exprs = (column.alias(name) for name, column in aggregates.items())
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "newest.*", *aggregates)
    )


def join_skewed(
    rows: DataFrame, summary_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a ``summary_df`` with few rows per key.

    Spark does not split a hot key when the other side comes straight from grouping by that key.
    Once the summary is materialized, it is broadcast if it is small enough. Otherwise both sides
    are shuffled and the hot key's rows are split across many tasks.
    """
    return rows.join(materialize_table(summary_df, "summary"), on, how)


def join_skewed_narrow(
    rows: DataFrame, summary_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Like :func:`join_skewed`, for narrow ``rows`` where a shuffle is cheaper than a table write.

    Passing the summary through a generator hides its partitioning from the optimizer. Both sides
    are then reshuffled, which lets Spark split a hot key.
    """
    return rows.join(summary_df.select(inline(array(struct("*")))), on, how)


def prepare_key_filter(keys_df: DataFrame) -> DataFrame:
    """Prepare the numeric keys in ``keys_df`` for a semi or anti join with a wide table.

    The keys are materialized and counted. Up to ``BROADCAST_KEYS`` they are broadcast, which avoids
    shuffling the wide table; beyond that, the join shuffles.
    """
    keys_df = materialize_table(keys_df, "keys")
    return broadcast(keys_df) if keys_df.count() <= BROADCAST_KEYS else keys_df


def add_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a regular column's expression into each filter or join condition.
    The optimizer does not inline the output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
