"""Skew-tolerant running aggregates and lag/lead lookups within groups of any size.

A plain window sends a whole group to one task. Here rows are first range-partitioned by
``(keys, order)`` into slices of about equal size, so a skewed group spans many partitions. Windows
then run within each slice, and one summary row per slice carries the running state to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from stockpot.operators.rows import join_skewed
from stockpot.scratch import materialize

SLICE_COLUMN = "slice"

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Fold = tuple[Callable[[Column | str], Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows, grouped by ``keys`` and unique on ``order`` within each group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``rows`` so that each partition is one sorted slice.

        If ``keys`` is empty, the whole table is treated as one group.
        """
        if not keys:
            rows = rows.withColumn("whole_table", lit(True))
            keys = ["whole_table"]
        sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        return cls(
            materialize(sorted_df.withColumn(SLICE_COLUMN, spark_partition_id())),
            keys,
            order,
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows, so that subsequent aggregates see only those matching ``condition``."""
        return replace(self, rows=materialize(self.rows.where(condition)))

    def preceding(self, **folds: Fold) -> OrderedGroups:
        """Add each aggregate over the group's preceding rows. It is null for the first row."""
        return self._scan(folds, asc)

    def following(self, **folds: Fold) -> OrderedGroups:
        """Add each aggregate over the group's following rows. It is null for the last row."""
        return self._scan(folds, desc)

    def row(self, *columns: str) -> Column:
        """Return a struct of the ``order`` columns and ``columns`` that sorts like the rows.

        Its maximum over the preceding rows is the previous row (lag), and its minimum over the
        following rows is the next row (lead).
        """
        return struct(*self.order, *columns)

    def _scan(
        self, folds: dict[str, Fold], direction: Callable[[str], Column]
    ) -> OrderedGroups:
        def build_running_aggs(partition_cols: Sequence[str], order: Sequence[Column]):
            window = Window.partitionBy(*partition_cols).orderBy(*order)
            frame = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: agg_fn(name).over(frame) for name, (agg_fn, _) in folds.items()
            }

        slice_keys = [*self.keys, SLICE_COLUMN]
        input_df = self.rows.withColumns(
            {name: value for name, (_, value) in folds.items()}
        )
        carry_df = (
            input_df.groupBy(*slice_keys)
            .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in folds.items()))
            .withColumns(build_running_aggs(self.keys, [direction(SLICE_COLUMN)]))
            .dropna(how="all", subset=list(folds))
        )
        carry_first_order = [desc("carried"), *map(direction, self.order)]
        result_df = (
            input_df.withColumn("carried", lit(False))
            .unionByName(
                carry_df.withColumn("carried", lit(True)), allowMissingColumns=True
            )
            .withColumns(build_running_aggs(slice_keys, carry_first_order))
            .where(~col("carried"))
            .drop("carried")
        )
        return replace(self, rows=result_df)


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given ``order``, without moving all rows to one partition."""
    counted_df = (
        OrderedGroups.of(rows, [], order).preceding(earlier=(F.sum, lit(1))).rows
    )
    return counted_df.select(
        *rows.columns, (zeroifnull("earlier") + 1).alias(output_col)
    )


def find_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return the first row of each maximal run of equal ``value_col`` values (gaps and islands).

    Adds ``run`` (its 1-based number in the group), ``length``, ``previous`` (the row before the
    run) and ``next`` (the row after it). The last two are null at group boundaries.
    """
    groups = OrderedGroups.of(rows, keys, order)
    group_sizes_df = groups.rows.groupBy(*groups.keys).agg(
        count("*").alias("group_size")
    )
    lagged = groups.preceding(
        previous=(F.max, groups.row(value_col)), earlier=(F.sum, lit(1))
    )
    continues_run = col("previous").isNotNull() & col(value_col).eqNullSafe(
        col("previous")[value_col]
    )
    run_starts = (
        lagged.where(~continues_run)
        .following(next=(F.min, groups.row("earlier")))
        .preceding(run=(F.sum, lit(1)))
    )
    run_length = coalesce("next.earlier", "group_size") - zeroifnull("earlier")
    run_number = zeroifnull("run") + 1
    return join_skewed(run_starts.rows, group_sizes_df, list(groups.keys)).select(
        *rows.columns,
        run_number.alias("run"),
        run_length.alias("length"),
        "previous",
        "next",
    )


def fold_past_events(
    rows: DataFrame,
    order: tuple[str, str],
    events: DataFrame,
    event_time: str,
    keys: Sequence[str],
    **folds: Fold,
) -> DataFrame:
    """Add point-in-time aggregates over events with the same ``keys`` at or before each row's time.

    ``order`` names the time column and a tiebreaker for rows with equal keys and time. Rows and
    events are unioned into one timeline, which avoids a range join between them.
    """
    return _aggregate_events(
        OrderedGroups.preceding, rows, order, events, event_time, keys, folds
    )


def fold_later_events(
    rows: DataFrame,
    order: tuple[str, str],
    events: DataFrame,
    event_time: str,
    keys: Sequence[str],
    **folds: Fold,
) -> DataFrame:
    """Like :func:`fold_past_events`, but aggregate the events strictly after each row's time."""
    return _aggregate_events(
        OrderedGroups.following, rows, order, events, event_time, keys, folds
    )


def _aggregate_events(
    scan_fn, rows, order, events, event_time, keys, folds
) -> DataFrame:
    time_col, row_id_col = order
    event_aggs_df = events.groupBy(*keys, col(event_time).alias(time_col)).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in folds.items())
    )
    # Events have a null ``row_id_col``, so they sort before rows with the same timestamp.
    timeline = OrderedGroups.of(
        rows.unionByName(event_aggs_df, allowMissingColumns=True), keys, order
    )
    merge_folds = {name: (agg_fn, col(name)) for name, (agg_fn, _) in folds.items()}
    aggregated_df = scan_fn(timeline, **merge_folds).rows
    return aggregated_df.where(isnotnull(row_id_col)).select(*rows.columns, *folds)
