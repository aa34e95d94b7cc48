"""Watermarking and deduplication for streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def apply_watermark(
    stream_df: DataFrame, event_time_col: str, lateness: str | None
) -> DataFrame:
    """Apply a watermark with a delay of ``lateness``. With ``None``, state is never evicted."""
    return (
        stream_df
        if lateness is None
        else stream_df.withWatermark(event_time_col, lateness)
    )


def deduplicate_stream(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    event_time_col: str,
    lateness: str | None,
) -> DataFrame:
    """Deduplicate a stream by ``key_cols``, within and across micro-batches.

    Duplicates share an event time, and including it in the key lets the watermark evict old state.
    """
    return apply_watermark(stream_df, event_time_col, lateness).dropDuplicates(
        [*key_cols, event_time_col]
    )
