"""Block nested-loop search over weighted term sets in which almost every pair shares a term.

A prefix join replicates a row for each of its terms, and again for each longer prefix. Here a row
is shuffled once, into a bounded-size partition called a *band*. Each task reads one serialized band
per side and returns at most k pairs per left row, so neither rows nor pairs are shuffled per term.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.operators.overlap import Scoring, TermSets, passthrough_columns
from stockpot.operators.screening import TopKScreener
from stockpot.operators.tiles import ROWS_PER_OUTPUT_BATCH
from stockpot.scratch import materialize

# Approximate maximum number of terms per band, summed over all its rows.
LEFT_BAND_TERMS = 1_000_000
RIGHT_BAND_TERMS = 3_000_000

# A small left side is still split across the cores, in bands of at least this many terms.
_TERMS_PER_TASK = 20_000


def term_counts(sets: TermSets) -> tuple[int, int]:
    """Return the total number of terms on the left side and on the right side."""
    left_sizes = sets.left.selectExpr("size(left_terms) AS asked", "0 AS held")
    sizes = left_sizes.union(sets.right.selectExpr("0", "size(right_terms)"))
    return sizes.agg(*(zeroifnull(F.sum(name)) for name in sizes.columns)).first()


def find_top_pairs(
    sets: TermSets,
    counts: tuple[float, float],
    scoring: Scoring,
    k: int,
    resolution: float,
) -> DataFrame:
    """Find candidate pairs for :func:`find_top_dot_products`, like :meth:`TermSets.pairs`.

    ``counts`` is an estimate of :func:`term_counts`, used to size the bands.
    """
    left_cols = passthrough_columns(sets.left)
    right_cols = passthrough_columns(sets.right)
    fields = [
        *sets.left.select(left_cols).schema,
        *sets.right.select(right_cols).schema,
    ]
    schema = (
        StructType(fields).add("overlap", "double").add("score", "double").toNullable()
    )
    arrow_schema = to_arrow_schema(schema)
    score = scoring.score
    tie_breakers = scoring.ties

    def search_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bands in (pair for batch in batches for pair in zip(*batch.columns)):
            left, right = (
                pa.ipc.open_stream(band.as_buffer()).read_all() for band in bands
            )
            right = right.sort_by([(name, "ascending") for name in tie_breakers])
            top_k = TopKScreener(
                left, right, lambda total: score(total, None), k, resolution
            ).best()
            left = left.select(left_cols)
            right = right.select(right_cols)
            for start in range(0, len(top_k[0]), ROWS_PER_OUTPUT_BATCH):
                left_indices, right_indices, *metrics = (
                    array[start : start + ROWS_PER_OUTPUT_BATCH] for array in top_k
                )
                arrays = [
                    *left.take(left_indices).columns,
                    *right.take(right_indices).columns,
                    *metrics,
                ]
                yield from pa.table(arrays, arrow_schema.names).cast(
                    arrow_schema
                ).to_batches()

    num_left_terms, num_right_terms = counts
    num_cores = sets.left.sparkSession.sparkContext.defaultParallelism
    right = _get_right_bands(sets, num_right_terms / RIGHT_BAND_TERMS, scoring, k)
    cores_per_band = num_cores // max(1, math.ceil(num_right_terms / RIGHT_BAND_TERMS))
    left = _bands(
        sets.left,
        max(
            num_left_terms / LEFT_BAND_TERMS,
            min(cores_per_band, num_left_terms / _TERMS_PER_TASK),
        ),
    )
    band_pairs = left.toDF("left").crossJoin(
        right.toDF("right").hint("shuffle_replicate_nl")
    )
    return band_pairs.mapInArrow(search_bands, schema)


def _get_right_bands(
    sets: TermSets, count: float, scoring: Scoring, k: int
) -> DataFrame:
    """Build the right-side bands, or reuse those cached in ``sets.banded`` for the same plan."""
    # Right rows with identical terms and weights always tie, so only the first k can be returned.
    # Sorting by the hash first avoids nearly all array comparisons.
    group_keys = ["right_terms", "right_weights"]
    hashed = sets.right.withColumn("hash", xxhash64(*group_keys))
    candidates = scoring.first(hashed, ["hash", *group_keys], k).drop("rank", "hash")
    cache = [] if sets.banded is None else sets.banded
    for cached_df, bands in cache:
        if cached_df.sameSemantics(candidates):
            return bands
    cache.append((candidates, _bands(candidates, count)))
    return cache[-1][1]


def _bands(rows: DataFrame, count: float) -> DataFrame:
    """Repartition ``rows`` evenly into bands, serializing each partition as one binary value."""

    def serialize_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if band := [batch for batch in batches if len(batch)]:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, band[0].schema, options=options) as writer:
                writer.write_table(pa.Table.from_batches(band))
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()])], ["band"])

    return materialize(
        rows.repartition(max(1, math.ceil(count))).mapInArrow(
            serialize_band, "band binary"
        )
    )
