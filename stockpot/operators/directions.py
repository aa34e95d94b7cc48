"""Locality-sensitive hashing (LSH) for cosine similarity, with a bounded bucket size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from stockpot.operators.ordered import add_global_row_number
from stockpot.scratch import materialize

_NUM_HYPERPLANES = 48


def assign_lsh_buckets(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    bucket_size: int,
    num_tables: int,
    seed: int = 7,
) -> DataFrame:
    """Assign each row to ``num_tables`` buckets of up to ``bucket_size`` rows with similar vectors.

    Each hash table sorts the rows by their random hyperplane signature and splits them into buckets
    (Charikar, "Similarity estimation techniques from rounding algorithms", 2002). A dense cluster
    therefore fills many buckets instead of one large one. Returns ``key_col`` and ``group``.
    """

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        planes = np.random.default_rng(seed).normal(
            size=(num_tables, matrix.shape[1], _NUM_HYPERPLANES)
        )
        return to_list_array(
            ((matrix @ planes > 0) @ (1 << np.arange(_NUM_HYPERPLANES))).T
        )

    signatures = materialize(
        df.select(
            key_col, posexplode(compute_signatures(vector_col)).alias("attempt", "code")
        )
    )
    num_rows = signatures.count() // num_tables or 1
    num_buckets = -(-num_rows // bucket_size)
    numbered = add_global_row_number(signatures, ["attempt", "code", key_col], "place")
    return materialize(
        numbered.selectExpr(
            key_col, f"(place - 1) * {num_buckets} div {num_rows} AS group"
        )
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. The inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
